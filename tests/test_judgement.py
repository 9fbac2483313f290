"""Replayed requests and the wording of related articles against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators.articles import article_history
from quire.plans import modelling, recommend

from .brute_force import brute_force_knn

START = dt.datetime(2015, 3, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return START + dt.timedelta(hours=int(hours))


def test_requests_see_the_archive_of_their_time(spark):
    draw = np.random.default_rng(8)
    # A third of all revisions belong to one article; some have no content, some are repeated.
    rows = [(1 if i % 3 == 0 else int(draw.integers(2, 40)), at(draw.integers(0, 90)), f"{i % 50:03}") for i in range(240)]
    rows = [(a, t, None if i % 11 == 0 else c) for i, (a, t, c) in enumerate(rows)] + rows[1:9]
    history = article_history(spark.createDataFrame(rows, "articleid long, updated_at timestamp, content string"))
    thetas = {f"{i:03}": draw.integers(0, 4, 3) / 4 for i in range(50)}
    scores = spark.createDataFrame([(c, v.tolist()) for c, v in thetas.items()], "content string, theta array<double>")
    asked = [(q, q % 7, at(q * 2 - 1), (draw.integers(0, 4, 3) / 4).tolist()) for q in range(50)]
    queries = spark.createDataFrame(asked, "request_id long, articleid long, received_at timestamp, theta array<double>")
    got = recommend.neighbours_at_request_time(queries, history.join(scores, "content")).collect()

    expected = []
    for request, article, received, theta in asked:
        current = {}
        for key, time, content in rows:
            if time <= received:
                current[key] = max(current.get(key, (START - dt.timedelta(1), "")), (time, content or ""))
        points = {a: (t, thetas[c]) for a, (t, c) in sorted(current.items()) if c}
        if points:
            vectors = np.array([v * 100_000 for _, v in points.values()])
            found = brute_force_knn(vectors, list(points), [np.array(theta) * 100_000], [request], 5)
            expected += [(request, article, rank, i, points[i][0].timestamp(), d2) for _, rank, i, d2 in found]
    rounded = [(*r[:4], r.related_updated_at.timestamp(), round((r.distance * 100_000) ** 2)) for r in got]
    assert sorted(rounded) == sorted(expected) and len(expected) > 200


def test_later_articles_never_change_a_replay(spark, data_dir, tmp_path):
    root, cut = f"{data_dir}/odd", "2015-09-01"
    model = modelling.saved_model_path(spark, root, "online", str(tmp_path / "model"))
    for name in ("articles", "article_requests", "seg_dictionary"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        rows = rows.where(F.col("updated_at") < cut) if name == "articles" else rows
        rows.write.parquet(str(tmp_path / "past" / f"{name}.parquet"))
    replay = lambda folder: recommend.replay_requests(spark, folder, model).join(
        spark.read.parquet(f"{root}/article_requests.parquet").where(F.col("received_at") < cut).select("request_id", "received_at").distinct(),
        "request_id",
    ).collect()
    whole = replay(root)
    assert sorted(whole) == sorted(replay(str(tmp_path / "past"))) and len(whole) > 50
    assert all(r.related_updated_at <= r.received_at for r in whole)
