"""A refreshed recommendation table equals one that is computed anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators.related import update_lists
from quire.plans import modelling, refresh
from quire.sinks import versions

from .brute_force import brute_force_knn


def test_lists_follow_points_that_come_change_and_go(spark):
    import numpy as np

    draw = np.random.default_rng(4)
    vectors = {i: draw.integers(0, 6, 3) for i in range(60)}
    lists = spark.createDataFrame([], "id long, related array<struct<d2:bigint,id:bigint>>")
    for step in range(4):
        fresh = set(vectors) if step == 0 else set(draw.choice(70, 6, replace=False).tolist())
        for i in list(vectors):
            if step and i % 9 == step:
                del vectors[i]
        vectors.update({i: draw.integers(0, 6, 3) for i in fresh if step})
        fresh &= set(vectors)
        rows = [(i, v.tolist(), i % 10 != 0, i in fresh) for i, v in vectors.items()]
        points = spark.createDataFrame(rows, "id long, vec array<bigint>, asks boolean, fresh boolean")
        lists = spark.createDataFrame(update_lists(points, lists).collect(), lists.schema)
        asking = [i for i in vectors if i % 10]
        expected = brute_force_knn(np.array(list(vectors.values())), list(vectors), [vectors[i] for i in asking], asking, 5, True)
        got = [(r.id, rank, n.id, n.d2) for r in lists.collect() for rank, n in enumerate(r.related, 1)]
        assert sorted(got) == sorted(expected)


def test_partial_runs_end_in_the_same_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    articles, words = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("articles", "seg_dictionary"))
    model = modelling.saved_model_path(spark, root, "online", str(tmp_path / "model"))
    rows = lambda df: {r.articleid: tuple(r) for r in df.collect()}
    whole = rows(refresh.refresh_archive(articles, words, model, str(tmp_path / "whole")))
    parts = str(tmp_path / "parts")
    refresh.refresh_archive(articles.where("articleid % 5 <> 0 or updated_at < '2015-08-01'"), words, model, parts)
    assert rows(refresh.refresh_archive(articles, words, model, parts)) == whole
    assert all((n is None) == (k is None) for _, _, n, k in whole.values())

    complete = versions.versions(spark, f"{parts}/recommendations")
    assert rows(refresh.refresh_archive(articles, words, model, parts)) == whole
    assert versions.versions(spark, f"{parts}/recommendations") == complete

    emptied = articles.withColumn("content", F.when(F.col("articleid") % 7 != 1, F.col("content")))
    left = rows(refresh.refresh_archive(emptied, words, model, parts))
    assert left == rows(refresh.refresh_archive(emptied, words, model, str(tmp_path / "anew"))) and len(left) < len(whole)
    assert not any(int(n) % 7 == 1 for r in left.values() if r[2] for n in r[2].split(","))


def test_unfinished_versions_are_passed_over(spark, tmp_path):
    path = str(tmp_path / "table")
    assert versions.newest(spark, path) is None
    versions.publish(spark.range(3), path)
    (tmp_path / "table" / "version-000002").mkdir()
    assert versions.newest(spark, path).count() == 3
    assert versions.publish(spark.range(4), path).count() == versions.newest(spark, path).count() == 4


def test_a_missing_model_is_an_error(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_recommendations(spark, f"{data_dir}/odd", str(tmp_path / "t"), str(tmp_path / "none"))
