"""Approximate neighbours obey the laws that tie them to the exact join."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quire.functions.vectors import morton_bytes
from quire.plans import archive, neighbors
from quire.runtime import join_to_groups


def test_approx_knn_laws_and_recall(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = neighbors.exact_embedding_knn(spark, root).collect()
    approx = neighbors.approx_embedding_knn(spark, root).collect()
    by_rank = {(r.query_id, r.rank): r.distance for r in exact}
    per_query = defaultdict(list)
    for r in approx:
        per_query[r.query_id].append((r.rank, r.distance, r.vec_id))
        assert r.distance >= by_rank[(r.query_id, r.rank)] - 1e-12
    for rows in per_query.values():
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1))
        distances = [d for _, d, _ in rows]
        assert distances == sorted(distances)
    recall = neighbors.embedding_knn_recall(spark, root).first()
    assert recall.k == 5 and 0.0 <= recall.recall <= 1.0
    assert recall.n_queries == len({r.query_id for r in exact})


def test_approx_related_articles_excludes_self(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = neighbors.approx_related_articles(spark, root).collect()
    exact = {(r.articleid, r.rank): r.distance for r in neighbors.related_articles(spark, root).collect()}
    assert rows and all(r.articleid != r.related_id for r in rows)
    assert all(r.distance >= exact[(r.articleid, r.rank)] - 1e-12 for r in rows)


def test_prepared_corpus_returns_the_written_lines(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = archive.prepare_corpus(spark, root, output_dir=str(tmp_path / "corpus")).collect()
    lines = [r.value for r in spark.read.text(str(tmp_path / "corpus")).collect()]
    assert sorted(lines) == sorted(f"{r.articleid},{r.text}" for r in docs)
    assert len(docs) == archive.select_archived_articles(spark, root).count()


def test_approximate_search_sends_points_once_per_shift(spark, data_dir):
    """No join brings a vector to every point that it is a candidate of."""
    found = neighbors.approx_related_articles(spark, f"{data_dir}/sf0.001")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "candidate_id" not in plan and "zip_with" not in plan


def test_large_groups_are_joined_in_parts(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = join_to_groups(rows, groups, "key", "n", "id")
    assert found.count() == 5000 and found.where("key = -1").agg(F.min("last"), F.count("*")).first()[:] == (4998, 1667)


def test_keys_are_packed_in_little_memory():
    vectors = np.random.default_rng(6).integers(0, 1 << 18, (5000, 64))
    tracemalloc.start()
    keys = morton_bytes(list(vectors), 18)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    bits = "".join(str(v >> place & 1) for place in range(17, -1, -1) for v in vectors[7].tolist())
    assert keys[7] == int(bits, 2).to_bytes(144, "big")
    assert peak < 40 << 20
