"""Round trips through files and tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.plans.tables import merge_by_key
from quire.sinks.files import export_mixture_lines, write_corpus
from quire.sources import jdbc
from quire.sources.text import read_corpus_files, read_doc_topics


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_corpus_files_are_numbered_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up corpus files: empty, all-space and repeated lines included.
    contents = {"a.txt": ["x y", "", "   ", "x y", "z"], "b.txt": ["q"] * 3}
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_corpus_files(spark, folder).collect()
    got = sorted((os.path.basename(r.path), r.line_no, r.text) for r in rows)
    want = sorted((name, i, line) for name, lines in contents.items() for i, line in enumerate(lines))
    assert got == want


def test_written_corpus_reads_back_and_refuses_overwrite(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (1, "aa bb"), (-2, "中文 词")], "doc_id long, text string")
    path = _fresh("corpus")
    back = write_corpus(docs, path)
    assert sorted(r.line for r in back.collect()) == sorted(["1,aa bb", "1,aa bb", "-2,中文 词"])
    with pytest.raises(Exception):
        write_corpus(docs, path)


def test_mixture_export_is_exact(spark):
    thetas = [[0.1 + 0.2, 1.7e-4, 1e-300, 0.0], [5e-324, 0.3333333333333333, 1.0, 2.5e-7]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(thetas)], "articleid long, theta array<double>")
    lines = export_mixture_lines(df, _fresh("lines"), single_file=True)
    parsed = read_doc_topics(lines.select(F.lit("").alias("path"), F.lit(0).cast("bigint").alias("line_no"), "line"))
    assert sorted((r.articleid, r.theta) for r in parsed.collect()) == list(enumerate(thetas))


def test_append_and_replace_on_a_folder_table(spark):
    # Values made up for the test: quotes, backslashes, Han text, emoji and a null.
    rows = [(1, "it's \\ 中文 😀"), (2, None)]
    df = spark.createDataFrame(rows, "id long, content string")
    path = _fresh("table")
    jdbc.append_rows(df, path)
    jdbc.append_rows(df, path)
    assert sorted(tuple(r) for r in jdbc.read_table(spark, path).collect()) == sorted(rows * 2, key=lambda r: r[0])
    jdbc.replace_rows(df.limit(1), path)
    assert jdbc.read_table(spark, path).count() == 1


def test_merge_keeps_newer_rows_and_is_idempotent(spark):
    schema = "articleid long, appid int, theta array<double>, updated_at timestamp"
    target = spark.createDataFrame(
        [(1, 10, [1.0], "2016-01-01 00:00:00"), (2, 20, [0.5], "2016-02-01 00:00:00"), (3, 30, [0.2], "2015-05-01 00:00:00")],
        "articleid long, appid int, theta array<double>, updated_at string",
    ).select("articleid", "appid", "theta", F.to_timestamp("updated_at").alias("updated_at"))
    updates = spark.createDataFrame(
        [(1, 11, [0.9], "2016-01-02 00:00:00"), (2, 21, [0.4], "2016-01-01 00:00:00"), (4, 40, [0.1], "2015-01-01 00:00:00")],
        "articleid long, appid int, theta array<double>, updated_at string",
    ).select("articleid", "appid", "theta", F.to_timestamp("updated_at").alias("updated_at"))
    once = merge_by_key(target, updates)
    twice = merge_by_key(once, updates)
    got = {r.articleid: r.appid for r in once.collect()}
    assert got == {1: 11, 2: 20, 3: 30, 4: 40}
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    assert once.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()


def test_id_range_read_uses_the_requested_slices(spark):
    rows = [(i % 50, f"c{i}") for i in range(500)]  # repeated ids stay repeated
    path = _fresh("articles")
    spark.createDataFrame(rows, "articleid long, content string").write.parquet(path)
    ranged = jdbc.read_table_range(spark, path, "articleid", 10, 19, slices=4)
    assert ranged.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in ranged.collect())
    assert got == sorted(r for r in rows if 10 <= r[0] <= 19)
    per_slice = ranged.rdd.mapPartitions(lambda it: [sorted({r.articleid for r in it})]).collect()
    seen = [i for ids in per_slice for i in ids]
    assert len(seen) == len(set(seen))
