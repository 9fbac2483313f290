"""Streams: retried requests are answered once, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quire.functions.segment import Matcher
from quire.functions.vectors import quantize
from quire.operators import features
from quire.operators import topics as TM
from quire.streaming.jobs import recommend_requests_stream, score_articles_stream

REQUEST_SCHEMA = "request_id long, articleid long, appid int, content string, received_at timestamp"
ARTICLE_SCHEMA = "articleid long, appid int, content string, updated_at timestamp"


def _model(spark):
    rows = [(i, " ".join(["国王 发现 可可" if i % 2 else "巧克 力量 树木"] * 10)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = features.document_tokens(docs, "text", None)
    vocab = features.build_vocabulary(features.term_counts(tokens), 100)
    scorer, _, _ = TM.fit_topic_model(
        tokens.select("doc_id", "tokens"), vocab, k=2, max_iter=10, algorithm="em", seed=1, doc_concentration=[1.1]
    )
    return scorer


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_requests_are_answered_once_across_batches(spark):
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    model = _model(spark)
    dictionary = spark.createDataFrame([(w,) for w in "国王 发现 可可 巧克 力量 树木".split()], "word string")
    archive = spark.createDataFrame(
        [(i, [0.9, 0.1] if i % 2 else [0.1, 0.9]) for i in range(1, 13)], "id long, theta array<double>"
    ).select("id", quantize(F.col("theta")).alias("vec"))
    labels = spark.createDataFrame([(0, "t0a,t0b"), (1, "t1a,t1b")], "id int, terms string")
    # Requests made up for the test; request 1 is retried in the second file.
    first = [(1, 100, 7, "<p>" + "国王发现可可" * 5 + "</p>", None)]
    second = [(1, 100, 7, "<p>" + "国王发现可可" * 5 + "</p>", None), (2, 200, 7, "<p>" + "巧克力量树木" * 5 + "</p>", None)]
    _drop(spark, source, "f1", first, REQUEST_SCHEMA)
    _drop(spark, source, "f2", second, REQUEST_SCHEMA)
    stream = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "cp")
    recommend_requests_stream(model, stream, dictionary, archive, labels, sink, checkpoint).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted(r.request_id for r in rows) == [1, 2]
    assert all(len(r.neighbours.split(",")) == 5 and r.result.startswith(r.neighbours + ":") for r in rows)


def test_scoring_stream_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    model = _model(spark)
    dictionary = spark.createDataFrame([(w,) for w in "国王 发现 可可 巧克 力量 树木".split()], "word string")
    # Articles made up for the test: a repeated row and a null content.
    batch_one = [(1, 7, "<p>国王发现可可</p>", None), (1, 7, "<p>国王发现可可</p>", None), (2, 8, None, None)]
    batch_two = [(3, 9, "<div>巧克力量</div>", None)]
    _drop(spark, source, "f1", batch_one, ARTICLE_SCHEMA)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "cp")

    def run(words):
        stream = (
            spark.readStream.schema(ARTICLE_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true")
            .parquet(source)
        )
        score_articles_stream(model, stream, words, sink, checkpoint).awaitTermination()

    run(dictionary)
    _drop(spark, source, "f2", batch_two, ARTICLE_SCHEMA)
    run(Matcher(dictionary, max_broadcast=0).segment)  # as with a dictionary too large to send around
    run(dictionary)
    rows = spark.read.parquet(sink).collect()
    assert sorted(r.articleid for r in rows) == [1, 1, 3]
    # Each text holds known words of one topic only, so its mixture leans to one side.
    assert all(max(map(float, r.theta.split(","))) > 0.6 for r in rows)
