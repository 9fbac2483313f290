"""Unit cases built in the tests, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.segment import Matcher, WordIndex, as_segmenter
from quire.functions.vectors import quantize, z_value
from quire.operators import features
from quire.operators.articles import article_text
from quire.operators.indexing import index_by_order
from quire.operators.mixtures import top_topics_expr
from quire.runtime import fits, spread
from quire.sources import text as src


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


def test_tokenize_keeps_inner_empty_pieces_and_drops_trailing(spark):
    tok = T.tokenize(F.col("x"))
    assert _one(spark, tok, "aa bb  cc  ") == ["aa", "bb", "", "cc"]
    assert _one(spark, tok, "") == [""]
    assert _one(spark, tok, "   ") == []
    assert _one(spark, tok, " a\tb \t") == ["", "a\tb", ""]


def test_length_filters(spark):
    toks = ["a", "ab", "abcd", "abcde", "中", "中文", "\U0001F600", ""]
    df = spark.createDataFrame([(toks,)], "t array<string>")
    row = df.select(
        T.filter_short_tokens(F.col("t")).alias("short"), T.filter_tokens_by_bytes(F.col("t")).alias("bytes")
    ).first()
    assert row.short == ["ab", "abcd", "abcde", "中文", "\U0001F600"]
    assert row.bytes == ["abcde", "中文"]


def test_stopwords_are_case_sensitive_and_keep_repeats(spark):
    docs = spark.createDataFrame([(1, ["aa", "the", "The", "aa"])], "id long, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    assert features.remove_stopwords(docs, stop).first().tokens == ["aa", "The", "aa"]
    assert features._remove_stopwords_by_join(docs, stop, "tokens").first().tokens == ["aa", "The", "aa"]


def test_keyed_lines_and_rejections(spark):
    lines = ["1,aa bb", "2,", "3,aa,bb", "4,aa,", "null,aa", " 5 ,x", "", ",,,", "+6,w w,,", "99999999999999999999,z"]
    df = spark.createDataFrame([("p", i, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    kept = {r.doc_id: r.text for r in src.parse_keyed_lines(df).collect()}
    assert kept == {1: "aa bb", 4: "aa", 6: "w w"}
    reasons = {r.line: r.reason for r in src.rejected_keyed_lines(df).collect()}
    assert reasons == {
        "2,": "field_count",
        "3,aa,bb": "field_count",
        "null,aa": "bad_id",
        " 5 ,x": "bad_id",
        "": "blank",
        ",,,": "blank",
        "99999999999999999999,z": "bad_id",
    }


def test_vocabulary_and_mixture_lines(spark):
    vocab = spark.createDataFrame([("(a,b,3)",), ("(x,1)",), ("broken",)], "line string")
    assert sorted((r.term, r.term_id) for r in src.read_vocabulary(vocab).collect()) == [("a,b", 3), ("x", 1)]
    lines = ["(42,[0.7,1.7E-4,0.29983])", "(7,[0.1,0.", "(x,[0.5])"]
    mix = spark.createDataFrame([("p", i, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    rows = src.read_doc_topics(mix).collect()
    assert [(r.articleid, r.theta) for r in rows] == [(42, [0.7, 1.7e-4, 0.29983])]


def test_html_to_text(spark):
    html = '<p>a<b>b</b><p>c &amp;amp; d<script>x="</p>"</script>'
    assert _one(spark, T.html_to_text(F.col("x")), html) == "ab c &amp; d"
    page = "<html><head><title>T</title><style>p{}</style></head><body>x&#20013;&#x6587;&nbsp;y<!-- c --> <br/>z &unknown; <img alt='中'>"
    assert _one(spark, T.html_to_text(F.col("x")), page) == "T x中文 y z &unknown;"
    assert _one(spark, T.html_to_text(F.col("x")), "") == ""


def test_segmentation_by_dictionary(spark):
    words = ["巧克力", "可可树", "可可", "发现", "国王"]
    assert WordIndex(words).segment("国王发现了可可树，喝30杯巧克力") == "国王 发现 了 可可树 ， 喝 30 杯 巧克力"
    # Dictionary rows made up for the test: padding, nulls, repeats and regex metacharacters.
    dictionary = spark.createDataFrame(
        [(" 国王 ", 1), (None, None), ("", 2), ("C++", None), ("国王", 3)], "word string, freq long"
    )
    # A non-Han run is taken whole once started, even across a dictionary word.
    texts = spark.createDataFrame([("国王C++ab\t国王",), ("abC++ 国",)], "x string")
    segmented = {r.x: r.text for r in as_segmenter(dictionary)(texts, "x", "text").collect()}
    assert segmented == {"国王C++ab\t国王": "国王 C++ ab 国王", "abC++ 国": "abC++ 国"}


def test_normalize_text(spark):
    norm = T.normalize_text(F.col("x"))
    assert _one(spark, norm, "可可 ， 30 杯 abc ！") == "可可 30 杯 "
    assert _one(spark, norm, "a\r\nb café ＡＢ $5") == " é ＡＢ 5"
    assert _one(spark, T.normalize_text(F.col("x"), strip_latin=False), "Hi, you!") == "Hi you"


def test_top_topics_ties_and_samples(spark):
    tops = top_topics_expr(F.col("x"))
    assert _one(spark, tops, [0.4, 0.4, 0.2], "x array<double>") == [0, 1]
    theta = [1.7e-4] * 100
    theta[11], theta[36], theta[88] = 0.38348, 0.19943, 0.40035
    assert _one(spark, tops, theta, "x array<double>") == [88, 11]


def test_quantize_and_z_value(spark):
    q = _one(spark, quantize(F.col("x")), [0.29, 0.000019, -0.000019, None], "x array<double>")
    assert q == [28999, 1, -1, None]
    assert _one(spark, z_value(F.col("x"), 3), [2, 6], "x array<bigint>") == "011100"
    assert _one(spark, z_value(F.col("x"), 4), [3], "x array<bigint>") == "0011"
    assert _one(spark, z_value(F.col("x"), 3), [8, 1], "x array<bigint>") is None


def _keys(spark, keys):
    rows = [(0, i + 1, format(k, "04b")) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "shift int, id long, z string")


def test_index_by_order_is_dense_and_ordered(spark):
    rows = [(f"p{i % 3}", i, f"l{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "path string, line_no long, line string").repartition(7)
    out = index_by_order(df, ["path", "line_no"], "doc_id").collect()
    expected = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [(r.path, r.line_no) for r in sorted(out, key=lambda r: r.doc_id)] == [(p, n) for p, n, _ in expected]
    assert sorted(r.doc_id for r in out) == list(range(200))


def test_vocabulary_and_vectors_example(spark):
    docs = spark.createDataFrame([(0, "aa bb aa"), (1, "cc bb"), (2, "x")], "doc_id long, text string")
    tokens = features.document_tokens(docs, "text", None)
    counts = features.term_counts(tokens)
    vocab = features.build_vocabulary(counts, 2)
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [("aa", 0), ("bb", 1)]
    long = features.vectorize_long(tokens, vocab, ["doc_id"])
    assert sorted(tuple(r) for r in long.collect()) == [(0, 0, 2), (0, 1, 1), (1, 1, 1)]
    summary = features.corpus_summary(docs, counts, vocab).first()
    assert tuple(summary) == (3, 3, 2, 4)
    unlimited = features.build_vocabulary(counts, -1)
    assert sorted((r.term, r.term_id) for r in unlimited.collect()) == [("aa", 0), ("bb", 1), ("cc", 2)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_jobs_stay_in_the_jvm(spark, data_dir):
    from quire.plans import corpus, tables

    root = f"{data_dir}/sf0.001"
    for df in (corpus.tokenize_training_lines(spark, root), corpus.byte_length_filtered(spark, root)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    ranged = _plan(tables.read_article_id_range(spark, root, 1, 10**12))
    assert "GreaterThanOrEqual(articleid,1)" in ranged


def test_packed_keys_match_bit_strings(spark):
    from quire.functions.vectors import z_bytes

    rng = [[2, 6], [1, 1], [7, 0], [0, 7], [3, 3], [8, 1]]
    df = spark.createDataFrame([(v,) for v in rng], "v array<bigint>").select(
        "v", z_value(F.col("v"), 3).alias("z"), z_bytes(F.col("v"), 3).alias("b")
    )
    rows = df.collect()
    for r in rows:
        if r.z is None:
            assert r.b is None
        else:
            assert bytes(r.b) == int(r.z.ljust(8, "0"), 2).to_bytes(1, "big")
    valid = [r for r in rows if r.z is not None]
    assert [r.z for r in sorted(valid, key=lambda r: bytes(r.b))] == sorted(r.z for r in valid)


def test_segmentation_by_join_matches_broadcast(spark):
    # Dictionary and texts made up for the test, including a supplementary Han character and digits.
    words = ["巧克力", "可可树", "可可", "发现", "国王", "C++", "30杯", "\U00020000国"]
    texts = ["国王发现了可可树，喝30杯巧克力", "abC++ 国王\t\tC++x", "\U00020000国王", "", None, "   "]
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, raw string")
    by_join = {r.id: r.text for r in Matcher(dictionary, max_broadcast=0).segment(docs, "raw", "text").collect()}
    by_broadcast = {r.id: r.text for r in Matcher(dictionary).segment(docs, "raw", "text").collect()}
    assert by_join == by_broadcast and len(by_join) == len(texts)
    assert by_join[0] == "国王 发现 了 可可树 ， 喝 30杯 巧克力"


def test_articles_take_a_segmenter_of_the_callers_own(spark):
    articles = spark.createDataFrame([(1, "<p>国王发现</p>"), (2, None)], "articleid long, content string")
    by_character = lambda rows, text, out: rows.withColumn(out, F.array_join(F.split(text, ""), " "))
    assert [tuple(r) for r in article_text(articles, by_character).collect()] == [(1, "国 王 发 现")]


def test_sides_are_broadcast_by_their_size_in_bytes(spark):
    rows = spark.createDataFrame([("a" * 100,), (None,), ("中" * 100,)], "word string")
    assert fits(rows, 500) and not fits(rows, 400) and fits(rows.where("false"), 0)


def test_texts_reach_python_in_small_batches(spark, capsys):
    """Arrow functions would hold ten thousand articles at once, however long they are."""
    dictionary = spark.createDataFrame([("可可树",)], "word string")
    pages = spark.createDataFrame([(1, "<p>国可可树&amp;王</p>")], "articleid long, content string")
    text = article_text(pages, dictionary)
    text.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert text.first().text == "国 可可树 王"


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text")).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # many splits, all but one of them empty
    try:
        sizes = [r["count"] for r in spread(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 20_000 and max(sizes) <= 20_000 / spark.sparkContext.defaultParallelism
