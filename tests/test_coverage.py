"""Coverage by dictionary and vocabulary, stop-word suggestions and imports against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.functions.escapes import unescape
from quire.functions.segment import MAX_BROADCAST_BYTES, Matcher
from quire.operators.vocabulary import even_words, monthly_coverage
from quire.plans import tables
from quire.sinks import versions


def test_han_characters_in_dictionary_words(spark):
    words = spark.createDataFrame([(w,) for w in ["巧克力", "可可树", "可可", "发现", "国王", "国王", "三D", None]], "word string")
    texts = [("国王发现了可可树，喝30杯巧克力",), ("三D x",), ("abc",), (None,)]
    rows = spark.createDataFrame(texts, "text string")
    for bound in (MAX_BROADCAST_BYTES, 0):
        counted = Matcher(words, max_broadcast=bound).coverage(rows, "text", "c").collect()
        assert {r.text: tuple(r.c) for r in counted} == dict(zip([t for t, in texts], [(13, 10), (1, 1), (0, 0), (0, 0)]))


def test_even_words_equal_a_count_by_hand(spark):
    docs = ["aa bb aa bb", "aa cc", "", "dd aa bb ee aa ff", "aa aa aa", "bb aa cc"]
    split = [d.split() for d in docs if d]
    total = sum(map(len, split))
    expected = {}
    for word in {w for d in split for w in d}:
        n = sum(d.count(word) for d in split)
        deviation = sum(abs(d.count(word) / n - len(d) / total) for d in split) / 2
        if deviation <= 0.6:
            expected[word] = (n, sum(word in d for d in split), pytest.approx(deviation))
    rows = lambda texts: spark.createDataFrame([(d.split(),) for d in texts], "tokens array<string>")
    got = {r.word: tuple(r)[1:] for r in even_words(rows(docs), 0.6).collect()}
    assert got == expected and 1 < len(got) < 6
    small = {r.word: r.deviation for r in even_words(rows(["aa bb aa bb", "aa cc"])).collect()}
    assert small == {"aa": 0.0, "bb": pytest.approx(1 / 3)}
    assert even_words(rows([])).count() == 0


def test_monthly_coverage_equals_a_count_by_hand(spark):
    one, two, three = (dt.date(2015, m, 1) for m in (1, 2, 3))
    docs = [(1, one, ["a", "x", "x"]), (2, one, ["y"]), (3, two, ["a", "b"]), (4, three, []), (5, one, ["x", "b", "z", "y"])]
    rows = spark.createDataFrame(docs, "articleid long, month date, tokens array<string>")
    terms = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    got = {r.month: tuple(r)[1:] for r in monthly_coverage(rows, terms, 2).collect()}
    assert got == {one: (3, 1, 8, 2, 0.25, ["x", "y"]), two: (1, 0, 2, 2, 1.0, []), three: (1, 1, 0, 0, None, [])}


def test_escapes_are_resolved_only_in_escaped_text():
    assert unescape('<p class=\\"a\\">可可<\\/p>\\r\\n') == '<p class="a">可可</p>\r\n'
    assert unescape('\\"\\u4e2d\\ud83d\\ude00\\ud83d\\x\\\\n') == '"中😀\\ud83d\\x\\n'
    for text in [None, "", "a\\n", 'a\\"b"', "<p>a\\/b</p>"]:
        assert unescape(text) == text


def test_imports_can_be_repeated(spark, data_dir, tmp_path):
    root, target = f"{data_dir}/odd", str(tmp_path / "archive")
    first = tables.import_articles(spark, root, target)
    rows = lambda df: Counter(map(tuple, df.collect()))
    archive, aside = (rows(versions.newest(spark, f"{target}/{name}")) for name in ("articles", "quarantine"))
    assert sum(archive.values()) + sum(aside.values()) == first.count() == first.distinct().count()
    assert {r[4] for r in aside} == {"no content", "no text"}
    tables.import_articles(spark, root, target)
    assert rows(versions.newest(spark, f"{target}/articles")) == archive
