"""Word discovery, label coherence, topic distances and trends against plain Python on small invented rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from quire.operators import coherence, wordhood


def _entropy(values) -> float:
    counts = Counter(values)
    total = sum(counts.values())
    return -sum(c / total * math.log2(c / total) for c in counts.values())


def _words(texts: list[str], dictionary: set[str], min_count: int) -> dict[str, tuple]:
    """Every frequent sequence looked up in the texts themselves."""
    han = lambda c: "一" <= c <= "鿿"
    places = defaultdict(list)
    for t, text in enumerate(texts):
        for i, n in itertools.product(range(len(text)), range(1, 5)):
            if i + n <= len(text) and all(map(han, text[i : i + n])):
                around = [text[j] if 0 <= j < len(text) and han(text[j]) else None for j in (i - 1, i + n)]
                places[text[i : i + n]].append((t, *around))
    total = sum(len(p) for s, p in places.items() if len(s) == 1)
    return {
        s: (
            len(p), len({t for t, _, _ in p}),
            min(math.log2(len(p) * total / len(places[s[:i]]) / len(places[s[i:]])) for i in range(1, len(s))),
            _entropy(b for _, b, _ in p), _entropy(a for _, _, a in p),
        )
        for s, p in places.items() if len(s) > 1 and len(p) >= min_count and s not in dictionary
    }


def test_discovered_words_equal_a_count_by_hand(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("可树王国发x, ", k=draw.randrange(60))) for _ in range(40)] + ["", "可可树可可", "国" * 30]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    dictionary = spark.createDataFrame([(" 可树 ",), (None,), ("王国",)], "word string")
    got = {r.word: tuple(r)[1:] for r in wordhood.discover_words(rows, "text", dictionary, min_count=3).collect()}
    expected = _words(texts, {"可树", "王国"}, 3)
    assert got.keys() == expected.keys() and len(got) > 50
    for word, values in expected.items():
        assert got[word] == pytest.approx(values, abs=1e-9), word


def test_cohesion_and_surroundings_of_one_text(spark):
    rows = spark.createDataFrame([("可可树可可",)], "text string")
    found = wordhood.discover_words(rows, "text", spark.createDataFrame([], "word string"), min_count=2).collect()
    assert [tuple(r) for r in found] == [("可可", 2, 1, pytest.approx(math.log2(10 / 16)), 1.0, 1.0)]
    assert wordhood.discover_words(rows.limit(0), "text", spark.createDataFrame([], "word string")).count() == 0


def test_a_character_is_sent_once_and_rare_sequences_are_not_stored(spark):
    texts = ["可树王国发展", "x可树王 国", "𠀀可", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert wordhood.windows(rows, "text").count() == 12
    stored = {r.sequence: (r.n, r.texts) for r in wordhood.sequence_counts(rows, "text", 2).collect()}
    assert {s: n for s, n in stored.items() if len(s) > 2} == {"可树王": (2, 2)}
    assert stored["𠀀可"] == (1, 1) and stored["可树"] == (2, 2)


def test_label_coherence_equals_a_count_by_hand(spark):
    draw = random.Random(2)
    docs = [" ".join(draw.choices(["aa", "bb", "cc", "dd", "ee"], k=draw.randrange(6)) + ["all"]) for _ in range(60)]
    labels = [(0, "aa,bb,cc"), (1, "bb,aa,,aa"), (2, "dd"), (3, "aa,none"), (4, "all,all"), (5, ""), (6, "all,aa")]
    holds = lambda *words: sum(set(words) <= set(d.split()) for d in docs) / len(docs)

    def score(a, b):
        both = holds(a, b)
        return -1.0 if both == 0 else 1.0 if both == 1 else math.log(both / holds(a) / holds(b)) / -math.log(both)

    table = spark.createDataFrame(labels, "id int, terms string")
    got = {r.id: r for r in coherence.label_coherence(table, spark.createDataFrame([(d,) for d in docs], "text string")).collect()}
    assert len(got) == len(labels)
    for i, terms in labels:
        words = sorted({w for w in terms.split(",") if w})
        scores = [score(a, b) for a, b in itertools.combinations(words, 2)]
        assert got[i].coherence == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert got[i].missing_words == sum(holds(w) == 0 for w in words)
    nothing = coherence.label_coherence(table, spark.createDataFrame([], "text string")).collect()
    assert all(r.coherence is None for r in nothing) and {r.id: r.missing_words for r in nothing}[0] == 3


def test_topic_distances(spark):
    one = [(0, "a", 0.5), (0, "b", 0.5), (1, "a", 1.0), (1, "b", 0.0)]
    two = [(0, "b", 0.0), (0, "c", 1.0), (1, "b", 0.5), (1, "c", 0.5), (2, "b", 1.0), (2, "c", 0.0)]
    frame = lambda rows: spark.createDataFrame(rows, "topic int, term string, weight double")
    pairs = lambda a, b: {(r.topic, r.other): r.distance for r in coherence.topic_distances(frame(a), frame(b)).collect()}
    got = pairs(one, two)
    assert got[0, 0] == got[1, 0] == got[1, 1] == got[1, 2] == 1.0
    assert got[0, 1] == pytest.approx(math.sqrt(0.5))
    assert got[0, 2] == pytest.approx(math.sqrt((0.5 + 0.5 * math.log2(2 / 3) + math.log2(4 / 3)) / 2))
    assert {(b, a): d for (a, b), d in pairs(two, one).items()} == pytest.approx(got)
    assert [pairs(one, one)[i, i] for i in (0, 1)] == [0.0, 0.0]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_trends_compare_with_the_month_before_in_utc(spark, zone):
    at = lambda *parts: dt.datetime(*parts, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Article 1 moves to another app later; article 4 has no weight, and 5 no article row.
        articles = [(1, 7, at(2015, 1, 31, 23, 30)), (1, 8, at(2015, 6, 1)), (2, 8, at(2015, 2, 1, 0, 30)), (3, 8, at(2015, 4, 2)), (4, 8, at(2015, 3, 2))]
        rows = spark.createDataFrame(articles * 2, "articleid long, appid int, updated_at timestamp")
        latest = spark.createDataFrame([(1, 8), (2, 8), (3, 8), (4, 8)], "articleid long, appid int")
        mixtures = [(1, [0.2, 0.8]), (2, [0.6, 0.4]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, [1.0, 0.0])]
        found = coherence.topic_trends(rows, latest, spark.createDataFrame(mixtures, "articleid long, theta array<double>"))
        got = {(r.month.isoformat(), r.topic): (r.appid, r.articles, r.share, r.previous_share) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        ("2015-01-01", 0): (8, 1, 0.2, None), ("2015-01-01", 1): (8, 1, 0.8, None),
        ("2015-02-01", 0): (8, 1, 0.6, 0.2), ("2015-02-01", 1): (8, 1, 0.4, 0.8),
        ("2015-04-01", 0): (8, 1, 1.0, None), ("2015-04-01", 1): (8, 1, 0.0, None),
    }
