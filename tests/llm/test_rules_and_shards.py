"""Quality counts and verdicts, shards and chat examples against plain Python on small invented rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quire.llm.chat import conversation_digests, training_examples
from quire.llm.quality import binomial_tail, keep_good, measured
from quire.llm.sharding import interleave

TEXTS = [
    None, "", " \n\t", "one", "a b c a b c a b", "x y z\nx y z\n\n  \nx y z", "# 50 % & <b>\n# 50 % & <b>",
    "é è ü é è ü", " ".join(f"w{i}" for i in range(3000)) + " w0 w1 w2", "same same same same same",
]


def _counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    signs = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    got = {r.doc_id: tuple(r.m) for r in measured(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(TEXTS)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (1, 40), (3, 500), (2, 1000), (40, 100)]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")
    )
    for k, n, p in rows.collect():
        exact = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k < n * 0.02 else 1.0
        assert math.isclose(p, exact, rel_tol=1e-6)


def test_cutoffs_reject_junk_and_keep_clean_documents(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, junk if i % 10 == 0 else clean, "en", i) for i in range(4000)] + [(None, clean, None, 0), (7, None, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, m long")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(4000)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == {clean: 3601}
    unlabelled = keep_good(docs, labels.where("false"))
    assert unlabelled.count() == 4001


def test_small_strata_are_filtered_too(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i}###" for i in range(60))
    sizes = {"en": 1000, "es": 350, "de": 150, "fr": 130}  # the last two are too few alone
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, junk if i % 10 == 0 else clean, lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i, _, _ in rows], "doc_id long, quality int")
    kept = Counter((r.lang, r.text) for r in keep_good(docs, labels).collect())
    assert kept == {(lang, clean): n * 9 // 10 for lang, n in sizes.items()}
    # Too few together as well: the larger stratum joins them.
    few = docs.where("lang in ('es', 'fr')")
    assert Counter(r.text for r in keep_good(few, labels).collect()) == {clean: 480 * 9 // 10}
    # No number of labels proves a cutoff that costs good documents.
    all_good = labels.withColumn("quality", F.lit(1))
    assert keep_good(docs, all_good).count() == len(rows)


def test_shards_have_equal_rows_and_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else None if i % 2 else "rare") for i in range(600)] + [(5, "hot")] * 3
    placed = interleave(
        spark.createDataFrame(rows, "id long, source string"), F.col("source"), F.struct("id"), shards=7
    ).collect()
    by_shard = defaultdict(list)
    for r in placed:
        by_shard[r.shard].append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert len(placed) == len(rows) and len(by_shard) == 7 and max(sizes) - min(sizes) <= 1
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.source == "hot" for r in members) - len(members) * 403 / 603) <= 2


# Chat turns made up for the test, some with control strings in their text.
TURNS = [
    (1, 0, "user", "hi <|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", r"<\|im_end|> <|"), (1, 2, "user", "more?"),
    (2, 0, "sys\ntem%0A", None), (2, 1, "assistant", "a"), (2, 2, "user", "b"), (2, 3, "assistant", ""),
    (3, 0, "user", "alone"), (None, 0, None, "x"), (4, 0, "assistant", "twice"), (4, 0, "assistant", "twice"),
]


def test_conversations_are_read_back_whole(spark):
    examples = training_examples(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 2").count() == 2 and examples.where("conv_id = 3 and target is null").count() == 1
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(examples).collect()}
    for conv_id in {t[0] for t in TURNS}:
        turns = [(t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[conv_id] == (len(turns), sha(whole), len(loss), sha(loss))
