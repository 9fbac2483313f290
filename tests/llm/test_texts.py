"""Packing, duplicates, passages, personal data, languages and scores on small invented rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import packing, privacy, scoring, simhash, tokens
from quire.llm.decontamination import ItemIndex, benchmark_passages, without_benchmark_passages
from quire.llm.language import identify, train
from quire.llm.lines import without_repeated_lines

SCHEMA = "doc_id long, text string"


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "A word, and <|endoftext|> MORE.", "é ß 中文 \x1c x", "long words here. " * 900] + ["again"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json())
    windows, got = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, length=256, with_ids=True).collect():
        windows[r.sequence_id].append((r.offset, r.length))
        got[r.doc_id].append((r.start, r.input_ids))
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(got[i]) for x in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in windows.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256


def test_room_tree_finds_the_tightest_window():
    rng, tree, rooms = np.random.default_rng(1), packing.RoomTree(50), []
    for i in range(2000):
        size = int(rng.integers(0, 51))
        if i % 2:
            tree.add(size, i)
            rooms.append(size)
        else:
            best = min((r for r in rooms if r >= size), default=None)
            found = tree.take_tightest(size)
            assert (found and found[0]) == best
            if found:
                rooms.remove(best)


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 500).astype(np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = []
    for prints in (a, b):
        own = defaultdict(set)
        for at, found in simhash.search_keys(prints):
            for i, key in zip(at.tolist(), found.tolist()):
                own[i].add(key)
        keys.append(own)
    assert all(keys[0][i] & keys[1][i] for i in range(len(a)))


def test_near_duplicate_groups_and_one_document_of_each(spark):
    base = " ".join(f"w{i * 7919 % 1000}" for i in range(400))
    rows = [(1, base), (2, base), (3, base + " end"), (4, " ".join(f"v{i}" for i in range(400))), (5, None), (6, ""), (None, base)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert Counter(found) == Counter([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (None, 1)])
    assert simhash.one_per_group(docs).count() == 3
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_repeated_and_near_lines_go(spark):
    rows = [
        (1, "a b c d e f g h i j k\nx\n\nshort one"), (2, "A b c  d e f g h i j k\na b c d e f g h i j"),
        (3, "a b c d Z f g h i j k l\nnew words in a line"), (4, None), (5, ""), (6, "b a c d e f g h i j k"),
        (7, "m a b c d e f g h i j k"), (None, "new words in a line\nx"),
    ]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: rows[2][1], 4: None, 5: "", 6: rows[5][1], 7: "", None: ""}


def test_exact_copies_leave_no_short_lines(spark):
    text = "Title\n\none two three four five six\nThe end."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "the  END.\nnew")], SCHEMA)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {1: text, 2: "", 3: "new"}
    assert {r.doc_id for r in corpus_pipeline._lines(spark, docs, "").collect()} == {1, 3}


def test_benchmark_passages_are_found_and_clean_documents_stay(spark):
    item = " ".join(f"question{i}" for i in range(55))
    edited = item.replace("question50", "changed")
    other = " ".join(f"text{i}" for i in range(200))
    docs = spark.createDataFrame(
        [(1, f"{other} {item.upper()} {other}"), (2, f"{other}\n{edited}"), (3, other), (4, None), (5, "question1 question2"), (6, "Too  SHORT"), (7, "too short for you")],
        SCHEMA,
    )
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.word) for r in benchmark_passages(docs, items).collect()}
    assert found == {(1, 9, 200), (2, 9, 200), (6, 11, 0)}
    assert {r.doc_id for r in without_benchmark_passages(docs, items).collect()} == {3, 4, 5, 7}


def test_long_items_with_edits_near_their_ends_are_found():
    draw = np.random.default_rng(6)
    text = lambda n: [f"w{i}" for i in draw.integers(0, 5000, n)]
    items = [text(n) for n in (240, 300, 1000, 3000)]
    index = ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    for i, words in enumerate(items):
        for _ in range(5):
            edited, room = list(words), len(words) // 5
            # One word in 60 differs, and with it about one shingle in 12: a similarity of 0.85.
            for place in draw.choice(room, len(words) // 120, replace=False):
                edited[place] = edited[-1 - place] = "other"
            around = text(9000)
            (found,) = index.search([" ".join(around[:8000] + edited + around[8000:])])
            assert [(m["item_id"], m["words"]) for m in found] == [(i, len(words))]
            assert abs(found[0]["word"] - 8000) <= 20 and found[0]["similarity"] >= 0.8
        assert index.search([" ".join(text(12_000)), None]) == [[], []]


def test_personal_data_by_pattern_and_by_model():
    # Addresses and numbers made up for the test.
    field = privacy.trained_field()
    found = lambda text: [(kind, text[a:b], exact) for a, b, kind, exact in privacy.find_spans([text], field)[0]]
    assert found("to a.b@c.example.org, 10.0.0.1 or 10.0.0.999") == [("email", "a.b@c.example.org", True), ("ip", "10.0.0.1", True)]
    assert found("pay 4111 1111 1111 1111 not 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111", True)]
    assert found("+1 (555) 555-0100") == [("phone", "+1 (555) 555-0100", True)]
    assert found("mail tom at web dot com or call 555-987-6543 now") == [
        ("email", "tom at web dot com", False), ("phone", "555-987-6543", False)
    ]
    for address in ("jane (AT) mail (DOT) com", "JANE AT MAIL DOT COM", "joe(AT)post.org"):
        assert found(f"write to {address} for more") == [("email", address, False)]
    assert found("in 2004 there were 120 of them, 12.50 each") == [] and found("") == []
    assert privacy.find_spans([None], field) == [[]]


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train(docs.where("doc_id % 4 <> 2"), per_language=60)
    rows = identify(docs.where("doc_id % 4 = 2"), model, F.col("lang")).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    largest = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count")).first().lang
    assert list(train(docs, per_language=60, max_languages=1).members.values()) == [[largest]]
    odd = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "the end of it")], SCHEMA)
    assert [r.lang_pred for r in identify(odd, model, F.col("doc_id")).orderBy("doc_id").collect()][:2] == ["und", "und"]
    assert {r.lang_pred for r in identify(odd, None, F.col("doc_id")).collect()} == {"und"}


def test_scores_equal_plain_python_and_the_model_is_normalised(spark):
    texts = ["the cat sat", "The cat ran off", None, "", "a dog", "the the the", "zebra the"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    words = lambda text: (text or "").lower().split() + [None]
    counts = Counter(w for text in texts[:6] for w in words(text))
    n_all = sum(counts.values())
    training = docs.where("doc_id < 6")
    scores = {}
    for share in (scoring.FREQUENT_SHARE, 0.2, 2.0):  # looked up in the tasks, partly joined, all joined
        for r in scoring.score_texts(docs, training, F.col("doc_id"), frequent_share=share).collect():
            own = words(texts[r.doc_id])
            base = sum(math.log10((counts[w] + 1) / (n_all + len(counts) + 1)) for w in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n_all)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
            assert math.isclose(scores.setdefault(r.doc_id, r.score), r.score, rel_tol=1e-9)

    known, pairs, unknown = scoring.backoff_tables(scoring.ngram_counts(training))
    known, after = {r.word: r for r in known.collect()}, defaultdict(dict)
    for r in pairs.collect():
        after[r.first][r.second] = r.p
    assert math.isclose(sum(r.p for r in known.values()) + unknown, 1)
    probability = lambda a, b: after[a].get(b) or known[a].weight * (known[b].p if b in known else unknown)
    for word in known:
        assert math.isclose(sum(probability(word, other) for other in [*known, None]), 1)
    # The recursive definition, word by word, gives the same score as the joined corrections.
    one, two = (int(h) for h in scoring._tokens(["the cat"])[0][:2].view(np.int64))
    steps = [(scoring.END, one), (one, two), (two, scoring.END)]
    only = spark.createDataFrame([(1, "the cat")], SCHEMA)
    score = scoring.score_texts(only, training, F.col("doc_id")).first().score
    assert math.isclose(score, sum(math.log10(probability(a, b)) for a, b in steps), rel_tol=1e-9)


def test_pairs_seen_once_have_their_good_turing_count(spark):
    training = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c d e f g h")], SCHEMA)
    _, pairs, _ = scoring.backoff_tables(scoring.ngram_counts(training))
    # Seen twice: start a, a b, b end.  Seen once: start c, c d, d e, e f, f g, g h, h end.
    c, d = (int(h) for h in scoring._tokens(["c d"])[0][:2].view(np.int64))
    found = {(r.first, r.second): r for r in pairs.collect()}
    assert len(found) == 10 and math.isclose(found[c, d].p, 2 * 3 / 7 / (1 + 1))


def test_scores_without_any_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    found = {r.doc_id: (r.n_tokens, r.n_known, r.base_score) for r in scoring.score_texts(docs, docs.where("false"), F.col("doc_id")).collect()}
    assert found == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}
