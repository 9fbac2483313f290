"""Whitened embeddings, main texts of pages and repaired conversations on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quire.llm import pages, repair, whitening

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEEDED = "uuau"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_leading_components_solve_the_eigenproblem(size):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((3 * size, size)) * np.exp(-np.arange(size) / 5)
    covariance = rows.T @ rows
    values, vectors = whitening.leading_components(covariance, 8)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:8], rtol=1e-12)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-11 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_eigenvalues_give_orthogonal_components():
    turned, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((6, 6)))
    values, vectors = whitening.leading_components(turned @ np.diag([3, 3, 3, 1, 1, 0.0]) @ turned.T, 5)
    assert np.allclose(values, [3, 3, 3, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)


def test_whitening_matches_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    good = [(i, draw.standard_normal(4).tolist()) for i in range(60)]
    odd = [(100, None), (101, [0.0, None, 0.0, 0.0]), (102, [float("nan"), 0.0, 0.0, 0.0]), (103, [float("inf")] * 4), (104, [1.0])]
    table = spark.createDataFrame(good + good[:3] + odd, "vec_id long, embedding array<double>")
    found = whitening.whiten(table, table["vec_id"]).toPandas()
    x = np.floor(1024 * np.array([v for _, v in good + good[:3]])).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ vectors / np.sqrt(values))[:, ::-1]
    assert sorted(found["vec_id"]) == sorted(i for i, _ in good + good[:3] for _ in range(4))
    for component in range(4):
        mine = found[found["component"] == component + 1]
        assert np.allclose(np.sort(mine["whitened"].abs()), np.sort(expected[:, component]), atol=1e-9)
        assert np.allclose(mine["explained"], values[::-1][component] / values.sum())
    assert found["identity_error"].max() < 1e-9 and (found["n"] == n).all()
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(found["deviation"]) == sorted(np.repeat(deviations, 4))
    nothing = table.where("vec_id < 0")
    assert whitening.whiten(nothing, nothing["vec_id"]).count() == 0
    alike = table.where("vec_id = 5")
    assert [r.whitened for r in whitening.whiten(alike, alike["vec_id"]).collect()] == [None] * 4


# A page made up for the test, with a site's usual parts around the text.
PAGE = """<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar"><header class="site"><h1>Site</h1></header>
<ul id="menu"><li><a href="/a">Home</a></ul><div class="text-{0}"><h2>Title &amp; more</h2><p>One <b>bo</b>ld
  line, long enough.<p>Two &lt;three&gt; <a href="x">linked</a></div><div class="share">Share me</div>
<div class="comments"><p>I disagree with every word of this, and at great length.</div><form><p>Sign in</form>
<div class="cookie-notice">Cookies</div><script>var t = "</p>";</script><footer>Foot</footer></body></html>"""
MAIN = "Title & more One bold line, long enough. Two <three> linked"


def test_main_text_leaves_out_what_stands_beside_it():
    assert pages.main_text(PAGE.format(1), None) == MAIN
    for text, expected in [(None, ""), ("", ""), ("plain", "plain"), ("<p>a<p>b", "a b"), ("a&nbsp; 1 < 2", "a 1 < 2"), ("<!-- x", "")]:
        assert pages.main_text(text, "/body/article") == expected
    assert len(pages.main_text("<div>" * 20_000 + "x" + '<a "' * 20_000, None)) == 80_001


def test_pages_follow_the_path_of_their_host(spark):
    # The last page has more text beside its article than in it.
    beside = '<body><div class="text-9"><p>Short.</div><div class="x"><p>A long text that stands somewhere else, and goes on.</div>'
    rows = [(i, f"https://a.example/{i}", PAGE.format(i), "x") for i in range(4)]
    rows += [(4, "http://A.example:80/4?q", beside.replace("<body>", '<body class="has-sidebar">'), "x"), (5, None, PAGE.format(5), "x"), (6, "nowhere", None, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.page_texts(table, table["page_id"]).collect()}
    assert got == {**dict.fromkeys([0, 1, 2, 3, 5], MAIN), 4: "Short.", 6: ""}
    nothing = table.where("page_id < 0")
    assert pages.page_texts(nothing, nothing["page_id"]).count() == 0


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and letters of a repair, by plain dynamic programming from the end."""
    best = {q: (0, "") if q in (0, 3) else (10**6, "") for q in range(4)}
    for at in range(len(codes), -1, -1):
        now = dict(best) if at == len(codes) else {}
        for q in range(4) if at < len(codes) else ():
            code, stays = codes[at], 5 * codes[at].isupper()
            options = [(best[q][0] + 2, "D" + best[q][1])]
            if code != "-":
                ahead = best[AFTER[q, NEEDED[q]]]
                options.append((ahead[0] + 1 + stays, "R" + ahead[1]))
                if (q, code.lower()) in AFTER:
                    ahead = best[AFTER[q, code.lower()]]
                    options.append((ahead[0] + stays, "K" + ahead[1]))
            now[q] = min(options)
        for _ in range(3):
            for q in range(4):
                ahead = now[AFTER[q, NEEDED[q]]]
                now[q] = min(now[q], (ahead[0] + 5, "I" + ahead[1]))
        best = now
    return best[0]


def _turns(codes: str) -> list[tuple[int, str, str]]:
    """Turns made up to have the given codes."""
    role = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    return [(i, role[c.lower()], " " if c == "-" else f"text {i}" + "." * c.islower()) for i, c in enumerate(codes)]


def test_repairs_equal_dynamic_programming(spark):
    draw = random.Random(1)
    talks = ["".join(draw.choices("suauaxSUAX-", k=draw.randrange(1, 12))) for _ in range(150)]
    talks.append("".join(draw.choices("uauauasUA-", k=700)))  # longer than a stretch
    rows = [(n, *turn) for n, codes in enumerate(talks) for turn in _turns(codes)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    got = {r.conv_id: r for r in repair.audited_conversations(table).collect()}
    for n, codes in enumerate(talks):
        cost, audit = cheapest(codes)
        assert (got[n].cost, got[n].audit) == (cost, audit), codes
        lines, state, at, turns = [], 0, 0, _turns(codes)
        for letter in audit:
            if letter == "D":
                at += 1
                continue
            role = turns[at][1] if letter == "K" else {"u": "user", "a": "assistant"}[NEEDED[state]]
            lines.append(f"{role}:{'' if letter == 'I' else turns[at][2]}")
            at += letter != "I"
            state = AFTER[state, role[0]]
        assert got[n].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_of_odd_turns(spark):
    rows = [
        (1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Yes"), (None, 1, "user", "Hi."),
        (2, None, "user", "A?"), (2, None, "assistant", "B! \n"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:8] for r in repair.audited_conversations(table).collect()}
    # Turns without a number are ordered by role, so the second conversation begins with the assistant.
    assert got == {1: (2, 1, 1, 1, 2, 8, "DDDD"), None: (0, 0, 0, 0, 0, 2, "D"), 2: (0, 0, 0, 0, 0, 2, "RR")}
    assert repair.audited_conversations(table.where("conv_id = 9")).count() == 0
    texts = [(r.role, r.text) for r in repair.repaired_turns(table.where("conv_id = 2")).orderBy("start", "step").collect()]
    assert texts == [("user", "B! \n"), ("assistant", "A?")]
