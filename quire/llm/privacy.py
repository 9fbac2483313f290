r"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns with their checks (IP parts up to 255, Luhn digits of cards, digit
counts) find the usual forms.  A conditional random field over token shapes adds
written-out forms that the patterns miss, such as ``jane at mail dot com`` or a
phone number without a country code.  It is trained on a small labelled table
below, and decodes the surroundings of digits and spelled-out signs, since no
form it knows is without them.  Its finds must pass the same checks and never
touch what a pattern has matched, whether or not that match passed.

Edge cases: a null or empty text has no spans; repeated rows and null ids are
searched like any other; texts are searched whole at any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.crf import TOKEN, ChainField
from quire.sources.catalog import table

KINDS = ("email", "ip", "card", "phone")
TEXTS_AT_ONCE = 500

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Where written-out forms can be: digits, or a sign spelled out or in brackets.
_ANCHOR = re.compile(r"[0-9]+|\bdot\b|[\[(](?:at|dot|\.|@)[\])]", re.IGNORECASE)
_AROUND = 60  # characters read to each side of an anchor

# Labelled rows for the random field, made up for training: {kind|text} marks personal data.
LABELLED = """
please call {phone|(555) 123-4567} after nine
her number is {phone|555-123-4567} at home
Tel. {phone|030 1234 5678} or by mail
phone {phone|555.123.4567}, ask for Ann
mobile: {phone|07700 900123}
fax {phone|(020) 7946-0018}.
reach me on {phone|202-555-0143} today
Telefon {phone|089 5550 1234} im Büro
appelez le {phone|01 23 45 67 89} demain
llame al {phone|91 555 12 34} por favor
write to {email|jane at mail dot com} for more
contact {email|info at example dot org}, thanks
mail {email|bob dot smith at work dot net} now
{email|jane (at) mail (dot) com} is best
send it to {email|sales [at] shop [dot] de}
address: {email|kim[at]mail.com}
ask {email|joe(at)post.org} first
send it to {email|TOM AT WEB DOT NET} today
mail to {email|Ann At Shop Dot Org}, please
the host {ip|10[.]0[.]0[.]1} was blocked
traffic from {ip|192[.]168[.]1[.]20} again
server {ip|172 dot 16 dot 0 dot 9} is down
card {card|4111.1111.1111.1111} was charged
pay with {card|4111/1111/1111/1111} please
on 2024-01-15 the sale went up by 12 percent
in 1998 and 2004 there were 120 of them
version 1.2.3 fixes 45 faults
it costs 12.50 or 1,250.00 in total
see table 3.4 on page 117, line 12
at 12:30 we met at the dot on the map
the meeting is at 10.15 in room 204
ISBN 978-3-16-148410-0 is out of print
token = 9b0b3c6a43eb78aa99cbd7049c572391
order 20394857 was sent on 12/05/2021
pages 100-120 and 130-145 are missing
chapter 7 (1999) and chapter 8 (2003)
between 3 and 5 of the 20 were at home
a | b | 12 | 300 | 4500 | c
1 2 3 4 5 6 7 8 9 10
Licensed under the terms of version 3.0 or 4.0
the score was 3-2 (1-1) at half time
join the dots at the top
token = "82BC439E9329AB04C" was revoked
key 7f3a 11 b2 9c 04 d1 and more
### so### it## was&&& 12 %%% and*** 40 $$$
WOW!! 100!! THINGS!! TO!! SEE!!
he was at work and at home
"""


def _labelled_rows() -> list[list[tuple[str, str]]]:
    rows = []
    for line in LABELLED.strip().splitlines():
        row: list[tuple[str, str]] = []
        for kind, marked, other in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", line):
            tokens = TOKEN.findall(marked or other)
            row += [(t, (f"B-{kind}" if i == 0 else f"I-{kind}") if kind else "O") for i, t in enumerate(tokens)]
        rows.append(row)
    return rows


def trained_field() -> ChainField:
    """The random field for written-out personal data; it trains in about a second."""
    return ChainField(_labelled_rows(), frozenset({"at", "dot", "com", "org", "net", "de"}))


# What a span found by the random field must look like, beside its number's checks.
_WRITTEN = {
    "email": re.compile(r"[\w .-]+\W(?:at|@)\W[\w \[\]().-]+\W(?:dot|\.)\W *\w+|[\w.-]+[\[(](?:at|@)[\])][\w.-]+\.\w+", re.IGNORECASE),
    "ip": re.compile(r"(?:[0-9]|\W|dot)+", re.IGNORECASE),
    "card": re.compile(r"[0-9\W]+"),
    "phone": re.compile(r"[0-9 ().\-/]+"),
}


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _passes(kind: str, found: str, fewest: int = 9) -> bool:
    if kind == "email":
        return True
    digits = re.findall("[0-9]+", found)
    if kind == "ip":
        parts = [d.lstrip("0") or "0" for d in digits]
        return len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts)
    joined = "".join(digits)
    return 12 <= len(joined) <= 19 and _luhn(joined) if kind == "card" else fewest <= len(joined) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost nothing."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, sign) if start < sign else None
        done = host.end() if host else sign + 1
        if host:
            yield start, done
        sign = text.find("@", done)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int]]]:
    """Spans (start, end, kind) that pass their checks, and all places that a pattern matched."""
    matches = [(a, b, "email") for a, b in _emails(text)]
    for kind, pattern in _NUMBERS.items():
        matches += [(*m.span(), kind) for m in pattern.finditer(text)]
    good = [m for m in matches if _passes(m[2], text[m[0] : m[1]])]
    # A few digits in a row are no card number; they stay open to the random field.
    wide = [(a, b) for a, b, kind in matches if kind != "card" or sum(map(str.isdigit, text[a:b])) >= 12]
    return sorted(good, key=lambda s: (s[0], KINDS.index(s[2]))), sorted(wide)


def _surroundings(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches around anchors outside ``taken``, cut at white space and merged where they meet."""
    found: list[tuple[int, int]] = []
    k = 0
    for anchor in _ANCHOR.finditer(text):
        a, b = anchor.span()
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if k < len(taken) and taken[k][0] < b:
            continue
        low, high = max(0, a - _AROUND), min(len(text), b + _AROUND)
        low = 0 if low == 0 else max(text.find(" ", low, a) + 1, low)
        high = high if high == len(text) else max(text.rfind(" ", b, high), b)
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], max(high, found[-1][1]))
        else:
            found.append((low, high))
    return found


def find_spans(texts: list[str | None], field: ChainField) -> list[list[tuple[int, int, str, bool]]]:
    """For each text its spans (start, end, kind, by_pattern), ordered by start and kind."""
    out, places, rows = [], [], []
    for n, text in enumerate(texts):
        good, taken = pattern_spans(text or "")
        out.append([(*span, True) for span in good])
        for low, high in _surroundings(text or "", taken):
            tokens = [(m.start(), m.end(), m.group()) for m in TOKEN.finditer(text, low, high)]
            places.append((n, taken, tokens))
            rows.append([t for _, _, t in tokens])
    for (n, taken, tokens), labels in zip(places, field.decode(rows)):
        i = 0
        while i < len(labels):
            j = i + 1
            if labels[i] != "O":
                kind = labels[i][2:]
                while j < len(labels) and labels[j] == f"I-{kind}":
                    j += 1
                start, end = tokens[i][0], tokens[j - 1][1]
                free = all(b <= start or end <= a for a, b in taken)
                found = texts[n][start:end]
                if free and _WRITTEN[kind].fullmatch(found) and _passes(kind, found, fewest=7):
                    out[n].append((start, end, kind, False))
            i = j
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in out]


def personal_data(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` of every document with ``spans``: start, end (code points), kind, by_pattern."""
    field = trained_field()
    chosen = docs.select(F.struct(*keep).alias("kept"), docs["text"])
    span = "struct<start:bigint,end:bigint,kind:string,by_pattern:boolean>"
    arrow = pa.list_(
        pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "kind", "by_pattern")
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                found = find_spans(part.column(1).to_pylist(), field)
                spans = pa.array([[dict(zip(names, s)) for s in row] for row in found], arrow)
                yield pa.RecordBatch.from_arrays([part.column(0), spans], names=["kept", "spans"])

    kind = chosen.schema["kept"].dataType.simpleString()
    return chosen.mapInArrow(run, f"kept {kind}, spans array<{span}>").select("kept.*", "spans")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and all spans of every document, with a digest of the spans found by pattern."""
    docs = table(spark, data_dir, "documents")
    found = personal_data(docs, docs["doc_id"])
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
