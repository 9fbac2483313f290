"""Column expressions for cleaning and splitting article text.

Everything here except character-reference decoding is a chain of built-in
Spark SQL functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import html
import html.entities
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Tags that separate blocks of visible text: each is replaced by one space.
BLOCK_TAGS = (
    "html head title body div p h1 h2 h3 h4 h5 h6 ul ol li table tr td th hr br"
).split()

# Script and style bodies and comments are invisible; an unclosed one runs to the end.
_INVISIBLE = (
    r"(?is)<(script|style)(?=[\s/>\\]).*?(?:</\1(?=[\s/>])[^>]*>|\z)"
    r"|<!--.*?(?:-->|\z)"
)
_BLOCK = r"(?i)</?(?:" + "|".join(BLOCK_TAGS) + r")(?=[\s/>\\])[^>]*>"
_ANY_TAG = r"</?[A-Za-z][^>]*>"
_HTML_SPACE = r"[ \t\r\n\f]+"
_HTML_SPACE_TRIM = r"^[ \t\r\n\f]+|[ \t\r\n\f]+\z"


# The code points U+0000..U+0020 themselves, for a regex-free trim.
_CTRL_CHARS = "".join(chr(c) for c in range(0x21))


def java_trim(col: Column) -> Column:
    """Strip code points up to U+0020 from both ends (tabs go; U+3000 stays)."""
    return F.btrim(col, F.lit(_CTRL_CHARS))


# ---------------------------------------------------------------- HTML


_REFERENCE = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def _decode_one(match: re.Match) -> str:
    body = match.group(1)
    if body.startswith("#"):
        return html.unescape(match.group(0))
    return html.entities.html5.get(body + ";", match.group(0))


def decode_references(text: str | None) -> str | None:
    """Decode named and numeric character references in one left-to-right pass.

    A single pass is the same as decoding every other reference first and
    ``&amp;`` last: ``&amp;amp;`` becomes ``&amp;``.  Unknown names stay as
    written.
    """
    if text is None or "&" not in text:
        return text
    return _REFERENCE.sub(_decode_one, text)


# Plain rather than Arrow functions work on texts: they hold a hundred rows at once, not ten thousand.
_decode_references_udf = F.udf(decode_references, StringType(), useArrow=False)


def html_to_text(col: Column) -> Column:
    """Visible text of an HTML document.

    Script, style and comment bodies are removed, block tags become one
    space, other tags vanish, character references are decoded, and
    whitespace runs collapse to one space.  JSON-style escapes are left as
    stored.
    """
    s = F.regexp_replace(col, _INVISIBLE, "")
    s = F.regexp_replace(s, _BLOCK, " ")
    s = F.regexp_replace(s, _ANY_TAG, "")
    s = _decode_references_udf(s)
    s = F.regexp_replace(s, _HTML_SPACE, " ")
    return F.regexp_replace(s, _HTML_SPACE_TRIM, "")


# ---------------------------------------------------------------- text


def normalize_text(col: Column, strip_latin: bool = True) -> Column:
    """Delete CRLF pairs, punctuation and symbols, optionally ASCII letters; collapse spaces.

    Digits, accented and full-width letters and a lone LF survive; nothing
    is lower-cased or trimmed.
    """
    s = F.regexp_replace(col, r"\r\n", "")
    s = F.regexp_replace(s, r"[\p{P}\p{S}]", "")
    if strip_latin:
        s = F.regexp_replace(s, r"[a-zA-Z]", "")
    return F.regexp_replace(s, r" +", " ")


def tokenize(col: Column) -> Column:
    """Split at single U+0020 separators, dropping trailing empty pieces, and trim each piece.

    An empty line gives one empty token and an all-space line gives none;
    leading and inner empty pieces stay as empty strings.
    """
    without_trailing = F.regexp_replace(col, r" +\z", "")
    pieces = F.split(without_trailing, " ", -1)
    split = (
        F.when(col == "", F.array(F.lit("")))
        .when(without_trailing == "", F.array().cast("array<string>"))
        .otherwise(pieces)
    )
    return F.transform(split, java_trim)


def filter_short_tokens(tokens: Column) -> Column:
    """Keep tokens of at least two UTF-16 code units (one supplementary character counts as two)."""
    return F.filter(
        tokens,
        lambda t: (F.length(t) >= 2) | ((F.length(t) == 1) & (F.octet_length(t) == 4)),
    )


def filter_tokens_by_bytes(tokens: Column, min_bytes: int = 5) -> Column:
    """Keep tokens whose UTF-8 encoding has at least ``min_bytes`` bytes."""
    return F.filter(tokens, lambda t: F.octet_length(t) >= min_bytes)


def flatten_lines(col: Column) -> Column:
    """Replace CR and LF by spaces so a document is one line."""
    return F.regexp_replace(col, r"[\r\n]", " ")
