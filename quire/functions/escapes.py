r"""Text that an export has escaped like a JSON string (``\"``, ``\/``, ``中``)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SIGN = re.compile(r'["/]')
_BARE_SIGN = re.compile(r'(?<!\\)["/]')
_ESCAPE = re.compile(r'\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})|\\u([0-9a-fA-F]{4})|\\(["/\\bfnrt])')
_MEANING = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


def _character(match: re.Match) -> str:
    high, low, code, sign = match.groups()
    if sign:
        return _MEANING.get(sign, sign)
    if high:
        return chr(0x10000 + ((int(high, 16) - 0xD800) << 10) + int(low, 16) - 0xDC00)
    value = int(code, 16)
    return match.group(0) if 0xD800 <= value < 0xE000 else chr(value)


def unescape(text: str | None) -> str | None:
    """``text`` with its escapes resolved, if every quote and slash in it is escaped; else as it is."""
    if text is None or not _SIGN.search(text) or _BARE_SIGN.search(text):
        return text
    return _ESCAPE.sub(_character, text)


# A plain function holds a hundred texts at once, an Arrow function ten thousand.
_unescaped = F.udf(unescape, StringType(), useArrow=False)


def unescaped(col: Column) -> Column:
    return _unescaped(col)
