"""Column expressions over vectors held as arrays.

Quantised vectors are ``array<bigint>``; squared distances between them are
exact integers, so nearest-neighbour ranks never depend on rounding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

# Fixed-point scale of quantised vectors: five decimal places.
QUANT_SCALE = 100_000


def quantize(vec: Column, scale: int = QUANT_SCALE, offset: float = 0.0) -> Column:
    """Each component as a double, plus ``offset``, times ``scale``, truncated toward zero.

    A component that no 64-bit integer can hold (NaN, infinite or too large) becomes null.
    """
    def one(x):
        v = x.cast("double")
        if offset:
            v = v + F.lit(float(offset))
        return (v * F.lit(float(scale))).try_cast("bigint")

    return F.transform(vec, one)


def euclidean_distance(a: Column, b: Column) -> Column:
    """L2 distance between two double arrays; null when lengths differ."""
    def sq(x, y):
        d = x.cast("double") - y.cast("double")
        return d * d

    total = F.aggregate(F.zip_with(a, b, sq), F.lit(0.0), lambda acc, d: acc + d)
    return F.when(F.size(a) == F.size(b), F.sqrt(total))


def long_squared_distance(a: Column, b: Column) -> Column:
    """Exact squared distance between two ``array<bigint>`` vectors; null when lengths differ."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(diffs, F.lit(0).cast("bigint"), lambda acc, d: acc + d)
    return F.when(F.size(a) == F.size(b), total)


def z_value(ints: Column, bits: int) -> Column:
    """Morton key of a non-negative integer vector as a string of ``bits * n`` zeros and ones.

    Bits go most significant first and, within one bit position, component 0
    first.  A null component or one outside ``0 .. 2**bits - 1`` gives null.
    """
    limit = (1 << bits) - 1
    in_range = F.forall(ints, lambda v: v.isNotNull() & (v >= 0) & (v <= F.lit(limit)))
    planes = F.transform(
        F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)),
        lambda b: F.array_join(
            F.transform(ints, lambda v: F.getbit(v, b).cast("string")),
            "",
        ),
    )
    return F.when(in_range, F.array_join(planes, ""))


def morton_bytes(values, bits: int):
    """Morton keys of a batch of integer vectors as bytes (None where out of range).

    ``values`` is a sequence of equal-length integer vectors; bit positions
    run most significant first and, within one, component 0 first; the bit
    string is right-padded with zeros to whole bytes.
    """
    out = [None] * len(values)
    rows = [i for i, v in enumerate(values) if v is not None and all(x is not None for x in v)]
    if not rows:
        return out
    mat = np.array([list(values[i]) for i in rows], dtype=np.int64)
    ok = ((mat >= 0) & (mat < (1 << bits))).all(axis=1)
    planes = np.empty((len(rows), bits, mat.shape[1]), dtype=np.uint8)
    for place in range(bits):
        planes[:, place] = (mat >> (bits - 1 - place)) & 1
    packed = np.packbits(planes.reshape(len(rows), -1), axis=1)
    for j, i in enumerate(rows):
        if ok[j]:
            out[i] = packed[j].tobytes()
    return out


def z_bytes(ints: Column, bits: int) -> Column:
    """The Morton key of ``z_value`` packed into bytes, computed with NumPy per Arrow batch.

    Keys of equal length keep their order and take an eighth of the space
    of the bit string in sorts and shuffles.
    """
    @pandas_udf(BinaryType())
    def pack(vectors: pd.Series) -> pd.Series:
        return pd.Series(morton_bytes(list(vectors), bits), dtype=object)

    return pack(ints)
