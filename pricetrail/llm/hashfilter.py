"""A bit per hash of a set, of bounded size, to skip most rows that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 32 bits a hash, and 16 MB at most: beyond that the filter lets more rows through.
LEAST_BITS, MOST_BITS = 16, 27


def filter_bits(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of a long column with distinct values."""
    size = min(max((32 * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.col(column).bitwiseAND(F.lit((1 << size) - 1))
    set_bytes = hashes.groupBy(F.shiftright(place, 3).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast({column} & 7 as int))")).alias("bits")
    )
    rows = set_bytes.toArrow()
    out = np.zeros(1 << (size - 3), dtype=np.uint8)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags of the unsigned hashes that may be in the set; never false for one that is."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
