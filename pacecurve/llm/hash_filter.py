"""A bitmap of fixed size that tells which 64-bit hashes a table can't hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2 ** BITS bits (8 MB), however large the table is.
BITS = 26
_BUCKET = 4096


def hash_filter(rows: DataFrame, column: str = "hash", bits: int = BITS, probes: int = 1) -> np.ndarray:
    """Set ``probes`` bits per hash (1 or 2); Spark builds the bitmap in pieces of 4 KB.

    A larger table only fills the bitmap further, so more rows pass it; the
    exact join that follows stays right.  Two bits in a larger bitmap let far
    fewer wrong rows pass, where many hashes are asked for each row.
    """
    parts = [F.shiftrightunsigned(F.shiftleft(column, bits * i), 64 - bits) + 1 for i in range(probes)]
    rows = rows.select((F.explode(F.array(*parts)) if probes > 1 else parts[0]).alias("bit"))
    pieces = (rows.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros(1 << (bits - 3), np.uint8)
    for bucket, found in pieces:
        out[(bucket - 1) * _BUCKET:bucket * _BUCKET] = np.frombuffer(found, np.uint8)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray, probes: int = 1) -> np.ndarray:
    """Whether the table may hold each hash; false is certain."""
    bits = len(bitmap).bit_length() + 2
    out = np.zeros(len(hashes), bool)
    left = np.arange(len(hashes))
    for i in range(probes):
        bit = hashes[left] << np.uint64(bits * i) >> np.uint64(64 - bits)
        left = left[(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    out[left] = True
    return out
