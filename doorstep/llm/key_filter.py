"""A bit table of 64-bit keys that lets tasks skip rows which cannot match in a later join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table (512 KB), whatever the number of keys; more keys only let more rows pass.
BITS = 1 << 22


class KeyFilter:
    """Says of every key it was built from that it may be there, and of most others that they are not."""

    def __init__(self, keys: DataFrame, column: str):
        place = F.shiftrightunsigned(F.col(column), 64 - (BITS.bit_length() - 1))
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        words = (
            keys.select(place.alias("place"))
            .groupBy((F.col("place") / 64).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .collect()
        )
        table = np.zeros(BITS // 64, dtype=np.int64)
        table[[w.word for w in words]] = [w.bits for w in words]
        self.table = table.view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """A boolean for each unsigned 64-bit key."""
        place = keys >> np.uint64(64 - (BITS.bit_length() - 1))
        return (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0
