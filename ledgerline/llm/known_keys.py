"""Tables of bits that tell which 64-bit keys cannot occur among a set of keys.

A table has a fixed number of bits however many keys there are, so it may go to
every task. It lets rows be dropped before they are joined; some keys that do not
occur pass, and the join decides on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def table_of(keys: DataFrame) -> Broadcast:
    """The table of the first column of ``keys``, put together where the keys are."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    words = keys.groupBy(F.floor(bit / 64).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")
    ).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_occur(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    bit = keys.view(np.uint64) % np.uint64(BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
