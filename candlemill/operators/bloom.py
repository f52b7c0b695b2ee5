"""A Bloom filter in built-in expressions, for key sets that are too large to broadcast themselves.

The filter is a table of blocks, and a key sets one bit in each word of its block (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). So building it is one
aggregate, and asking it is one broadcast join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.skew import broadcast_rows

_WORDS_PER_BLOCK = 8
# With so many keys in a block, about one stranger in a thousand gets through.
_KEYS_PER_BLOCK = 32
# With so many, about every second one does.
_MAX_KEYS_PER_BLOCK = 160


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Without shuffling the rows, keep all that have one of ``count`` keys, and few others.

    The filter has no more blocks than may be broadcast. If that is too few, all rows are kept.
    """
    n_blocks = min(
        math.ceil(count / _KEYS_PER_BLOCK), broadcast_rows(rows.sparkSession)
    )
    if not 0 < count <= n_blocks * _MAX_KEYS_PER_BLOCK:
        return rows
    kinds = dict(rows.dtypes)
    key = ", ".join(f"CAST(`{name}` AS {kinds[name]})" for name in keys.columns)
    hashed = (
        f"pmod(xxhash64({key}), {n_blocks}) AS _bloom",
        f"xxhash64(1, {key}) AS _draw",
    )
    bits = {
        f"_word_{n}": f"shiftleft(1L, int((_draw >> {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    words = (F.expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items())
    blocks = keys.selectExpr(*hashed).groupBy("_bloom").agg(*words)
    return (
        rows.selectExpr("*", *hashed)
        .join(F.broadcast(blocks), "_bloom")
        .where(" AND ".join(f"({word} & {bit}) != 0" for word, bit in bits.items()))
        .drop("_bloom", "_draw", *bits)
    )
