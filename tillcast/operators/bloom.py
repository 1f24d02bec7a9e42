"""A Bloom filter stored as a small table, used to pre-filter rows before a join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillcast.sources.scratch import materialise

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
# Maximum number of rows to broadcast. Beyond this cap, more keys raise the false positive rate.
MAX_WORDS = 2**21


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Neither output is shuffled. The key must have the same type in both DataFrames. ``keys_df`` is
    counted to size the filter unless ``n_keys`` is provided.
    """
    n_keys = keys_df.count() if n_keys is None else n_keys
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(key)
    word_index = (shiftrightunsigned(key_hash, 32) % n_words).alias("_word")
    offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = materialise(
        keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits")), "bloom"
    )

    joined = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
