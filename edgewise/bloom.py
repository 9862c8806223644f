"""A Bloom filter made of built-in expressions, for dropping rows early when the wanted keys are too many to broadcast.

A key sets one bit in each word of one block (Putze, Sanders and Singler, 2007). Blocks are rows: an aggregation builds
them and a broadcast join probes them, so the probed rows never move. That takes two bytes a key however long it is.
"""

import math

from pyspark.sql import DataFrame

from edgewise.functions.sql import identifier, aliased_columns

WORDS_PER_BLOCK = 8
# About one unwanted key in a thousand passes.
BITS_PER_KEY = 16
# The bound on the broadcast: 32 MB of bits. Beyond 16 million keys more unwanted ones pass; wanted ones always do.
MAX_BLOCKS = 2**19


def add_bloom_match_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add the flag ``name``: true for all ``rows`` that match one of the ``keys``, and for few others."""
    n_blocks = min(
        max(math.ceil(keys.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1),
        MAX_BLOCKS,
    )
    key = ", ".join(map(identifier, keys.columns))
    hashes = aliased_columns(
        _block=f"pmod(xxhash64({key}), {n_blocks})", _bits=f"xxhash64({key}, 1)"
    )
    bits = {
        f"_word_{k}": f"int(shiftrightunsigned(_bits, {6 * k}) & 63)"
        for k in range(WORDS_PER_BLOCK)
    }

    # Equal values hash alike only if their types are equal too.
    alike = keys.select(
        [keys[column].cast(rows.schema[column].dataType) for column in keys.columns]
    )
    words = {word: f"bit_or(shiftleft(1L, {bit}))" for word, bit in bits.items()}
    blocks = alike.select(hashes).groupBy("_block").agg(*aliased_columns(**words))
    all_set = " AND ".join(f"getbit({word}, {bit}) = 1" for word, bit in bits.items())
    probed = rows.select("*", *hashes).join(blocks.hint("broadcast"), "_block", "left")
    return probed.selectExpr(
        *map(identifier, rows.columns), f"coalesce({all_set}, false) AS {name}"
    )
