"""Repeatable randomness, drawn from a row's key instead of its place in a partition."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from casecast.functions.columns import column

HASH_BITS = 63
PORTABLE_HASH_BITS = 32


def seeded_hash(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """A uniform integer below ``2 ** DRAW_BITS`` that depends only on its arguments.

    ``purpose`` keeps uses of one seed independent: a sample must not favour test rows.
    """
    hashed = xxhash64(lit(f"{purpose}|{seed}"), *map(column, keys))
    return shiftrightunsigned(hashed, 64 - HASH_BITS)


def bernoulli_mask(
    chance: float, keys: Sequence[str], seed: int, purpose: str
) -> Column:
    """True for each key with the given probability."""
    if not 0 <= chance <= 1:
        raise ValueError(f"a chance lies between 0 and 1, not at {chance}")
    return seeded_hash(keys, seed, purpose) <= int(chance * 2**HASH_BITS) - 1


def portable_hash(keys: Sequence[str], seed: int) -> Column:
    """The first 32 bits of the MD5 of ``seed|key|...``, which any other tool can recompute."""
    text = concat_ws("|", lit(str(seed)), *(column(key).cast("string") for key in keys))
    return conv(substring(md5(text), 1, PORTABLE_HASH_BITS // 4), 16, 10).cast("bigint")
