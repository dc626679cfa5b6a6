"""Deterministic, partition-independent random choices.

Sampling decisions come from a hash of the seed and the row key, never from
the row's position, so the same seed and data always give the same rows,
however Spark partitions or retries the work.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of leading hex digits of the row hash used as a bucket (16**4 buckets).
BUCKET_HEX_DIGITS = 4

_UNIT = float(1 << 53)


def row_hash(seed: int, *keys: Column) -> Column:
    """Hex md5 of ``seed:key1:key2...``; orders rows pseudo-randomly."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys]))


def hash_bucket(hex_hash: Column) -> Column:
    return F.substring(hex_hash, 1, BUCKET_HEX_DIGITS)


def uniform(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) that is a fixed function of the seed and keys."""
    bits = F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)
