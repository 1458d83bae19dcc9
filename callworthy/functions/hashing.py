"""Pseudo-random values derived from key hashes, deterministic across retries and repartitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    cos,
    lit,
    log1p,
    md5,
    shiftrightunsigned,
    sqrt,
    substring,
    xxhash64,
)

_MANTISSA_BITS = 53


def shuffle_key(key: str, salt: str) -> Column:
    """Return the hex MD5 of ``salt:key``, a pseudo-random sort key reproducible in any SQL engine."""
    return md5(concat(lit(f"{salt}:"), col(key).cast("string")))


def hash_percent(key: str, salt: str) -> Column:
    """Return a hash bucket from 0 to 99, based on the first eight hex digits of ``shuffle_key``."""
    return conv(substring(shuffle_key(key, salt), 1, 8), 16, 10).cast("bigint") % 100


def uniform(salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample in [0, 1). Different salts give independent samples for the same keys."""
    bits = shiftrightunsigned(xxhash64(lit(salt), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def standard_normal(salt: str, *keys: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-uniform(f"{salt}:radius", *keys)))
    return radius * cos(2 * math.pi * uniform(f"{salt}:angle", *keys))
