"""Portable, partition-independent pseudo-random numbers.

``uniform(seed, purpose, member, key)`` is the first 13 hex digits of
``md5('seed:purpose:member:key')`` read as a 52-bit integer and divided by
2**52.  The same value is produced by any engine that has md5, so samples are
repeatable regardless of partitioning, row order or cluster size, unlike
``rand()`` or ``monotonically_increasing_id()``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
HASH_SCALE = float(2**HASH_BITS)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def hash52(seed, purpose, member, key) -> Column:
    """52-bit integer hash of ``seed:purpose:member:key`` as a bigint column."""
    text = F.concat_ws(":", _as_col(seed), _as_col(purpose), _as_col(member), _as_col(key))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def quick_hash52(seed, purpose, member, key) -> Column:
    """Like :func:`hash52` and many times faster, but only Spark repeats it: for draws inside a training run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(py_hash52(seed, purpose, "", "")), member, key), 64 - HASH_BITS)


def uniform(seed, purpose, member, key) -> Column:
    """Uniform draw in [0, 1) keyed by its arguments."""
    return hash52(seed, purpose, member, key) / F.lit(HASH_SCALE)


def py_hash52(seed, purpose, member, key) -> int:
    """Driver-side twin of :func:`hash52` for parameter-sized draws."""
    text = f"{seed}:{purpose}:{member}:{key}".encode()
    return int(hashlib.md5(text).hexdigest()[:13], 16)


def py_uniform(seed, purpose, member, key) -> float:
    """Driver-side twin of :func:`uniform`."""
    return py_hash52(seed, purpose, member, key) / HASH_SCALE


def half_even(x: float) -> int:
    """Python's round(): half to even, as sample sizes are defined."""
    return int(round(x))
