"""Reproducible randomness: seeded hashes that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A non-negative 63-bit hash of ``keys`` under ``seed``.

    Equal inputs give equal values on every run and partitioning, so ordering
    by it is a reproducible permutation.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols).bitwiseAND(F.lit(_MASK))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A reproducible draw in [0, 1) per distinct ``keys``."""
    return (seeded_hash(seed, *keys) % F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def seeded_int(seed: int, low: int, high: int, *keys: Column | str) -> Column:
    """A reproducible integer in ``[low, high]`` per distinct ``keys``."""
    span = high - low + 1
    return (F.lit(low) + seeded_hash(seed, *keys) % F.lit(span)).cast("int")
