"""Seeded hashes that give repeatable, partitioning-independent row selections."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(seed: int | str, *key_cols: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:<key1>:<key2>...'``.

    Integral keys are rendered in decimal.  The value depends only on the seed and the key, never
    on partitioning or row order, so the same parameters always select the same rows.
    """
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def hash_prefix_value(h: Column) -> Column:
    """The number formed by the first eight hex digits of a hex digest (0 to 2^32 - 1)."""
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")


def fraction_threshold(fraction: float) -> int:
    """``ceil(fraction * 2^32)``: rows whose hash prefix is below it form the sample."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return math.ceil(fraction * 2**32)
