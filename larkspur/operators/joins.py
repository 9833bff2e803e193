"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a measured side may have to be broadcast.
BROADCAST_KEY_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_KEY_LIMIT, known_bound: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    ``known_bound`` is an upper bound on the rows of ``df`` that the caller has already
    measured (for example the rows of the batch it was derived from); when it is within the
    limit no count is needed.  Otherwise counting costs one small job.  Above the limit the
    join stays a shuffle join, where adaptive execution splits a skewed key's partition
    across tasks.
    """
    if known_bound is not None and known_bound <= limit:
        return F.broadcast(df)
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
