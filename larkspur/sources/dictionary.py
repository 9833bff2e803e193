"""Code-to-name data dictionaries.

A dictionary is small by nature (one row per code), but nothing here assumes it: loading it
runs one aggregate that both validates it and measures it, and the measured size decides
whether lookups broadcast it or fall back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dictionary that is broadcast to every task (rows and UTF-8 bytes of its text), and
# largest one inlined into the plan as a map literal.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
INLINE_ROW_LIMIT = 10_000


class DictionaryConflictError(ValueError):
    """A code maps to more than one name."""


@dataclass(frozen=True)
class Dictionary:
    """A validated dictionary: one row per code, with its name, its code count and text bytes."""

    table: DataFrame
    key: str
    value: str
    size: int
    text_bytes: int = 0

    @property
    def broadcastable(self) -> bool:
        return self.size <= BROADCAST_ROW_LIMIT and self.text_bytes <= BROADCAST_BYTE_LIMIT

    @property
    def inlinable(self) -> bool:
        return self.size <= INLINE_ROW_LIMIT

    def lookup_table(self, code_alias: str, name_alias: str) -> DataFrame:
        """The dictionary under private column names, broadcast when its size allows."""
        t = self.table.select(F.col(self.key).alias(code_alias), F.col(self.value).alias(name_alias))
        return F.broadcast(t) if self.broadcastable else t

    def as_map(self) -> Column:
        """The dictionary as a ``map<string,string>`` literal, for in-place lookups.

        Only for dictionaries of at most :data:`INLINE_ROW_LIMIT` codes, which are collected to
        the driver once to build the literal.
        """
        if not self.inlinable:
            raise ValueError(
                f"dictionary has {self.size} codes; use a join for more than {INLINE_ROW_LIMIT}"
            )
        pairs = self.table.orderBy(self.key).collect()
        if not pairs:
            return F.create_map().cast("map<string,string>")
        flat = []
        for row in pairs:
            flat += [F.lit(row[0]), F.lit(row[1])]
        return F.create_map(*flat)


def load_dictionary(df: DataFrame, key: str = "state_abbr", value: str = "state_name") -> Dictionary:
    """Validate a code-to-name table and collapse identical repeats.

    Values are taken as they are, with no trimming or case change.  Rows with a NULL code can
    never match and are dropped.  Raises :class:`DictionaryConflictError` when a code has two
    different names; the job then produces nothing.
    """
    pairs = df.select(key, value).where(F.col(key).isNotNull()).distinct()
    text = F.octet_length(F.col(key)) + F.coalesce(F.octet_length(F.col(value)), F.lit(0))
    per_code = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("names"), F.sum(text).alias("bytes")
    )
    stats = per_code.agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("names") > 1).alias("conflicts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    ).first()
    if stats["conflicts"]:
        sample = [r[0] for r in per_code.where(F.col("names") > 1).orderBy(key).limit(5).collect()]
        raise DictionaryConflictError(
            f"{stats['conflicts']} code(s) have more than one name in column {value!r}, e.g. {sample}"
        )
    return Dictionary(pairs, key, value, int(stats["codes"]), int(stats["bytes"]))
