"""Keyed views of delivered records: the latest record per key, and every record as a version.

Both depend only on the set of records, so records may arrive in any order or more than once.
Records without a key share the NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ranking import ordered_position, row_numbers

LATEST_ORDER = ("received_at", "source_file", "line_no")
# Most records one key may have for its versions to be numbered by a window in one task.
WINDOW_GROUP_LIMIT = 100_000


def latest_records(records: DataFrame, keys=("person_id",), order=LATEST_ORDER) -> DataFrame:
    """Per key, the record greatest in ``order``.

    Each task first reduces its own records to one candidate per key, so a key with very many
    records costs no more than others after the shuffle.
    """
    chosen = records.groupBy(*keys).agg(F.max_by(F.struct(*records.columns), F.struct(*order)).alias("_latest"))
    return chosen.select("_latest.*")


def version_records(
    records: DataFrame,
    key: str = "person_id",
    order=LATEST_ORDER,
    work_dir: str | None = None,
    window_limit: int = WINDOW_GROUP_LIMIT,
) -> DataFrame:
    """Number each key's records: ``version`` (1-based in ``order``), ``valid_to`` and ``is_current``.

    ``records`` holds every record once.  When the largest key has at most ``window_limit``
    records, a window partitioned by the key numbers them in one shuffle.  Above it a single key
    could overload its task, so versions come from :func:`row_numbers`, which sorts by range,
    and ``valid_to`` -- the next version's ``received_at`` -- is found by joining on
    ``(key, version)``, a key no hot person can skew.  Both ways give the same rows.
    """
    largest = records.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest <= window_limit:
        w = Window.partitionBy(key).orderBy(*order)
        return records.select(
            *records.columns,
            F.row_number().over(w).cast("int").alias("version"),
            F.lead("received_at").over(w).alias("valid_to"),
            F.lead(F.lit(True)).over(w).isNull().alias("is_current"),
        )
    numbered = row_numbers(records, list(order), within=[key], output="version", work_dir=work_dir).withColumn(
        "version", F.col("version").cast("int")
    )
    following = numbered.select(
        F.col(key).alias("_nk"),
        (F.col("version") - 1).alias("_nv"),
        F.col("received_at").alias("valid_to"),
    )
    joined = numbered.join(
        following, F.col(key).eqNullSafe(F.col("_nk")) & (F.col("version") == F.col("_nv")), "left"
    )
    return joined.select(*records.columns, "version", "valid_to", F.col("_nv").isNull().alias("is_current"))


def versions_as_of(versions: DataFrame, events: DataFrame, at: str, key: str = "person_id", work_dir: str | None = None) -> DataFrame:
    """The version of each event's key that was in force at the event's time ``at``.

    ``versions`` comes from :func:`version_records`, and ``events`` has a unique ``event_id``.  The
    version in force is the last one received at or before ``at``.  Its number is how many versions
    precede the event in the common order of time, which :func:`ordered_position` finds without
    gathering a key in one task.  Returns ``event_id`` and ``version``, 0 if there was none yet.
    """
    order = ["_at", "_event", "source_file", "line_no", "event_id"]
    past = versions.select(key, F.col("received_at").alias("_at"), F.lit(0).alias("_event"), "source_file", "line_no", F.lit(1).alias("_n"))
    asked = events.select(key, F.col(at).alias("_at"), F.lit(1).alias("_event"), "event_id", F.lit(0).alias("_n"))
    merged = past.unionByName(asked, allowMissingColumns=True)
    placed = ordered_position(merged, order, [key], "_n", "version", work_dir)
    return placed.where("_event = 1").select("event_id", F.col("version").cast("int").alias("version"))
