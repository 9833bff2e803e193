"""The physical plans keep their intended shape: broadcast lookups, one scan, pruned columns."""

from larkspur.plans import deliveries, people


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_broadcasts_and_never_shuffles_records(spark, data_root):
    plan = _plan(people.enrich_people(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchanges belong to the dictionary side (its distinct and its broadcast).
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line:
            assert "state_abbr" in line


def test_check_suite_is_one_pruned_scan(spark, data_root):
    plan = _plan(people.check_suite(spark, f"{data_root}/sf0.001"))
    scans = [l for l in plan.split("\n") if "FileScan parquet" in l and "person_rows" in l]
    assert len(scans) == 1
    assert "received_at" not in scans[0] and "person_id" not in scans[0]


def test_filters_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    df = people.enrich_people(spark, f"{data_root}/sf0.001").where(F.col("drop_month") == "2024-11")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(drop_month), EqualTo(drop_month,2024-11)]" in plan


def test_bodies_are_parsed_once(spark, data_root):
    plan = _plan(deliveries.csv_scan_multiline(spark, f"{data_root}/sf0.001"))
    filters = [line for line in plan.split("\n") if "Filter" in line and "FileScan" not in line]
    assert filters and not any("regexp_extract_all" in line for line in filters)
    assert sum("regexp_extract_all" in line for line in plan.split("\n")) <= 2


def test_single_checks_read_only_what_they_need(spark, data_root):
    assert "person_rows" not in _plan(people.check_type(spark, f"{data_root}/sf0.001"))
    assert "Join" not in _plan(people.check_whitespace(spark, f"{data_root}/sf0.001"))


def test_quantiles_never_gather_a_group_by_key(spark, data_root):
    plan = _plan(people.describe_numeric(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" not in plan
