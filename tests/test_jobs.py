"""Jobs over the given tables keep their laws: row counts, shares, idempotence, brute-force parsing."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from larkspur.plans import deliveries, people


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_enrich_keeps_every_row(spark, sf):
    raw = people.people(spark, sf)
    out = people.enrich_people(spark, sf)
    assert out.count() == raw.count()
    assert out.columns[:10] == ["person_id", "name", "gender", "birthdate", "state", "zipcode", "bio", "start_date", "start_date_description", "sd"]


def test_enriched_output_passes_the_suite(spark, sf):
    report = {(r.stage, r.check_name): r.passed for r in people.check_suite(spark, sf).collect()}
    assert report[("enriched", "all")] and not report[("raw", "all")]
    assert len(report) == 10


def test_state_shares_sum_to_one(spark, sf):
    total = people.state_distribution(spark, sf).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_code_swap_variants_agree(spark, sf):
    j = {(r.source_file, r.line_no, r.person_id): r.state for r in people.code_swap_join(spark, sf).collect()}
    m = {(r.source_file, r.line_no, r.person_id): r.state for r in people.code_swap_map(spark, sf).collect()}
    k = {(r.source_file, r.line_no, r.person_id): r.state for r in people.code_swap_keep(spark, sf).collect()}
    assert j == m
    assert all(k[key] == v for key, v in j.items() if v is not None)


def test_text_lengths_law(spark, sf):
    bad = people.text_lengths(spark, sf).where(F.col("bio_clean_chars") > F.col("bio_chars")).count()
    assert bad == 0


def test_divert_loses_no_date_text(spark, sf):
    raw = people.people(spark, sf).select("source_file", "line_no", F.col("start_date").alias("raw"))
    out = people.enrich_divert_dates(spark, sf)
    joined = raw.join(out.dropDuplicates(["source_file", "line_no"]), ["source_file", "line_no"])
    lost = joined.where(F.col("raw").isNotNull() & F.col("start_date").isNull() & F.col("start_date_description").isNull())
    both = joined.where(F.col("start_date").isNotNull() & F.col("start_date_description").isNotNull())
    assert lost.count() == 0 and both.count() == 0


def _python_parse(body):
    rows = list(csv.reader(io.StringIO(body, newline="")))
    return rows[0], rows[1:]


def test_body_parser_matches_python_csv_on_deliveries(spark, sf):
    """Brute force over the latest delivered bodies; values compared ignoring the NULL/'' split
    (Python's reader cannot tell them apart) and CRs before LF inside values."""
    latest = {}
    for r in deliveries.deliveries(spark, sf).collect():
        if r.file_name not in latest or r.arrived_at > latest[r.file_name].arrived_at:
            latest[r.file_name] = r
    expected = {}
    for name, r in latest.items():
        header, records = _python_parse(r.body)
        for no, rec in enumerate(records, start=1):
            if len(rec) == len(header):
                values = dict(zip(header, rec))
                expected[(name, no)] = tuple(values.get(f, "").replace("\r\n", "\n") for f in ("name", "gender", "birthdate", "state", "zipcode", "bio", "start_date"))
    got = {
        (r.file_name, r.record_no): tuple((r[f] or "").replace("\r\n", "\n") for f in ("name", "gender", "birthdate", "state", "zipcode", "bio", "start_date"))
        for r in deliveries.csv_scan_multiline(spark, sf).collect()
    }
    assert got == expected


def test_malformed_plus_parsed_cover_all_records(spark, sf):
    latest = deliveries.deliveries(spark, sf).groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    counted = deliveries.csv_drop_inventory(spark, sf).join(latest, ["file_name", "arrived_at"])
    malformed, records = counted.agg(F.sum("malformed"), F.sum("records")).first()
    assert malformed == deliveries.csv_malformed_records(spark, sf).count()
    assert records - malformed == deliveries.csv_scan_multiline(spark, sf).count() > 0


@pytest.mark.parametrize("job", ["enrich_people", "check_suite", "monthly_quality_trend"])
def test_jobs_agree_with_ansi_on_and_off(spark, sf, job):
    fn = getattr(people, job)
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(sorted(map(str, fn(spark, sf).collect())))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]


def test_file_reader_agrees_with_body_parser(spark, sf, tmp_path):
    """Delivered bodies written out as files and read with the CSV file reader give the same
    records as parsing the bodies in their rows (for files in header order, none malformed)."""
    from larkspur.sources.drops import PERSON_FIELDS
    from larkspur.sources.files import read_csv

    inventory = {r.file_name: r for r in deliveries.csv_drop_inventory(spark, sf).collect()}
    latest = {}
    for r in deliveries.deliveries(spark, sf).collect():
        if r.file_name not in latest or r.arrived_at > latest[r.file_name].arrived_at:
            latest[r.file_name] = r
    chosen = [
        n for n, r in latest.items()
        if inventory[n].arrived_at == r.arrived_at and inventory[n].header_in_order
        and inventory[n].malformed == 0 and inventory[n].records > 0
    ]
    assert chosen
    for i, name in enumerate(chosen):
        with open(tmp_path / f"f{i}.csv", "w", newline="") as fh:
            fh.write(latest[name].body)
    from_files = read_csv(spark, str(tmp_path), schema=", ".join(f"{c} string" for c in PERSON_FIELDS))
    parsed = deliveries.csv_scan_multiline(spark, sf).where(F.col("file_name").isin(chosen))
    from collections import Counter

    norm = lambda rows: Counter(tuple(None if v is None else v.replace("\r\n", "\n") for v in r) for r in rows)
    assert norm(from_files.collect()) == norm(parsed.select(*PERSON_FIELDS).collect())


def test_month_reconciliation_adds_up(spark, sf):
    rec = {r.drop_month: r for r in deliveries.month_reconciliation(spark, sf).collect()}
    raw = people.people(spark, sf)
    assert sum(r.landed_rows for r in rec.values()) == raw.count()
    assert sum(r.delivered_records for r in rec.values()) == deliveries.csv_scan_multiline(spark, sf).count()
    assert sum(r.set_aside for r in rec.values()) == deliveries.csv_malformed_records(spark, sf).count()
    assert all(r.record_gap == r.delivered_records - r.landed_records for r in rec.values())
