"""Sketches, samples and streamed counts stay within their stated errors and keep their laws."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from larkspur.operators.sampling import sample_for_totals
from larkspur.plans import people
from larkspur.sources.drops import PERSON_FIELDS
from larkspur.streaming import jobs


def test_year_profiles_stay_within_their_errors(spark, data_root):
    rows = people.people(spark, f"{data_root}/sf0.01").select("drop_month", *PERSON_FIELDS).collect()
    number = lambda month: int(month[:4]) * 12 + int(month[5:])
    found = people.year_profile(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == 7 * len({r.drop_month for r in rows})
    for p in found:
        year = [r[p.column_name] for r in rows if 0 <= number(p.drop_month) - number(r.drop_month) < 12]
        values = [v for v in year if v is not None]
        counts, n = Counter(values), len(values)
        assert (p.row_count, p.null_count) == (len(year), len(year) - n)
        assert abs(p.approx_distinct - len(counts)) <= max(1, 0.05 * len(counts))
        lengths = sorted(map(len, values))
        places = [i for i, length in enumerate(lengths, 1) if length == p.median_length]
        assert min(abs(i - n / 2) for i in places) <= max(1, 0.01 * n)
        listed = set(p.frequent_values)
        assert len(listed) == len(p.frequent_values)
        assert {v for v, c in counts.items() if c > 0.02 * n} <= listed <= {v for v, c in counts.items() if c >= 0.01 * n}


def test_weighted_samples_estimate_totals(spark, data_root):
    sf = f"{data_root}/sf0.01"
    amounts = people.people(spark, sf).dropDuplicates(["source_file", "line_no"]).select("source_file", "line_no", "drop_month", F.length("bio").alias("amount"))
    totals = {r[0]: r[1] for r in amounts.groupBy("drop_month").agg(F.sum("amount")).collect()}
    whole, sums = sum(totals.values()), []
    for seed in range(12):
        sample = people.sample_for_totals(spark, sf, 300, seed).collect()
        assert len(sample) == 300 and all(r.weight >= r.amount > 0 for r in sample)
        error = whole / 299
        estimate = defaultdict(float)
        for r in sample:
            estimate[r.drop_month] += r.weight
        assert all(abs(estimate[m] - t) <= 5 * (error + (t * error) ** 0.5) for m, t in totals.items())
        sums.append(sum(estimate.values()))
    assert abs(sum(sums) / len(sums) / whole - 1) < 0.05
    few = sample_for_totals(amounts.repartition(7), "amount", 10**6)
    assert few.where("weight != amount").count() == 0 and few.agg(F.sum("weight")).first()[0] == whole


def test_months_close_whatever_the_batches(spark, data_root, scratch):
    rows = people.people(spark, f"{data_root}/sf0.01")
    results = []
    for name, parts in (("one", 1), ("many", 5)):
        out = f"{scratch}/{name}"
        for part in range(parts):
            # Arrivals are dealt out without regard to their time, and the stream stops after each.
            rows.where(F.pmod(F.hash("source_file", "line_no", F.rand(3)), F.lit(parts)) == part).write.mode("append").parquet(f"{out}/landing")
            jobs.month_close_stream(spark, f"{out}/landing", out, f"{out}/checkpoint", files_per_batch=2)
        jobs.close_months(spark, out)
        late = jobs.read_late_records(spark, out)
        results.append((sorted(map(repr, jobs.read_closed_months(spark, out).collect())), sorted(map(repr, late.collect()))))
        in_time = jobs.read_closed_months(spark, out).agg(F.sum("records")).first()[0]
        assert in_time + late.count() == rows.select("source_file", "line_no").distinct().count()
    assert results[0] == results[1] and results[0][1]
