import hashlib
import math

from larkspur.operators.sampling import head, sample_fraction, sample_n


def _rows(n=2000):
    """Made-up file lines for the test."""
    return [(f"in/{i % 7}.csv", i // 7 + 1, i) for i in range(n)] + [("in/0.csv", 1, 0)]


def test_sample_fraction_is_the_hash_rule(spark):
    df = spark.createDataFrame(_rows(), "source_file string, line_no bigint, v int").repartition(5)
    got = sorted(tuple(r) for r in sample_fraction(df, 0.1, 42).collect())
    limit = math.ceil(0.1 * 2**32)
    expected = sorted(
        r for r in _rows() if int(hashlib.md5(f"42:{r[0]}:{r[1]}".encode()).hexdigest()[:8], 16) < limit
    )
    assert got == expected


def test_sample_n_exact_and_repeatable(spark):
    df = spark.createDataFrame(_rows(), "source_file string, line_no bigint, v int")
    a = sorted(tuple(r) for r in sample_n(df, 50, 42).collect())
    b = sorted(tuple(r) for r in sample_n(df.repartition(9), 50, 42).collect())
    assert a == b and len(a) == 50
    assert sample_n(df.limit(10), 50).count() == 10


def test_head_order(spark):
    df = spark.createDataFrame(_rows(30), "source_file string, line_no bigint, v int")
    got = [(r.source_file, r.line_no) for r in head(df, 5).collect()]
    assert got == sorted((r[0], r[1]) for r in _rows(30))[:5]
