import pytest

from larkspur.operators.cleansing import swap_codes, swap_codes_map
from larkspur.sources.dictionary import DictionaryConflictError, load_dictionary

# Made-up codes and names for the test.
CASES = [("OH", "Ohio", "Ohio"), ("DC", None, "DC"), ("oh", None, "oh"), (" OH", None, " OH"), (None, None, None)]


@pytest.fixture
def lookup(spark):
    rows = [("OH", "Ohio"), ("OH", "Ohio"), ("TX", "Texas")]
    return load_dictionary(spark.createDataFrame(rows, "state_abbr string, state_name string"))


def _people(spark):
    return spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "i int, state string, other string")


@pytest.mark.parametrize("swap", [swap_codes, swap_codes_map])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_swap_semantics(spark, lookup, swap, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _people(spark)
        nulled = swap(df, lookup, "state").orderBy("i").collect()
        kept = swap(df, lookup, "state", on_missing="keep").orderBy("i").collect()
        assert [r.state for r in nulled] == [c[1] for c in CASES]
        assert [r.state for r in kept] == [c[2] for c in CASES]
        assert swap(df, lookup, "state").columns == ["i", "state", "other"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_repeated_dictionary_rows_do_not_multiply(spark, lookup):
    df = _people(spark)
    assert lookup.size == 2
    assert swap_codes(df, lookup, "state").count() == df.count()


def test_conflicting_dictionary_fails(spark):
    rows = [("OH", "Ohio"), ("OH", "Ohio State")]
    with pytest.raises(DictionaryConflictError):
        load_dictionary(spark.createDataFrame(rows, "state_abbr string, state_name string"))


def test_output_column(spark, lookup):
    out = swap_codes(_people(spark), lookup, "state", output="state_name")
    assert out.columns == ["i", "state", "other", "state_name"]


def test_swap_is_broadcast_join(spark, lookup):
    plan = swap_codes(_people(spark), lookup, "state")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_dictionary_measures_its_size(spark, lookup):
    assert lookup.size == 2 and lookup.text_bytes == len("OHOhio") + len("TXTexas")
    assert lookup.broadcastable


def test_enrich_keeps_awkward_column_names(spark, lookup):
    from larkspur.operators.cleansing import enrich

    rows = [("a  b", "OH", "5/11/1930", "x", "y")]
    df = spark.createDataFrame(rows, "bio string, state string, start_date string, `first.name` string, `zip code` string")
    out = enrich(df, lookup)
    assert out.columns == ["bio", "state", "start_date", "start_date_description", "sd", "first.name", "zip code"]
    row = out.collect()[0]
    assert (row["bio"], row["state"], row["start_date"], row["first.name"]) == ("a b", "Ohio", "1930-05-11", "x")


@pytest.mark.parametrize("on_missing", ["null", "keep"])
def test_map_swap_gives_the_same_rows_on_both_sides_of_its_limit(spark, monkeypatch, on_missing):
    codes = load_dictionary(spark.createDataFrame([("CA", "California"), ("TX", "Texas")], "state_abbr string, state_name string"))
    df = spark.createDataFrame([(1, "CA"), (2, "ca"), (3, None), (4, "TX")], "id int, state string")
    inlined = sorted(map(tuple, swap_codes_map(df, codes, on_missing=on_missing).collect()))
    monkeypatch.setattr("larkspur.sources.dictionary.INLINE_ROW_LIMIT", 1)
    assert sorted(map(tuple, swap_codes_map(df, codes, on_missing=on_missing).collect())) == inlined
