"""Tests for column expression helpers."""

from datetime import date

from pyspark.sql.functions import lit

from askmart.functions.dates import calendar_parts, missed_daily_run, utc_date
from askmart.functions.hashing import fingerprint, set_digest
from askmart.functions.text import format_six_decimals
from askmart.session import create_small_dataframe
from tests.support import at, collect_rows


def test_utc_date_ignores_session_time_zone(cluster_like):
    timestamps = [
        "2016-01-01T00:00:00",
        "2015-12-31T23:59:59.999999",
        "1969-12-31T23:59:59.5",
    ]
    df = create_small_dataframe(
        cluster_like, [*zip(map(at, timestamps)), (None,)], "t timestamp"
    )
    assert collect_rows(df.select(utc_date("t"))) == [
        (date(2016, 1, 1),),
        (date(2015, 12, 31),),
        (date(1969, 12, 31),),
        (None,),
    ]


def test_calendar_parts_for_sunday_in_previous_iso_year(spark):
    parts = calendar_parts(lit(date(2016, 1, 3)))
    assert collect_rows(spark.range(1).select(*parts.values())) == [
        (3, 6, 53, 1, 1, 2016)
    ]


def test_arrival_at_daily_run_start_is_not_late(spark):
    changed_at = at("2024-03-01T23:59:59")
    arrivals = [
        (changed_at, at("2024-03-02T01:00:00")),
        (changed_at, at("2024-03-02T01:00:00.000001")),
    ]
    df = create_small_dataframe(spark, arrivals, "changed timestamp, arrived timestamp")
    assert collect_rows(df.select(missed_daily_run("changed", "arrived"))) == [
        (False,),
        (True,),
    ]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("1", None),
        (None, "1"),
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, None),
        ("", ""),
    ]
    df = create_small_dataframe(spark, pairs * 2, "a string, b string")
    hashes = [value for (value,) in collect_rows(df.select(fingerprint(["a", "b"])))]
    assert None not in hashes
    assert hashes[: len(pairs)] == hashes[len(pairs) :]
    assert len(set(hashes)) == len(pairs)


def test_set_digest_ignores_order(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "b"), (2, "a"), (3, "a")], "k int, v string"
    )
    digests = dict(df.groupBy("k").agg(set_digest("v")).collect())
    assert digests[1] == digests[2] != digests[3]


def test_format_six_decimals_matches_python(spark):
    numbers = [0.0078125, 0.0234375, -3.0, 0.25, 1234567.891, 4.0e15]
    df = create_small_dataframe(spark, [*zip(numbers), (None,)], "x double")
    expected = [(f"{number:.6f}",) for number in numbers]
    assert collect_rows(df.select(format_six_decimals("x"))) == [*expected, (None,)]
