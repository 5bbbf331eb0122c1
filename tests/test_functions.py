import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from farelane.functions import codes, periods, times
from tests.support.frames import parse_ts, day, make_df


def evaluate(spark, schema, rows, *expressions):
    results = make_df(spark, schema, rows).select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def test_event_keys_can_collide_and_propagate_nulls(spark):
    rows = [
        ("1", 23, "4"),
        ("12", 3, "4"),
        (None, 3, "4"),
        ("1", None, "4"),
        ("1", 2**40, ""),
    ]
    keys = evaluate(
        spark, "a string, b bigint, c string", rows, codes.event_key("a", "b", "c")
    )
    assert keys == ["1234", "1234", None, None, "11099511627776"]


def test_route_codes_are_upper_cased_but_not_trimmed(spark):
    rows = [(" 00a0 ",), (None,), ("",), ("0000",), ("0a00",)]
    actual = evaluate(
        spark,
        "c string",
        rows,
        codes.normalize_route("c"),
        codes.canonicalize_route("c"),
        codes.is_blank("c"),
    )
    assert actual == [
        (" 00A0 ", "A0", False),
        ("NONE", None, True),
        ("", None, True),
        ("0000", None, False),
        ("0A00", "A00", False),
    ]


def test_sunday_is_day_zero(spark):
    rows = [
        (day("2024-06-24"),),
        (day("2024-06-28"),),
        (day("2024-06-29"),),
        (day("2024-06-30"),),
        (None,),
    ]
    actual = evaluate(
        spark, "d date", rows, periods.day_of_week("d"), periods.day_type("d")
    )
    assert actual == [
        (1, "lun_vie"),
        (5, "lun_vie"),
        (6, "sab"),
        (0, "dom"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("unit", "first", "end"),
    [
        ("year", "2024-01-01", "2025-01-01"),
        ("month", "2024-12-01", "2025-01-01"),
        ("week", "2024-12-23", "2024-12-30"),
        ("day", "2024-12-31", "2025-01-01"),
    ],
)
def test_previous_period_column_matches_python_bounds(spark, unit, first, end):
    assert periods.previous_period_bounds(day("2025-01-01"), unit) == (
        day(first),
        day(end),
    )
    dates = periods.dates_between(day("2023-12-20"), day("2025-01-10"))
    actual = evaluate(
        spark, "d date", [(date,) for date in dates], periods.previous_period("d", unit)
    )
    assert actual == [periods.previous_period_bounds(date, unit) for date in dates]


def test_rejects_unknown_period_unit(spark):
    with pytest.raises(ValueError, match="quarter"):
        periods.period_start("d", "quarter")
    with pytest.raises(ValueError, match="quarter"):
        periods.previous_period_bounds(day("2024-01-01"), "quarter")


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    [actual] = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_ts("2024-03-09 23:30:00"), parse_ts("2024-03-10 00:30:00.25"))],
        times.event_hour("b"),
        times.midnight(times.event_date("b")),
        times.seconds_between("a", "b"),
        times.time_bucket("b") - times.time_bucket("a"),
        col("a") + times.interval(dt.timedelta(minutes=45)),
    )
    assert actual == (
        0,
        parse_ts("2024-03-10"),
        Decimal("3600.25"),
        1,
        parse_ts("2024-03-10 00:15"),
    )
