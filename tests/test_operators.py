"""Unit tests for the business rules behind the reports, using small inputs and hand-computed results."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from farelane.functions.periods import PERIOD_LABELS, UNITS
from farelane.operators import activity, averages, columns, filters, joins, staleness
from farelane.plans.services import daily_services
from farelane.plans.validations import daily_validations, validation_report
from farelane.schemas import ASSOCIATIONS, COMPANIES, REFRESH_STAMPS
from tests.support.frames import (
    parse_ts,
    collect_multiset,
    day,
    event,
    events,
    make_df,
    routes,
)

RUN_DATE = day("2024-07-03")


def make_companies_and_associations(spark):
    companies = make_df(
        spark,
        COMPANIES,
        [(1, "One", 10), (2, "Orphan", 99), (None, "Nameless", 10), (3, "Alone", None)],
    )
    return companies, make_df(spark, ASSOCIATIONS, [(10, "Ten"), (None, "None")])


def test_previous_day_filter_includes_both_midnights(spark):
    timestamps = [
        "2024-01-14 23:59:59",
        "2024-01-15 00:00:00",
        "2024-01-16 00:00:00",
        "2024-01-16 00:00:00.000001",
        None,
    ]
    filtered_df = filters.filter_previous_day(
        events(spark, *map(event, timestamps)), day("2024-01-16")
    )
    assert collect_multiset(filtered_df, "fechahoraevento") == Counter(
        map(parse_ts, timestamps[1:3])
    )


def test_report_day_ends_at_last_whole_second(spark):
    events_df = events(
        spark, event("2024-06-24 23:59:59"), event("2024-06-24 23:59:59.5")
    )
    expected = {parse_ts("2024-06-24 23:59:59"): 1}
    assert (
        collect_multiset(
            filters.filter_calendar_days(events_df, [day("2024-06-24")]),
            "fechahoraevento",
        )
        == expected
    )
    assert (
        collect_multiset(filters.reported_validations(events_df), "fechahoraevento")
        == expected
    )


def test_product_filter_is_case_sensitive(spark):
    events_df = events(
        spark, *(event(idproducto=product) for product in ("4d4f", "4D4F", None))
    )
    assert collect_multiset(filters.filter_products(events_df), "idproducto") == {
        "4d4f": 1
    }


def test_split_by_dates_assigns_each_row_to_one_batch(spark):
    events_df = events(
        spark,
        event(None),
        event("2024-05-31 23:59:59.9"),
        event("2024-06-01"),
        event("2024-07-01"),
    )
    batches = filters.split_by_dates(
        events_df, "fecharecepcion", [day("2024-07-01"), day("2024-06-01")]
    )
    assert [batch.count() for batch in batches] == [2, 1, 1]


def test_event_keys_are_built_after_shuffle(spark, capsys):
    rows = [
        event(consecutivoevento=counter, serialmediopago=card)
        for counter in (1, 12, None)
        for card in ("3", None)
    ]
    rows += [
        event(serialmediopago="23"),
        *(event(device=None, consecutivoevento=counter) for counter in (1, 2)),
    ]
    result = activity.distinct_events(events(spark, *rows, *rows))
    result.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert len(shuffles) == 1 and not re.search(r"\bevento#", shuffles[0])
    expected = [
        ("S113", "3"),
        ("S1123", "3"),
        ("S1123", "23"),
        (None, "3"),
        (None, None),
        (None, "C1"),
    ]
    assert collect_multiset(result, "evento", "serialmediopago") == Counter(expected)


def test_resends_are_deduplicated_as_events_but_counted_as_validations(spark):
    events_df = events(
        spark,
        event(),
        event(fecharecepcion=parse_ts("2024-07-09")),
        event(montoevento=None),
    )
    assert activity.distinct_events(events_df).count() == 2
    assert activity.hourly_activity(events_df).count() == 1
    assert collect_multiset(
        activity.count_validations(events_df, ["idrutaestacion"])
    ) == {("00A0", 3): 1}


def test_published_average_divides_distinct_fleet_size_and_truncates(spark):
    weekday_rows = [
        event(f"2024-06-{date}", f"S{n}", "A")
        for date in range(24, 29)
        for n in range(10)
    ]
    events_df = events(
        spark,
        *weekday_rows,
        *(event("2024-06-24", f"S{n}", "B") for n in range(4)),
        event("2024-06-24", None, None),
    )
    published_df = averages.operating_average(events_df, ["week"], RUN_DATE)
    mean_df = averages.operating_average(
        events_df, ["week"], RUN_DATE, metric="daily_mean"
    )
    assert collect_multiset(published_df, "idrutaestacion", "promedio") == {
        ("A", 2): 1,
        ("B", 0): 1,
        (None, 0): 1,
    }
    assert collect_multiset(mean_df, "idrutaestacion", "promedio") == {
        ("A", 10.0): 1,
        ("B", 0.8): 1,
        (None, 0.0): 1,
    }
    with pytest.raises(ValueError, match="median"):
        averages.operating_average(events_df, ["week"], RUN_DATE, metric="median")


def test_divisor_counts_days_with_any_event_type_and_periods_overlap(spark):
    monday_rows = [event("2024-06-24", f"S{n}", "A") for n in range(6)]
    events_df = events(
        spark, *monday_rows, event("2024-06-25", route="B", tipoevento=10)
    )
    result = averages.operating_average(events_df, ["year", "month", "week"], RUN_DATE)
    assert collect_multiset(result) == {
        ("A", "mensual", "lun_vie", 3): 1,
        ("A", "semanal", "lun_vie", 3): 1,
    }


@pytest.mark.parametrize(
    ("stamps", "stale"),
    [
        ([], True),
        ([None], True),
        (["2024-07-01", None], False),
        (["2024-07-02", "2024-06-30"], True),
    ],
)
def test_period_staleness_uses_oldest_refresh_date(spark, stamps, stale):
    dates = [stamp and day(stamp) for stamp in stamps]
    wide_df = make_df(spark, REFRESH_STAMPS, [(None, date, None) for date in dates])
    long_df = make_df(
        spark,
        "periodo string, fecha_calculo date",
        [("mensual", date) for date in dates],
    )
    expected = ["year", "month", "week"] if stale else ["year", "week"]
    assert (
        staleness.stale_units(wide_df, RUN_DATE)
        == staleness.stale_units(long_df, RUN_DATE)
        == expected
    )


def test_fresh_periods_skip_event_scan(spark, inputs):
    fresh_state = make_df(spark, REFRESH_STAMPS, [(RUN_DATE,) * 3])
    result = staleness.recompute_stale(inputs.events(), fresh_state, RUN_DATE)
    assert result.inputFiles() == []
    assert collect_multiset(result, "idrutaestacion", "promedio", "recomputed") == {
        (None, None, False): 9
    }


@pytest.mark.parametrize(
    "stale",
    [stale for size in range(4) for stale in combinations(UNITS, size)],
    ids="+".join,
)
def test_labels_every_combination_of_stale_and_fresh_periods(spark, stale):
    state = make_df(
        spark,
        REFRESH_STAMPS,
        [tuple(None if unit in stale else RUN_DATE for unit in UNITS)],
    )
    result = staleness.recompute_stale(
        events(spark, event("2023-05-05"), event("2024-06-24")), state, RUN_DATE
    )
    assert collect_multiset(result, "periodo", "promedio", "recomputed") == {
        (label, 1, True) if unit in stale else (label, None, False): (
            1 if unit in stale else 3
        )
        for unit, label in PERIOD_LABELS.items()
    }


def test_duplicating_all_events_only_doubles_validation_counts(inputs):
    original_df = inputs.events()
    duplicated_df = inputs.events().union(inputs.events())
    assert collect_multiset(
        daily_services(duplicated_df, inputs.routes(), RUN_DATE)
    ) == collect_multiset(daily_services(original_df, inputs.routes(), RUN_DATE))
    assert collect_multiset(
        averages.operating_average(duplicated_df, UNITS, RUN_DATE)
    ) == collect_multiset(averages.operating_average(original_df, UNITS, RUN_DATE))
    expected = daily_validations(original_df).withColumn(
        "validaciones", 2 * col("validaciones")
    )
    assert collect_multiset(daily_validations(duplicated_df)) == collect_multiset(
        expected
    )


def test_missing_state_recomputes_all_periods(spark):
    events_df = events(spark, event("2023-05-05"), event("2024-06-24"))
    result = staleness.recompute_stale(events_df, None, RUN_DATE)
    assert collect_multiset(result, "periodo", "recomputed") == {
        ("anual", True): 1,
        ("mensual", True): 1,
        ("semanal", True): 1,
    }


def test_route_hierarchy_drops_orphans_and_null_ids(spark):
    catalog = routes(
        spark,
        *(
            {"ruta_hex": f"R{company_id}", "id_eot_catalogo": company_id}
            for company_id in (1, 1, 2, 3, 4, None)
        ),
    )
    assert collect_multiset(
        joins.route_hierarchy(catalog, *make_companies_and_associations(spark)),
        "ruta_hex",
        "eot",
    ) == {("R1", "One"): 2}


def test_services_join_is_case_insensitive_and_fans_out_on_catalog_duplicates(spark):
    events_df = events(
        spark,
        event(route="a1"),
        event(route="A1"),
        event(route=None),
        event(route="B2"),
    )
    catalog = routes(
        spark,
        {"ruta_hex": "A1", "eot": "b"},
        {"ruta_hex": "a1", "eot": "B"},
        {"eot": "ñ"},
    )
    result = (
        daily_services(events_df, catalog, RUN_DATE)
        .select("eot", "idrutaestacion", "ruta_hex")
        .collect()
    )
    assert result == [
        *[("B", "A1", "A1")] * 2,
        *[("b", "A1", "A1")] * 2,
        ("ñ", "NONE", "NONE"),
        (None, "B2", None),
    ]


def test_validation_report_uses_case_sensitive_full_outer_join(spark):
    events_df = events(
        spark, event("2024-06-24", route="a1"), event("2024-06-29", route=None)
    )
    catalog = routes(
        spark, {"ruta_hex": "A1", "id_eot_catalogo": 1}, {"id_eot_catalogo": 1}
    )
    report = validation_report(
        events_df,
        catalog,
        *make_companies_and_associations(spark),
        [day("2024-06-24"), day("2024-06-29")],
    )
    assert report.columns[-2:] == ["validaciones_20240624", "validaciones_20240629"]
    assert report.collect() == [
        ("Ten", "One", "A1", None, None, None),
        (None, None, None, "a1", 1, None),
        ("Ten", "One", None, None, None, 1),
    ]


def test_text_cleaning_removes_only_surrogates(spark):
    # Synthetic, deliberately corrupted text: a surrogate alongside ñ, U+D7FF, U+FFFD and an emoji.
    corrupt_bytes = bytes.fromhex("41 EDA080 C3B1 ED9FBF EFBFBD F09F9A8C 0A")
    expected_text = "Añ퟿�🚌\n"
    raw_df = make_df(
        spark, "raw binary, n int", [(corrupt_bytes, 1), (None, None), (b"", 2)]
    )
    cleaned_df = columns.clean_text_columns(
        raw_df.select(col("raw").cast("string").alias("a.b"), "n")
    )
    assert cleaned_df.columns == ["a.b", "n"]
    assert collect_multiset(cleaned_df) == {
        (expected_text, 1): 1,
        (None, None): 1,
        ("", 2): 1,
    }


def test_lowercase_columns_reports_both_colliding_names(spark):
    df = spark.range(1).select("id", "id")
    assert columns.lowercase_columns(df.toDF("AÑO", "Ruta Hex")).columns == [
        "año",
        "ruta hex",
    ]
    with pytest.raises(ValueError, match="'EOT' and 'eot'"):
        columns.lowercase_columns(df.toDF("EOT", "eot"))
