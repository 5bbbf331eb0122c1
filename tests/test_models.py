"""Tests that models beat their baselines on held-out days, avoid data leakage, and detect injected faults."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, upper, when, xxhash64

from farelane.functions.periods import dates_between
from farelane.functions.times import DAY, HOUR, event_date, midnight
from farelane.models import (
    clocks,
    day_types,
    device_faults,
    device_routes,
    forecasts,
    route_clusters,
    timetables,
)
from farelane.models.late_arrivals import estimate_unreceived_validations
from farelane.operators.filters import filter_before, filter_not_null
from farelane.operators.joins import catalogued_routes
from farelane.queries import models
from farelane.queries.common import RUN_DATE, WITH_EVENTS
from farelane.sources.inputs import Inputs
from tests.support.frames import (
    assert_matches_sql,
    parse_ts,
    collect_multiset,
    connect_duckdb,
    day,
    event,
    events,
    routes,
)

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def history_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def history(spark, history_dir):
    return Inputs.from_folder(spark, history_dir)


def squared_error(pdf, predicted):
    return ((pdf["actual"] - predicted) ** 2).sum()


def test_validation_forecasts_beat_monthly_mean_baseline(spark, history_dir):
    forecast_df = models.forecast_route_validations(spark, history_dir)
    sql = f"""{WITH_EVENTS}
        SELECT idrutaestacion, DATE '2024-07-01' + CAST(n AS INTEGER) AS fecha,
               count(*) FILTER (e.fecha = DATE '2024-07-01' + CAST(n AS INTEGER)) AS actual,
               count(*) FILTER (month_start = '2024-06-01') / 30 AS baseline
        FROM e, range(7) days(n) WHERE reported GROUP BY idrutaestacion, n HAVING baseline > 0"""
    assert_matches_sql(forecast_df.drop("predicted"), connect_duckdb(history_dir), sql)
    pdf = forecast_df.toPandas()
    assert (pdf["predicted"] >= 0).all()
    assert squared_error(pdf, pdf["predicted"]) < squared_error(pdf, pdf["baseline"])


def test_fleet_forecasts_beat_previous_week_and_zero_baselines(spark, history_dir):
    forecast_df = models.forecast_hourly_fleet(spark, history_dir)
    sql = f"""{WITH_EVENTS},
        counts AS (SELECT route, fecha, hora, count(DISTINCT idsam) AS n FROM e WHERE sighting GROUP BY ALL),
        grid AS (
            SELECT DISTINCT route, DATE '2024-07-01' + CAST(h // 24 AS INTEGER) AS fecha,
                   CAST(h % 24 AS INTEGER) AS hora
            FROM counts, range(168) hours(h) WHERE counts.fecha BETWEEN '2024-06-01' AND '2024-06-30')
        SELECT grid.*, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS baseline
        FROM grid LEFT JOIN counts a USING (route, fecha, hora)
        LEFT JOIN (SELECT * REPLACE (fecha + 7 AS fecha) FROM counts) b USING (route, fecha, hora)"""
    assert_matches_sql(forecast_df.drop("predicted"), connect_duckdb(history_dir), sql)
    pdf = forecast_df.toPandas()
    assert (pdf["predicted"] >= 0).all()
    assert squared_error(pdf, pdf["predicted"]) < min(
        squared_error(pdf, pdf["baseline"]), squared_error(pdf, 0)
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_route_validations, forecasts.forecast_hourly_fleet]
)
def test_forecasts_are_independent_of_future_rows_and_partitioning(inputs, forecast):
    tx = inputs.events()
    first_day = models.FORECAST_FROM
    past_only_df = forecast(filter_before(tx, first_day).repartition(5), first_day)
    assert collect_multiset(past_only_df.drop("actual")) == collect_multiset(
        forecast(tx, first_day).drop("actual")
    )


def test_most_devices_serve_their_predicted_route(spark, history_dir, history):
    pdf = models.predict_device_routes(spark, history_dir).toPandas()
    eval_pdf = pdf[pdf["has_history"] & (pdf["known_routes"] > 0)]
    assert len(eval_pdf) >= 100 and eval_pdf["hit"].mean() >= 0.6
    assert set(pdf["predicted_route"]) <= set(
        collect_multiset(history.routes(), upper("ruta_hex"))
    ) - {None}


def test_route_predictions_favour_recent_days_and_cover_new_devices(spark):
    catalog_df = routes(
        spark, {"ruta_hex": "a"}, {"ruta_hex": "B"}, {"ruta_hex": "C"}, {}
    )
    train_rows = [
        event("2024-01-01", route="A"),
        event("2024-01-02", route="A"),
        event("2024-06-28", route="b"),
    ]
    holdout_rows = [
        event(route="C"),
        event(route="b"),
        event(device="new", route="C"),
        event(device="lost", route=None),
    ]
    predictions_df = device_routes.predict_device_routes(
        events(spark, *train_rows, *holdout_rows), catalog_df, day("2024-07-01")
    )
    assert collect_multiset(predictions_df.drop("fecha")) == {
        ("S1", True, 2, "B", True): 1,
        ("new", False, 1, "B", False): 1,
        ("lost", False, 0, "B", None): 1,
    }


def test_imputes_most_masked_routes_correctly(history):
    # Deliberately null out 2% of the known routes, keeping the original as ground truth.
    labelled_df = history.events().join(
        catalogued_routes(history.routes()), upper("idrutaestacion") == col("route")
    )
    is_masked = pmod(xxhash64("idsam", "consecutivoevento"), lit(50)) == 0
    masked_df = labelled_df.withColumnRenamed("route", "truth").withColumn(
        "idrutaestacion", when(~is_masked, col("truth"))
    )
    match_counts = collect_multiset(
        device_routes.attribute_missing_routes(masked_df, history.routes()),
        col("route") == col("truth"),
    )
    assert (
        match_counts.total() > 1_000
        and match_counts[True] >= 0.85 * match_counts.total()
    )


def test_classifies_day_types_and_detects_holiday(spark, history_dir):
    pdf = models.classify_day_types(spark, history_dir).toPandas().set_index("fecha")
    busy_days = pdf[pdf["events"] >= 200]
    assert (
        len(busy_days) >= 20
        and (busy_days["predicted"] == busy_days["tipo_dia"]).mean() >= 0.8
    )
    assert (
        pdf["predicted"][day("2024-06-10")]
        != pdf["tipo_dia"][day("2024-06-10")]
        == "lun_vie"
    )


@pytest.mark.parametrize("known_days", [0, 2, 9])
def test_day_type_classifier_handles_short_or_constant_history(spark, known_days):
    tx = events(
        spark,
        *(
            event(parse_ts("2024-06-01 08:00") - days_ago * DAY)
            for days_ago in range(known_days + 1)
        ),
    )
    [row] = day_types.classify_day_types(tx, day("2024-06-01")).collect()
    assert row[:3] == (day("2024-06-01"), "sab", 1) and row.predicted in (
        "lun_vie",
        "sab",
        "dom",
    )


def test_routes_are_assigned_to_nearest_centroid(spark, history_dir, history):
    clusters_df = models.cluster_route_profiles(spark, history_dir)
    pdf = clusters_df.join(
        route_clusters.route_profiles(history.events(), 50), ["route", "validaciones"]
    ).toPandas()
    profiles = np.array(pdf["profile"].tolist())
    labels = pdf["cluster_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3} and np.allclose(profiles.sum(axis=1), 1)
    distances = np.array(
        [
            ((profiles - profiles[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert np.allclose(distances.min(axis=0), pdf["distance"])
    assert (
        pdf["distance"].sum() <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    rerun_df = route_clusters.cluster_route_profiles(history.events().repartition(3))
    assert collect_multiset(rerun_df, "route", "cluster_id") == collect_multiset(
        clusters_df, "route", "cluster_id"
    )


def test_few_distinct_profiles_each_get_their_own_cluster(spark):
    tx = events(
        spark,
        event("2024-07-02 08:00", route="a"),
        event("2024-07-02 08:30", route=None),
        event("2024-07-02"),
    )
    clusters_df = route_clusters.cluster_route_profiles(tx, min_validations=1)
    assert collect_multiset(clusters_df) == {
        ("A", 1, 0, 0.0): 1,
        ("NONE", 1, 0, 0.0): 1,
        ("00A0", 1, 1, 0.0): 1,
    }
    assert route_clusters.cluster_route_profiles(tx).count() == 0


def test_devices_with_injected_faults_rank_first_for_inspection(spark):
    fault_injectors = {
        "resend": lambda row: [row, row],
        "counter_gap": lambda row: [
            row | {"consecutivoevento": 3 * row["consecutivoevento"]}
        ],
        "clock_fault": lambda row: [row | {"fechahoraevento": parse_ts("2000-01-01")}],
        "late": lambda row: [row | {"fecharecepcion": parse_ts("2024-07-20")}],
        "incomplete": lambda row: [row | {"idrutaestacion": None}],
    }
    rows = [
        record
        for device in [*fault_injectors, *(f"sound {n}" for n in range(120)), None]
        for n in range(30)
        for record in fault_injectors.get(device, lambda row: [row])(
            event(device=device, consecutivoevento=n)
        )
    ]
    ranked = (
        device_faults.score_faulty_devices(events(spark, *rows))
        .orderBy("inspection_rank")
        .collect()
    )
    assert [row.inspection_rank for row in ranked] == list(range(1, 126))
    assert {(row.idsam, row.main_fault) for row in ranked[:5]} == {
        (fault, fault) for fault in fault_injectors
    }
    assert [row.inspect for row in ranked] == [True] * 5 + [False] * 120


def test_repairs_clocks_from_adjacent_events_and_arrival_times(spark):
    # Each case is (device, counter, device time, arrival time, true time).
    cases = [
        ("reset", 1, "2024-04-14 20:00", "2024-04-14 20:05", "2024-04-14 20:00"),
        ("reset", 2, "2000-01-01 06:00", "2024-04-15 06:30", "2024-04-15 06:00"),
        ("reset", 2, "2000-01-01 06:00", "2024-04-25 09:00", "2024-04-15 06:00"),
        ("reset", 3, "2024-04-16 07:00", "2024-04-16 07:05", "2024-04-16 07:00"),
        ("backlog", 1, "2024-04-01 08:00", "2024-04-20 12:00", "2024-04-01 08:00"),
        ("backlog", 2, "2023-01-01 08:30", "2024-04-20 12:00", "2024-04-01 08:30"),
        ("ahead", 1, "2024-04-16 00:30", "2024-04-15 22:00", "2024-04-15 21:30"),
        ("ahead", 2, "2024-04-16 00:55", "2024-04-15 22:00", "2024-04-15 21:55"),
        ("partly ahead", 1, "2024-04-15 11:50", "2024-04-15 12:00", "2024-04-15 10:50"),
        ("partly ahead", 2, "2024-04-15 12:10", "2024-04-15 12:00", "2024-04-15 11:10"),
        ("partly ahead", 3, "2024-04-15 12:40", "2024-04-15 12:00", "2024-04-15 11:40"),
        ("jumped", 1, "2024-04-15 11:00", "2024-04-15 12:00", "2024-04-15 11:00"),
        ("jumped", 2, "2024-04-15 14:30", "2024-04-15 12:00", "2024-04-15 11:30"),
        ("drifted", 1, "2024-04-15 12:01", "2024-04-15 12:00", "2024-04-15 12:00"),
        ("restart", 1, "2024-04-15 10:00", "2024-04-15 12:00", "2024-04-15 10:00"),
        ("restart", 2, "2000-01-01 00:00", "2024-04-15 12:00", "2024-04-15 10:20"),
        ("restart", 3, "2000-01-01 00:10", "2024-04-15 12:00", "2024-04-15 10:30"),
        ("restart", 4, "2024-04-15 10:30", "2024-04-15 12:00", "2024-04-15 10:30"),
        (None, None, "2000-01-01 23:50", "2024-04-16 00:10", "2024-04-15 23:50"),
        (None, None, "2000-01-01 23:50", "2024-05-16 00:10", "2024-05-15 23:50"),
    ]
    rows = [
        event(
            device_time,
            device,
            str(case_id),
            consecutivoevento=counter,
            fecharecepcion=parse_ts(arrival_time),
        )
        for case_id, (device, counter, device_time, arrival_time, _) in enumerate(cases)
    ]
    repaired_by_case = {
        row.idrutaestacion: row
        for row in clocks.repair_device_clocks(events(spark, *rows)).collect()
    }
    for case_id, (_, _, device_time, _, true_time) in enumerate(cases):
        row = repaired_by_case[str(case_id)]
        assert (row.device_time, row.fechahoraevento, row.clock_fault is None) == (
            parse_ts(device_time),
            parse_ts(true_time),
            device_time == true_time,
        )


def test_clock_repair_preserves_rows_and_leaves_no_event_time_after_arrival(inputs):
    received_df = inputs.received_events()
    repaired_df = clocks.repair_device_clocks(received_df)
    assert collect_multiset(
        repaired_df.withColumn("fechahoraevento", col("device_time")),
        *received_df.columns,
    ) == collect_multiset(received_df)
    assert (
        repaired_df.where(col("fechahoraevento") > col("fecharecepcion")).count() == 0
    )


def test_clock_repair_recovers_most_masked_dates(history):
    # Deliberately reset the clock for 5% of the device-days, keeping the original date as ground truth.
    non_null_df = filter_not_null(
        history.received_events(), "fechahoraevento", "fecharecepcion"
    )
    is_masked = pmod(xxhash64("idsam", "true_date"), lit(20)) == 0
    reset_time = midnight(day("2000-01-01")) + (
        col("fechahoraevento") - midnight("true_date")
    )
    masked_df = (
        non_null_df.where(clocks.clock_fault().isNull())
        .withColumn("true_date", event_date())
        .withColumn(
            "fechahoraevento",
            when(is_masked, reset_time).otherwise(col("fechahoraevento")),
        )
    )
    match_counts = collect_multiset(
        clocks.repair_device_clocks(masked_df).where(is_masked),
        event_date() == col("true_date"),
    )
    assert (
        match_counts.total() > 1_000
        and match_counts[True] >= 0.95 * match_counts.total()
    )


def test_infers_regular_timetable_and_flags_missed_peak(spark):
    def make_trip_events(date, starts):
        times = [parse_ts(f"{date}") + start for start in starts]
        return [
            event(time + offset, f"bus {time}", "a")
            for time in times
            for offset in (0 * MINUTE, 25 * MINUTE)
        ]

    peak = [6 * HOUR + step * 10 * MINUTE for step in range(12)]
    off_peak = [8 * HOUR, 9 * HOUR, 24.5 * HOUR]
    weekdays = dates_between(day("2024-06-24"), day("2024-06-29"))
    tx = events(
        spark,
        *(row for date in weekdays for row in make_trip_events(date, peak + off_peak)),
        *make_trip_events("2024-07-02", off_peak),
    )
    catalog_df = routes(spark, {"ruta_hex": "A"})

    timetable_df = timetables.infer_route_timetables(tx, catalog_df, RUN_DATE)
    assert collect_multiset(
        timetable_df,
        "tipo_dia",
        "first_departure",
        "last_departure",
        "running_minutes",
        "days_run",
    ) == {("lun_vie", "06:00", "24:30", 25.0, 5): 4}
    assert collect_multiset(
        timetable_df, "from_hour", "to_hour", "frequency", "headway_minutes"
    ) == {
        (6, 8, "frequent", 10.0): 1,
        (8, 10, "hourly", 60.0): 1,
        (10, 24, "occasional", None): 1,
        (24, 25, "hourly", 60.0): 1,
    }
    adherence_df = timetables.timetable_adherence(tx, catalog_df, RUN_DATE)
    assert collect_multiset(
        adherence_df, "from_hour", "expected", "departures", "under_served"
    ) == {
        (6, 12.0, 0, True): 1,
        (8, 2.0, 2, None): 1,
        (10, 0.0, 0, None): 1,
        (24, 1.0, 1, None): 1,
    }
    p_values = dict(adherence_df.select("from_hour", "chance").collect())
    assert p_values == pytest.approx(
        {6: np.exp(-12), 8: 5 * np.exp(-2), 10: 1, 24: 2 * np.exp(-1)}
    )


def test_infers_headway_for_old_and_new_routes_and_flags_outage(spark):
    def make_service_events(route, start, end, hours=range(6, 10)):
        weekdays = (
            parse_ts(f"{date}")
            for date in dates_between(day(start), day(end))
            if date.weekday() < 5
        )
        return [
            event(date + hour * HOUR, f"{route} {hour}", route)
            for date in weekdays
            for hour in hours
        ]

    tx = events(
        spark,
        *make_service_events("OLD", "2023-10-02", "2023-10-14"),
        *make_service_events("STEADY", "2024-05-01", "2024-07-03"),
        *make_service_events("NEW", "2024-06-26", "2024-07-03"),
        *make_service_events(
            "OUT", "2024-05-01", "2024-07-02", hours=[6, 7, 12, 13, 18, 19]
        ),
    )
    catalog_df = routes(
        spark, *({"ruta_hex": code} for code in ("OLD", "STEADY", "NEW", "OUT"))
    )
    timetable_df = timetables.infer_route_timetables(tx, catalog_df, RUN_DATE).where(
        "route IN ('OLD', 'NEW')"
    )
    assert collect_multiset(
        timetable_df, "route", "headway_minutes", "service_days", "last_day"
    ) == {
        ("OLD", 60.0, 10, day("2023-10-13")): 1,
        ("NEW", 60.0, 3, day("2024-06-28")): 1,
    }
    adherence = collect_multiset(
        timetables.timetable_adherence(tx, catalog_df, RUN_DATE),
        "route",
        "under_served",
        "route_under_served",
    )
    assert adherence.keys() == {
        ("OLD", None, None),
        ("STEADY", False, False),
        ("NEW", False, False),
        ("OUT", None, True),
    }


def test_forecasts_train_on_full_history(spark):
    recent_rows = [event("2024-06-28")]
    forecast_df = forecasts.forecast_route_validations(
        events(spark, *recent_rows, event("2021-01-03")), day("2024-07-01")
    )
    assert forecast_df.where("fecha = '2024-07-07'").first().predicted > 0


def test_repairs_clocks_from_adjacent_events_when_arrival_time_is_null(spark):
    def make_event(device, counter, device_time, has_arrival=False):
        return event(
            device_time,
            device,
            consecutivoevento=counter,
            fecharecepcion=parse_ts(device_time) if has_arrival else None,
        )

    def make_event_with_neighbours(device, device_time, has_arrival):
        neighbours = make_event(device, 1, "2024-04-15 10:00", has_arrival), make_event(
            device, 3, "2024-04-15 10:10", has_arrival
        )
        return [*neighbours, make_event(device, 2, device_time)]

    # This device's counter restarted after six months, so its older timestamps are valid.
    restarted_rows = [make_event("restarted", n, f"2023-10-0{n}") for n in (1, 2, 3)]
    restarted_rows += make_event_with_neighbours("restarted", "2024-04-15 10:05", True)
    rows = [
        *make_event_with_neighbours("a", "2000-01-01 10:05", True),
        *make_event_with_neighbours("b", "2000-01-01", False),
        *restarted_rows,
    ]
    repaired_df = clocks.repair_device_clocks(
        events(spark, *rows, *make_event_with_neighbours("c", "2031-04-15 10:07", True))
    )
    assert collect_multiset(
        repaired_df.where("device_time != fechahoraevento"),
        "idsam",
        "fechahoraevento",
        "clock_fault",
    ) == {
        ("a", parse_ts("2024-04-15 10:05"), "reset"): 1,
        ("b", parse_ts("2024-04-15 10:10"), "reset"): 1,
        ("c", parse_ts("2024-04-15 10:07"), "ahead"): 1,
    }


def test_unreceived_validation_estimates_halve_zero_baseline_error(
    spark, sample_tables
):
    sample_dir = str(sample_tables / "sf0.1")
    estimate_df = models.estimate_unreceived_validations(spark, sample_dir)
    sql = f"""{WITH_EVENTS}
        SELECT fecha, identidad, count(*) FILTER ((fecharecepcion > fecha + INTERVAL 30 HOUR) IS NOT TRUE) AS seen,
               count(*) - seen AS unreceived
        FROM e WHERE reported GROUP BY fecha, identidad HAVING seen > 0"""
    assert_matches_sql(estimate_df.drop("predicted"), connect_duckdb(sample_dir), sql)
    pdf = estimate_df.toPandas().rename(columns={"unreceived": "actual"})
    assert (pdf["predicted"] >= 0).all()
    assert squared_error(pdf, pdf["predicted"]) <= 0.5 * squared_error(pdf, 0)


def test_unreceived_validation_estimates_ignore_rows_received_after_report_cutoff(
    inputs,
):
    received_df = inputs.received_events()
    last_day = day("2024-06-23")
    snapshot_df = received_df.where(
        "fecharecepcion IS NULL OR fecharecepcion <= TIMESTAMP_NTZ '2024-06-24 06:00:00'"
    )
    full_estimate_df, snapshot_estimate_df = (
        estimate_unreceived_validations(df).drop("unreceived")
        for df in (received_df, snapshot_df)
    )
    assert collect_multiset(
        full_estimate_df.where(col("fecha") <= last_day)
    ) == collect_multiset(snapshot_estimate_df.where(col("fecha") <= last_day))
