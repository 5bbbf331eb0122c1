"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when
from farelane.plans import estimates
from farelane.queries import estimates as queries
from farelane.queries.common import PERIODS_CTE, MEASURES_CTE, WITH_EVENTS
from tests.support.frames import collect_multiset, day, event, events


def assert_counts_are_close(approx, exact):
    assert approx.keys() == exact.keys()
    errors = [(abs(approx[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def make_validations(spark, count, card_expr):
    """Generate `count` validations with a sequential `id` and a card serial computed from `card_expr`."""
    default_cols = {name: lit(value) for name, value in event().items()}
    event_time = expr(
        "TIMESTAMP_NTZ '2024-06-24 08:00:00' + make_dt_interval(int(id % 7))"
    )
    return spark.range(count).withColumns(
        default_cols
        | {"serialmediopago": card_expr.cast("string"), "fechahoraevento": event_time}
    )


def test_route_devices(spark, data_dir, duck):
    sql = f"{WITH_EVENTS}, {MEASURES_CTE} SELECT idrutaestacion, periodo, tipo_dia, observed_days, devices FROM measures"
    actual = queries.approx_route_devices(spark, data_dir).collect()
    assert_counts_are_close(
        {row[:4]: row[4] for row in actual},
        {r[:4]: r[4] for r in duck.sql(sql).fetchall() if r[4]},
    )
    assert all(
        row.promedio_estimate == row.devices_estimate // row.observed_days
        for row in actual
    )


def test_cards_rollup(spark, data_dir, duck):
    sql = f"""{WITH_EVENTS}, {PERIODS_CTE}
        SELECT CASE grouping(idrutaestacion) WHEN 0 THEN 'route' ELSE 'network' END, idrutaestacion,
               periodo, period_start, count(DISTINCT fecha), count(DISTINCT serialmediopago)
        FROM in_periods WHERE validation AND t IS NOT NULL AND serialmediopago IS NOT NULL
        GROUP BY periodo, period_start, ROLLUP (idrutaestacion)"""
    actual = queries.approx_cards_rollup(spark, data_dir).collect()
    assert_counts_are_close(
        {row[:5]: row[5] for row in actual},
        {row[:5]: row[5] for row in duck.sql(sql).fetchall()},
    )


def test_sketches_have_bounded_size_and_deduplicate_cards_across_days(spark):
    sketches_df = estimates.card_sketches(
        make_validations(spark, 600_000, col("id") % 200_000)
    )
    assert sketches_df.agg(F.max(length("cards"))).first()[0] < 17_000
    for estimate in collect_multiset(
        estimates.approx_cards_rollup(sketches_df), "cards_estimate"
    ):
        assert estimate == pytest.approx(200_000, rel=0.03)


def test_delay_quantiles(spark, data_dir, duck):
    sql = """SELECT identidad, CAST(date_trunc('month', fecharecepcion) AS DATE),
                    list_sort(list((epoch_us(fecharecepcion) - epoch_us(fechahoraevento)) / 1e6))
             FROM c_transacciones WHERE fecharecepcion IS NOT NULL AND fechahoraevento IS NOT NULL GROUP BY ALL"""
    delays_by_group = {row[:2]: row[2] for row in duck.sql(sql).fetchall()}
    actual = queries.approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in actual} == {
        key: len(delays) for key, delays in delays_by_group.items()
    }
    for row in actual:
        delays, n = delays_by_group[row[:2]], row.row_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_finds_heavy_hitter_when_cardinality_far_exceeds_summary_capacity(spark):
    row_id = col("id")
    card_expr = (
        when(row_id % 1_000 == 0, -1).when(row_id % 2_500 == 1, -2).otherwise(row_id)
    )
    assert collect_multiset(
        estimates.approx_heavy_cards(make_validations(spark, 200_000, card_expr))
    ) == {("-1", 200, 200_000): 1}
    assert (
        collect_multiset(
            estimates.approx_heavy_cards(events(spark, event(serialmediopago=None)))
        )
        == Counter()
    )
