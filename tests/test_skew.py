"""Check that operators that split skewed keys match their single-task reference implementations."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lag, lead, row_number, when

from farelane.functions.times import DAY, HOUR, time_bucket
from farelane.operators import graphs, sequences
from farelane.operators.lookups import BROADCAST_LIMIT_SETTING, join_lookup
from farelane.operators.spreading import ROWS_PER_TASK_SETTING
from farelane.plans import integrity, riders, runs
from farelane.queries.events import RESEND_INFLATION_SQL
from farelane.queries.fleet import VEHICLE_GROUPS_SQL, vehicle_groups
from farelane.queries.riders import (
    CARD_JOURNEYS_SQL,
    ROUTE_TRANSFERS_SQL,
    route_transfer_rank,
)
from farelane.queries.runs import DEVICE_RUNS_SQL
from farelane.queries.services import DAILY_SERVICES_SQL, daily_services
from farelane.sources.parquet import ParquetTable
from tests.support.frames import (
    assert_matches_sql,
    parse_ts,
    collect_multiset,
    connect_duckdb,
    event,
    events,
    make_df,
)
from tests.support.stages import recorded_stages


def time_ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(3)
    start = parse_ts("2024-03-08")
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            start + step * HOUR / 6,
            rng.choice([None, 1, 5, -2]),
        )
        for step in rng.sample(range(700), 300)
    ]
    return make_df(
        spark,
        "key string, time timestamp_ntz, value int",
        [*rows, ("alone", start, None)],
    )


@pytest.mark.parametrize("following", [False, True])
def test_bucketed_lag_and_lead_match_standard_window(readings, following):
    buckets = [time_bucket("time"), time_bucket("time", DAY)]
    result = sequences.with_adjacent_value(
        readings,
        "other",
        "value",
        keys=["key"],
        order=["time"],
        slices=buckets,
        following=following,
    )
    assert collect_multiset(result) == collect_multiset(
        readings.withColumn(
            "other", (lead if following else lag)("value").over(time_ordered_window())
        )
    )


def test_bounded_lag_matches_standard_window_within_max_gap(readings):
    max_gap = dt.timedelta(minutes=30)
    result = sequences.with_bounded_lag(
        readings, "other", "time", keys=["key"], order=["time"], within=max_gap
    )
    previous_time = lag("time").over(time_ordered_window())
    expected = readings.withColumn(
        "other", when(col("time") - previous_time <= max_gap, previous_time)
    )
    assert collect_multiset(result.drop("slice")) == collect_multiset(expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_bucketed_running_aggregates_match_standard_window(readings, aggregate):
    result = sequences.with_running_aggregate(
        readings,
        "so_far",
        aggregate,
        col("value"),
        keys=["key"],
        order=["time"],
        slice_by=time_bucket("time"),
    )
    assert collect_multiset(result) == collect_multiset(
        readings.withColumn("so_far", aggregate("value").over(time_ordered_window()))
    )


def test_row_numbers_continue_across_range_partitions(readings, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = sequences.with_row_number(
        readings, "place", keys=["key"], order=[asc("time")]
    )
    assert len(result.inputFiles()) > 4
    assert collect_multiset(result) == collect_multiset(
        readings.withColumn("place", row_number().over(time_ordered_window()))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_over_broadcast_limit_uses_single_shuffle_join(
    spark, readings, configure, capsys, how
):
    configure(BROADCAST_LIMIT_SETTING, "50")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = make_df(
        spark,
        "code string, label string",
        [("hot", "a"), ("hot", "a"), (None, "b"), ("unused", "c")],
    )
    result = join_lookup(readings, lookup, {"key": "code"}, how)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan
    assert collect_multiset(result) == collect_multiset(
        readings.join(lookup, col("key").eqNullSafe(col("code")), how)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [(daily_services, DAILY_SERVICES_SQL), (vehicle_groups, VEHICLE_GROUPS_SQL)],
    ids=["daily_services", "vehicle_groups"],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_dir, duck, configure, query, sql
):
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, data_dir), duck, sql)


def test_write_splits_only_skewed_partitions_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    table = ParquetTable(spark, tmp_path, "bucket")
    bucket = when(col("id") % 1_000 == 0, 2).otherwise(0)
    table.overwrite(spark.range(200_000, numPartitions=8).withColumn("bucket", bucket))
    assert len(table.read([0]).inputFiles()) > 4
    assert len(table.read([2]).inputFiles()) == 1


def test_connected_components_merge_chains_and_hubs_across_blocks(spark):
    chain = [f"c{number:03d}" for number in random.Random(5).sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", f"s{n}") for n in range(100)),
        ("y", "x"),
        ("z", "z"),
    ]
    result = graphs.connected_components(
        make_df(spark, "a string, b string", edges * 2), edges_per_block=80
    )
    expected = (
        dict.fromkeys(chain, "c000")
        | {f"s{n}": "hub" for n in range(100)}
        | {"hub": "hub", "x": "x", "y": "x"}
    )
    assert collect_multiset(result) == Counter(expected.items())


def test_member_ids_do_not_collide_with_link_ids(spark):
    links = make_df(
        spark,
        "member string, via string",
        [("a", "b"), ("b", "c"), ("d", "c"), ("e", None), ("f", None)],
    )
    result = graphs.group_linked_members(links, "member", "via")
    assert dict(result.select("member", "group_id").collect()) == {
        "a": "a",
        "b": "b",
        "d": "b",
        "e": "e",
        "f": "f",
    }


def reference_pagerank(nodes, edges):
    """Compute PageRank by raising the dense transition matrix to a high power."""
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition[nodes.index(source), nodes.index(target)] += weight
    transition[transition.sum(axis=1) == 0] = 1
    transition = 0.85 * transition / transition.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition, 512)[0], strict=True))


def test_page_rank_converges_with_cycles_dangling_and_isolated_nodes(spark):
    nodes = list("abcdefgh")
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("c", "d", 200),
        ("e", "d", 1),
        ("f", "g", 1),
    ]
    result = graphs.page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "source string, target string, weight bigint", edges),
        tolerance=1e-7,
    )
    assert dict(result.collect()) == pytest.approx(
        reference_pagerank(nodes, edges), abs=1e-6
    )


def test_route_ranks_match_reference_pagerank(spark, data_dir, duck):
    edges = [row[:3] for row in duck.sql(ROUTE_TRANSFERS_SQL).fetchall()]
    tapped_routes = duck.sql(
        """SELECT DISTINCT upper(idrutaestacion) FROM c_transacciones
           WHERE tipoevento = 4 AND idproducto IN ('4d4f', '4553')
             AND serialmediopago IS NOT NULL AND fechahoraevento IS NOT NULL AND idrutaestacion IS NOT NULL"""
    )
    nodes = [route for (route,) in tapped_routes.fetchall()]
    result = route_transfer_rank(spark, data_dir).collect()
    assert {row.route: row.score for row in result} == pytest.approx(
        reference_pagerank(nodes, edges), rel=1e-9
    )
    assert all(
        row.transfers_in
        == sum(count for _, target, count in edges if target == row.route)
        for row in result
    )


def test_journeys_for_continuously_active_cards_match_reference_sql(spark, data_dir):
    rng = random.Random(8)
    start = parse_ts("2024-03-08")
    rows = [
        event(
            start + rng.randrange(900) * HOUR / 6,
            route=rng.choice("AAAAAAb"),
            serialmediopago=card,
        )
        for card in rng.choices(["house", "busy", "rider"], [20, 5, 1], k=1_500)
    ]
    duck = connect_duckdb(data_dir)
    duck.register("c_transacciones", events(spark, *rows).toArrow())
    assert_matches_sql(
        riders.card_journeys(events(spark, *rows)), duck, CARD_JOURNEYS_SQL
    )


def test_journey_window_starts_at_first_tap(spark):
    # With a tap every 20 minutes, a new journey starts every 140 minutes and contains seven taps.
    events_df = events(
        spark, *(event(parse_ts("2024-06-01") + step * HOUR / 3) for step in range(70))
    )
    assert collect_multiset(
        riders.card_journeys(events_df), "journeys", "taps", "multi_route_journeys"
    ) == {(10, 70, 0): 1}


def test_card_journeys_bounds_rows_per_task(spark, configure):
    configure(ROWS_PER_TASK_SETTING, "200")
    times = ("2024-06-01 08:00", "2024-06-01 09:00")
    events_df = events(
        spark,
        *(
            event(time, serialmediopago=f"C{card}")
            for card in range(1_500)
            for time in times
        ),
    )
    with recorded_stages(spark) as stages:
        assert collect_multiset(
            riders.card_journeys(events_df), "journeys", "taps"
        ) == {(1_500, 3_000): 1}
    assert max(stage.rows_in / stage.tasks for stage in stages) <= 200


def test_double_taps_chain_across_hours_but_not_across_midnight_or_null_ids(
    spark, data_dir
):
    rng = random.Random(4)
    boundaries = [
        parse_ts("2024-03-10 00:00"),
        parse_ts("2024-03-10 01:00"),
        parse_ts("2024-03-10 13:00"),
    ]
    rows = [
        event(
            rng.choice(boundaries)
            + dt.timedelta(
                seconds=20 * rng.randrange(-9, 9), microseconds=rng.choice([-1, 0, 1])
            ),
            device=rng.choice(["S1", "S1", "", None]),
            route=rng.choice(["A", "A", "a", None]),
            serialmediopago=rng.choice(["C1", "C1", "", None]),
            consecutivoevento=rng.choice([1, None]),
        )
        for _ in range(600)
    ]
    events_df = events(spark, *rows, *rows[:200], event(None), dict.fromkeys(event()))
    duck = connect_duckdb(data_dir)
    duck.register("c_transacciones", events_df.toArrow())
    assert_matches_sql(
        integrity.resend_inflation(events_df), duck, RESEND_INFLATION_SQL
    )
    assert integrity.resend_inflation(events(spark)).count() == 0


@pytest.mark.parametrize("minutes", [0, 30])
def test_runs_spanning_many_time_buckets_match_reference_sql(spark, data_dir, minutes):
    rng = random.Random(6)
    start = parse_ts("2024-03-08")
    regular_rows = [
        event(start + step * HOUR / 2, "steady", "AB"[step // 60 % 2])
        for step in range(200)
    ]
    random_rows = [
        event(
            start
            + rng.randrange(150) * HOUR / 2
            + dt.timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
            device=rng.choice(["hot", "hot", "hot", "", None]),
            route=rng.choice([*"AAAAAaaB", "none", None]),
        )
        for _ in range(900)
    ]
    events_df = events(
        spark,
        *regular_rows,
        *random_rows,
        *random_rows[:300],
        event(None),
        dict.fromkeys(event()),
    )
    duck = connect_duckdb(data_dir)
    sql = DEVICE_RUNS_SQL.replace("30 MINUTE", f"{minutes} MINUTE")
    duck.register("c_transacciones", events_df.toArrow())
    assert_matches_sql(
        runs.device_runs(events_df, dt.timedelta(minutes=minutes)), duck, sql
    )


def test_device_runs_ignore_events_with_null_timestamp_or_device(spark):
    assert runs.device_runs(events(spark, event(None), event(device=None))).count() == 0
