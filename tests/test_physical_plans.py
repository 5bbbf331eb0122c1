"""Physical plan tests: scan and shuffle counts, column and partition pruning, and no Python UDFs."""

import re

import pytest
from pyspark.sql.functions import lit
from farelane.models import clocks, device_routes
from farelane.operators.lookups import BROADCAST_LIMIT_SETTING
from farelane.plans import integrity, regularity, runs, services, validations
from farelane.queries.common import REPORT_DAYS, RUN_DATE
from farelane.sources.inputs import Inputs
from tests.support.frames import collect_multiset, day, event, events
from tests.support.stages import recorded_stages

REPORTS = {
    "services": lambda inputs: services.daily_services(
        inputs.events(), inputs.routes(), RUN_DATE
    ),
    "validations": lambda inputs: validations.validation_report(
        inputs.events(), *inputs.dimensions(), REPORT_DAYS
    ),
    "regularity": lambda inputs: regularity.regularity_report(
        inputs.events(), *inputs.dimensions(), RUN_DATE
    ),
}


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_event_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if re.search("ReadSchema: .*fechahoraevento", node)
    ]


@pytest.mark.parametrize(
    ("report", "scans"), [("services", 1), ("validations", 1), ("regularity", 2)]
)
def test_reports_limit_scans_prune_columns_and_avoid_python_udfs(
    inputs, capsys, report, scans
):
    plan = get_explain_output(REPORTS[report](inputs), capsys)
    assert len(find_event_scans(plan)) == scans
    assert all(
        "GreaterThanOrEqual(fechahoraevento" in scan for scan in find_event_scans(plan)
    )
    assert not re.search(
        "serialmediopago|montoevento|Python|InArrow|CartesianProduct|NestedLoop", plan
    )


def test_external_fecha_partition_column_is_not_used_as_event_date(
    spark, inputs, tmp_path
):
    events(spark, event()).withColumn("fecha", lit(day("2020-01-01"))).write.parquet(
        str(tmp_path), "append", "fecha"
    )
    assert (
        REPORTS["services"](
            Inputs(spark, inputs.sources | {"c_transacciones": tmp_path})
        ).count()
        > 0
    )


@pytest.mark.parametrize(
    "plan",
    [
        lambda inputs: integrity.event_key_conflicts(inputs.events()),
        lambda inputs: clocks.repair_device_clocks(inputs.received_events()),
        lambda inputs: device_routes.attribute_missing_routes(
            inputs.events(), inputs.routes()
        ),
    ],
    ids=["conflicts", "clocks", "routes"],
)
def test_non_broadcast_joins_scan_events_once(inputs, configure, capsys, plan):
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        len(
            re.findall(
                "Location: .*c_transacciones", get_explain_output(plan(inputs), capsys)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("limit", "shuffles_of_all_rows"), [(1 << 20, 1), (1 << 10, 1), (-1, 2)]
)
def test_key_conflicts_shuffle_only_hashes_for_unique_keys(
    spark, configure, limit, shuffles_of_all_rows
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [event(consecutivoevento=number) for number in range(4_000)]
    events_df = events(
        spark, *rows, *rows[:100], *(row | {"identidad": None} for row in rows[50:400])
    )
    with recorded_stages(spark) as stages:
        result = collect_multiset(integrity.event_key_conflicts(events_df))
    assert result == {
        (f"S1{number}C1", 2, 2 + (number < 100), "identidad"): 1
        for number in range(50, 400)
    }
    assert sum(stage.rows_out > 2_000 for stage in stages) == shuffles_of_all_rows


def test_duplicates_and_double_taps_are_detected_in_one_shuffle(spark):
    rows = [
        event(serialmediopago=f"C{number // 2}", consecutivoevento=number)
        for number in range(2_000)
    ]
    with recorded_stages(spark) as stages:
        result = collect_multiset(
            integrity.resend_inflation(events(spark, *rows, *rows[:500]))
        )
    assert result == {(day("2024-07-02"), "00A0", 2_500, 2_000, 1_000, 2.5): 1}
    assert [stage.rows_out for stage in stages if stage.rows_out > 100] == [2_500]


def test_device_runs_shuffle_events_and_aggregated_runs_once_each(spark):
    times = ["2024-07-02 08:40", "2024-07-02 08:50", "2024-07-02 09:10"]
    rows = [event(time, f"S{number}") for number in range(10) for time in times]
    rows += [event(device="changing", route=f"R{number}") for number in range(500)]
    with recorded_stages(spark) as stages:
        result = runs.device_runs(events(spark, *rows, *rows)).collect()
    assert sorted(run.run_no for run in result) == [1] * 10 + list(range(1, 501))
    assert sorted(stage.rows_out for stage in stages if stage.rows_out > 100) == [
        510,
        2 * len(rows),
    ]
