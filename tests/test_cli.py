import inspect
from pathlib import Path
from types import SimpleNamespace

import pytest

from farelane import cli, workspace
from farelane.jobs.analyses import ANALYSES
from farelane.queries.regularity import REGULARITY_REPORT_SQL
from farelane.queries.services import DAILY_SERVICES_SQL
from farelane.settings import Settings, SettingsError
from farelane.sources.jdbc import JdbcQuery, JdbcTable
from farelane.sources.tables import CatalogTable, WorkbookFolder, read_source
from tests.support.frames import (
    assert_matches_sql,
    collect_multiset,
    day,
    event,
    events,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "farelane.example.toml"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    settings_path = tmp_path / "farelane.toml"
    settings_path.write_text(
        f'[sources]\nfolder = "{data_dir}"\n[targets]\nfolder = "{tmp_path}"\n'
    )
    return lambda *args, run_date="2024-07-03": cli.main(
        [*args, "--settings", str(settings_path), "--run-date", run_date]
    )


def test_job_uses_given_run_date(spark, duck, run, tmp_path):
    run("daily-services")
    assert_matches_sql(
        read_source(spark, tmp_path / "servicios_diarios"), duck, DAILY_SERVICES_SQL
    )


def test_restore_rolls_back_publish_and_unused_lists_its_files(
    spark, duck, run, tmp_path, capsys
):
    run("regularity", "--full")
    run("regularity", run_date="2024-07-10")
    run("restore", "promedio_diario_operacion")
    assert_matches_sql(
        read_source(spark, tmp_path / "promedio_diario_operacion"),
        duck,
        REGULARITY_REPORT_SQL,
    )
    run("unused", "promedio_diario_operacion")
    [rolled_back_path] = capsys.readouterr().out.split()
    assert day("2024-07-10") in collect_multiset(
        spark.read.parquet(rolled_back_path), "fecha_calculo"
    )


def test_analyses_are_published_under_their_names(spark, run, tmp_path):
    run("analyse", "idle_routes", "validation_month_matrix", run_date="2024-03-05")
    assert read_source(spark, tmp_path / "idle_routes").count() > 0
    assert (
        read_source(spark, tmp_path / "validation_month_matrix").columns[-2]
        == "validaciones_20240229"
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_arguments_match_plan_signature(name):
    allowed_parameters = {
        "events": "tx",
        "operating": "tx events",
        "stamps": "state",
        "date": "as_of first_day",
    }
    plan, arguments = ANALYSES[name]
    for parameter, argument in (
        inspect.signature(plan).bind(*arguments).arguments.items()
    ):
        assert parameter in allowed_parameters.get(argument, argument).split()


def test_stream_processes_available_input_and_stops(spark, run, tmp_path):
    events(spark, event(), event()).write.parquet(str(tmp_path / "inbox"))
    run("stream", "validation_counts", "--inbox", str(tmp_path / "inbox"))
    assert collect_multiset(
        read_source(spark, tmp_path / "live_validation_counts"), "validaciones"
    ) == {2: 1}


def test_merge_load_is_idempotent_for_both_tables(spark, run, tmp_path):
    events(spark, event(), event()).write.parquet(str(tmp_path / "load"))
    for load_id in ("7", "7", "8"):
        run("merge-load", load_id, str(tmp_path / "load"))
    assert collect_multiset(
        read_source(spark, tmp_path / "merged_events"), "copies", "first_load"
    ) == {(4, 7): 1}
    assert collect_multiset(
        read_source(spark, tmp_path / "daily_validations"), "validaciones", "last_load"
    ) == {(4, 8): 1}


def test_example_settings_cover_every_source_type(spark, monkeypatch):
    settings = Settings.load(spark, EXAMPLE_CONFIG_PATH)
    monkeypatch.delenv("MONITORING_USER", raising=False)
    with pytest.raises(SettingsError, match="MONITORING_USER"):
        settings.inputs()
    # These are dummy credentials for the test.
    monkeypatch.setenv("MONITORING_USER", "someone")
    monkeypatch.setenv("MONITORING_PASSWORD", "made-up")
    source_types = {type(source) for source in settings.inputs().sources.values()}
    assert source_types == {str, JdbcTable, JdbcQuery, CatalogTable, WorkbookFolder}
    assert (
        settings.target("servicios_diarios").database.properties["password"]
        == "made-up"
    )
    assert settings.path("ledger") == "hdfs:///transit/results/ledger"
    with pytest.raises(SettingsError, match="must be a path"):
        settings.path("servicios_diarios")


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
