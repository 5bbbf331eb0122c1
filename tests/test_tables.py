"""Tests for table storage: overwrite, backup, restore and failure recovery."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, array_compact, expr, lit, size, when

from farelane.operators.staleness import stale_units
from farelane.schemas import ASSOCIATIONS, MissingColumnsError
from farelane.sources import tables
from farelane.sources.errors import (
    MissingBackupError,
    MissingTableError,
    TableExistsError,
    IncompleteCommitError,
)
from farelane.sources.inputs import Inputs
from farelane.sources.jdbc import (
    Database,
    JdbcQuery,
    JdbcTable,
    build_time_range_predicates,
)
from farelane.sources.parquet import MAX_SMALL_FILES, LiveTable, Load, ParquetTable
from farelane.sources.storage import Storage
from farelane.sources.views import CatalogView
from tests.support.frames import (
    parse_ts,
    collect_multiset,
    day,
    with_failing_task,
    make_df,
)


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetTable(spark, tmp_path / "año con blancos")
    return JdbcTable(spark, request.getfixturevalue("database"), "results")


def version(spark, name):
    return make_df(spark, "name string", [(name,)])


def make_dated_df(spark, *rows):
    return make_df(
        spark,
        "fecha date, name string",
        [(date and day(date), name) for date, name in rows],
    )


def test_overwrite_replaces_rows_and_schema(spark, table):
    assert not table.exists()
    tables.overwrite_table(spark.range(5), table)
    rows = [
        ("a ", day("2024-03-10")),
        ("", None),
        (None, day("2024-07-02")),
        ("ñ😀" * 2_000, None),
    ]
    stored_df = tables.overwrite_table(
        make_df(spark, "text string, fecha date", rows), table
    )
    assert stored_df.dtypes == [("text", "string"), ("fecha", "date")]
    assert collect_multiset(stored_df) == dict.fromkeys(rows, 1)
    assert not table.has_backup()


@pytest.mark.parametrize("write", [tables.publish_table, tables.overwrite_table])
def test_failed_write_raises_and_preserves_table_and_backup(spark, table, write):
    for name in ("first", "second", "third"):
        tables.publish_table(version(spark, name), table)
    with pytest.raises(Exception, match="broken on purpose"):
        write(with_failing_task(version(spark, "fourth")), table)
    assert (collect_multiset(table.read()), collect_multiset(table.read_backup())) == (
        {"third": 1},
        {"second": 1},
    )


def test_publish_can_read_from_target_table(spark, table):
    published_df = tables.publish_table(version(spark, "a"), table)
    assert collect_multiset(
        tables.publish_table(published_df.union(version(spark, "b")), table)
    ) == {"a": 1, "b": 1}


def test_backup_can_be_restored_only_once(spark, table):
    tables.publish_table(version(spark, "first"), table)
    tables.publish_table(version(spark, "second"), table)
    assert collect_multiset(tables.restore_table(spark, table)) == {"first": 1}
    with pytest.raises(MissingBackupError):
        tables.restore_table(spark, table)
    assert collect_multiset(table.read()) == {"first": 1}


def test_existing_snapshot_is_not_overwritten(spark, table):
    snapshot = table.sibling("copy")
    tables.overwrite_table(version(spark, "first"), table)
    tables.snapshot_table(spark, table, snapshot)
    tables.overwrite_table(version(spark, "second"), table)
    assert collect_multiset(tables.snapshot_table(spark, table, snapshot)) == {
        "first": 1
    }
    with pytest.raises(TableExistsError):
        tables.snapshot_table(spark, table, snapshot, if_not_exists=False)
    with pytest.raises(MissingBackupError):
        tables.restore_table(spark, table, table.sibling("absent"))
    assert collect_multiset(
        tables.restore_table(spark, table, snapshot)
    ) == collect_multiset(snapshot.read())


def test_catalog_view_is_refreshed_on_publish_and_restore(spark, tmp_path):
    view = CatalogView(spark, "published_result", tmp_path / "año con blancos")
    tables.publish_table(version(spark, "first"), view)
    tables.publish_table(spark.range(2), view)
    assert collect_multiset(spark.table(view.name), "id") == {0: 1, 1: 1}
    tables.restore_table(spark, view)
    assert collect_multiset(spark.table(view.name), "name") == {"first": 1}
    tables.publish_table(version(spark, "not yet shown"), view.path)
    view.recover()
    assert collect_multiset(spark.table(view.name)) == {"not yet shown": 1}


def test_uncommitted_first_write_is_not_read_as_plain_parquet(spark, tmp_path):
    ParquetTable(spark, tmp_path).stage(version(spark, "unfinished"))
    assert not tables.source_exists(spark, tmp_path)
    with pytest.raises(MissingTableError):
        tables.read_source(spark, tmp_path)


def test_update_overwrites_only_specified_partitions(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, "fecha")
    table.overwrite(
        make_dated_df(
            spark, ("2024-01-01", "kept"), ("2024-01-02", "emptied"), (None, "old")
        )
    )
    original_files = table.read([day("2024-01-01")]).inputFiles()
    table.update(
        make_dated_df(spark, (None, "new")), replacing=[day("2024-01-02"), None]
    )
    assert collect_multiset(table.read()) == {
        (day("2024-01-01"), "kept"): 1,
        (None, "new"): 1,
    }
    assert table.read([day("2024-01-01")]).inputFiles() == original_files
    assert collect_multiset(spark.read.parquet(*table.unused_folders()), "name") == {
        "emptied": 1,
        "old": 1,
    }


def test_append_rejects_schema_or_partitioning_mismatch(spark, tmp_path):
    ParquetTable(spark, tmp_path, "fecha").overwrite(
        make_dated_df(spark, ("2024-01-01", "a"))
    )
    with pytest.raises(ValueError, match="columns and partitions"):
        ParquetTable(spark, tmp_path, "fecha").append(
            make_dated_df(spark, ("2024-01-02", "b")).withColumn("more", lit(1))
        )
    with pytest.raises(ValueError, match="columns and partitions"):
        ParquetTable(spark, tmp_path).append(make_dated_df(spark, ("2024-01-02", "b")))


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    for load in (Load("a", 0), Load("a", 1), Load("b"), Load("a", 1), Load("a", 0)):
        table.append(version(spark, load.source), load)
    assert collect_multiset(table.read()) == {"a": 2, "b": 1}


@pytest.mark.parametrize(("partition_by", "files"), [("fecha", 3), (None, 1)])
def test_compaction_preserves_rows_and_load_history(
    spark, tmp_path, partition_by, files
):
    table = ParquetTable(spark, tmp_path, partition_by)
    for batch_id, date in enumerate(["2024-01-01", "2024-01-01", "2024-01-02"]):
        table.append(
            make_dated_df(spark, (date, "a"), (None, "b")), Load("stream", batch_id)
        )
    rows_before = collect_multiset(table.read())
    ParquetTable(spark, tmp_path).compact(max_files=1)
    assert collect_multiset(table.read()) == rows_before and table.includes(
        Load("stream", 2)
    )
    assert len(table.read().inputFiles()) == files


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, "fecha")
    with pytest.raises(MissingTableError):
        table.read()
    table.overwrite(make_dated_df(spark))
    assert (table.read().dtypes, table.read().count()) == (
        [("fecha", "date"), ("name", "string")],
        0,
    )


def test_aborted_write_cannot_be_promoted(spark, tmp_path):
    table = ParquetTable(spark, tmp_path)
    table.publish(version(spark, "good"))
    staged_write = table.stage(version(spark, "unfinished"))
    assert table.unused_folders() == []
    ParquetTable(spark, tmp_path).recover()
    assert table.unused_folders() == [f"{tmp_path}/{staged_write.folder}"]
    with pytest.raises(FileExistsError):
        table.promote(staged_write)
    assert collect_multiset(table.read()) == {"good": 1}


def test_publish_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for name in ("first", "second", "third"):
        tables.publish_table(version(spark, name), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert collect_multiset(
        spark.read.parquet(*ParquetTable(spark, tmp_path).unused_folders())
    ) == {"first": 1}


def read_names_externally(path):
    """Return the sorted ``name`` values as seen by an external Parquet reader (PyArrow)."""
    return sorted(pq.read_table(path)["name"].to_pylist())


@pytest.mark.parametrize("partition_by", ["fecha", None])
def test_external_table_is_adopted_and_stays_readable(spark, tmp_path, partition_by):
    make_dated_df(spark, ("2024-01-01", "theirs")).write.parquet(
        str(tmp_path), "append", partition_by
    )
    table = ParquetTable(spark, tmp_path, "fecha")
    tables.publish_table(
        make_dated_df(spark, ("2024-01-01", "ours"), ("2024-01-02", "too")), table
    )
    assert read_names_externally(tmp_path) == ["ours", "too"]
    for _ in range(2):
        tables.publish_partitions(
            make_dated_df(spark, ("2024-01-02", "redone"), ("2024-01-03", "added")),
            table,
        )
    assert read_names_externally(tmp_path) == ["added", "ours", "redone"]
    assert collect_multiset(spark.read.parquet(str(tmp_path)), "name") == {
        "added": 1,
        "ours": 1,
        "redone": 1,
    }
    assert collect_multiset(tables.restore_table(spark, tmp_path), "fecha", "name") == {
        (day("2024-01-01"), "theirs"): 1
    }
    assert read_names_externally(tmp_path) == ["theirs"]


def test_overwrite_rejects_directory_with_streaming_metadata_log(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="_spark_metadata"):
        tables.overwrite_table(version(spark, "ours"), tmp_path)


def test_plain_parquet_snapshot_is_preserved_regardless_of_file_names(spark, tmp_path):
    pq.write_table(version(spark, "theirs").toArrow(), tmp_path / "000000_0")
    assert collect_multiset(
        tables.snapshot_table(spark, version(spark, "live"), tmp_path)
    ) == {"theirs": 1}
    assert [path.name for path in tmp_path.iterdir()] == ["000000_0"]
    assert collect_multiset(
        tables.snapshot_table(spark, version(spark, "live"), tmp_path / "000000_0")
    ) == {"theirs": 1}


@pytest.mark.parametrize("moves", range(4))
def test_recovery_completes_interrupted_commit(spark, tmp_path, monkeypatch, moves):
    ParquetTable(spark, tmp_path, "fecha").publish(
        make_dated_df(spark, ("2024-01-01", "old"), ("2024-01-02", "old"))
    )
    original_move = Storage.move
    allowed_moves = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Storage, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        ParquetTable(spark, tmp_path, "fecha").publish(
            make_dated_df(spark, ("2024-01-02", "new"), ("2024-01-03", "new"))
        )
    with pytest.raises(IncompleteCommitError):
        tables.read_source(spark, tmp_path)
    ParquetTable(spark, tmp_path).recover()
    assert read_names_externally(tmp_path) == ["new", "new"]
    assert collect_multiset(ParquetTable(spark, tmp_path).read_backup(), "name") == {
        "old": 2
    }


def test_appends_compact_small_files_without_listing_commit_history(
    spark, tmp_path, monkeypatch
):
    listed_folders, original_names = [], Storage.names
    monkeypatch.setattr(
        Storage,
        "names",
        lambda storage, folder: listed_folders.append(folder)
        or original_names(storage, folder),
    )
    for batch_id in range(MAX_SMALL_FILES + 2):
        ParquetTable(spark, tmp_path, "fecha").append(
            make_dated_df(spark, ("2024-01-01", "a")), Load("stream", batch_id)
        )
    assert len(read_names_externally(tmp_path)) == MAX_SMALL_FILES + 2
    assert len(list(tmp_path.glob("fecha=*/*.parquet"))) == 2 and not list(
        tmp_path.glob("_staged/*")
    )
    assert not [
        folder
        for folder in listed_folders
        if "_changes" in folder or "_replaced" in folder
    ]


@pytest.mark.parametrize("partition_by", ["fecha", None])
def test_live_table_deletes_only_its_own_replaced_files(spark, tmp_path, partition_by):
    LiveTable(spark, tmp_path, partition_by).overwrite(
        make_dated_df(spark, ("2024-01-01", "earlier run"))
    )
    table = LiveTable(spark, tmp_path, partition_by)
    table.append(make_dated_df(spark, ("2024-01-01", "appended")))
    for name in ("first", "second", "third"):
        table.update(make_dated_df(spark, ("2024-01-01", name)), replacing=None)
    table.publish(make_dated_df(spark, ("2024-01-01", "fourth")))
    assert len(list(tmp_path.glob("_replaced/*"))) == 2
    assert collect_multiset(spark.read.parquet(*table.unused_folders()), "name") == {
        "earlier run": 1
    }
    assert (
        read_names_externally(tmp_path),
        collect_multiset(table.read_backup(), "name"),
    ) == (["fourth"], {"third": 1})


def test_refresh_dates_can_be_read_from_published_table(spark):
    published_df = make_df(
        spark,
        "periodo string, promedio int, fecha_calculo date",
        [("anual", 1, day("2024-01-02"))],
    )
    refresh_dates = Inputs(
        spark, {"promedio_diario_operacion": published_df}
    ).refresh_stamps()
    assert stale_units(refresh_dates, day("2024-07-03")) == ["month", "week"]


def test_jdbc_table_recovers_from_interrupted_swap(spark, database):
    table = JdbcTable(spark, database, "results")
    table.sibling("backup").overwrite(version(spark, "good"))
    table.sibling("staging").overwrite(version(spark, "unfinished"))
    table.recover()
    assert collect_multiset(table.read()) == {"good": 1}
    assert not table.sibling("staging").exists()


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, name, mode, properties)
        original_jdbc(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    assert collect_multiset(
        tables.publish_table(
            version(spark, "once"), JdbcTable(spark, database, "results")
        )
    ) == {"once": 1}


def test_schema_is_enforced_for_all_source_types(spark, tmp_path, database):
    source_df = make_df(spark, "GRE_ID int, GRE_NOMBRE string", [(1, "One")])
    source_df.write.parquet(str(tmp_path / "plain"))
    source_df.createOrReplaceTempView("associations_view")
    stored_tables = [
        ParquetTable(spark, tmp_path / "published"),
        JdbcTable(spark, database, "gremios"),
    ]
    for table in stored_tables:
        table.overwrite(source_df)
    query = JdbcQuery(database, "SELECT * FROM gremios")
    for source in [
        source_df,
        tmp_path / "plain",
        stored_tables[0].path,
        tables.CatalogTable("associations_view"),
        query,
        *stored_tables,
    ]:
        result = Inputs(spark, {"gremios": source}).associations()
        assert (result.schema, result.collect()) == (ASSOCIATIONS, [(1, "One")])
        with pytest.raises(MissingColumnsError, match="cod_catalogo, eot_nombre"):
            Inputs(spark, {"eots": source}).companies()


def test_refresh_stamps_returns_none_for_missing_source(spark, tmp_path, database):
    for source in (
        tmp_path / "absent",
        tables.CatalogTable("absent"),
        JdbcTable(spark, database, "absent"),
    ):
        assert (
            Inputs(spark, {"promedio_diario_operacion": source}).refresh_stamps()
            is None
        )


@pytest.mark.parametrize("count", [2, 7, 50])
def test_time_range_predicates_match_each_row_exactly_once(spark, count):
    start = parse_ts("2024-06-24")
    times = [(start + dt.timedelta(seconds=step / 2),) for step in range(-2, 32)]
    predicates = build_time_range_predicates(
        "t", start, start + dt.timedelta(seconds=14), count
    )
    match_count = size(
        array_compact(array(*(when(expr(predicate), 1) for predicate in predicates)))
    )
    assert collect_multiset(
        make_df(spark, "t timestamp_ntz", [*times, (None,)]), match_count
    ) == {1: 35}


def test_repr_omits_credentials():
    # Dummy credentials used only in this test.
    database = Database(
        "jdbc:postgresql://example.org/db?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(JdbcQuery(database, "SELECT 1"))
