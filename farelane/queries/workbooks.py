"""Queries on the route workbooks that companies submit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs import catalog as jobs
from farelane.operators.filters import split_by_dates
from farelane.plans import versions
from farelane.schemas import ROUTES
from farelane.sources.inputs import Inputs
from farelane.sources.tables import overwrite_table
from farelane.sources.workbooks import profile_columns, read_sheets
from farelane.workspace import materialize, new_scratch_path


def _load_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(Inputs.from_folder(spark, data_dir).workbooks())


def load_route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid workbooks into one cleaned catalog table and return its declared columns."""
    files_df = Inputs.from_folder(spark, data_dir).workbooks()
    target = f"{new_scratch_path(spark, 'catalog')}/catalogo_rutas"
    return jobs.load_route_catalog(spark, files_df, target).rows.select(
        "archivo", *ROUTES.names
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's readability, header validity and row count."""
    return versions.workbook_audit(_load_sheets(spark, data_dir))


def infer_workbook_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a unified schema for workbooks with schema drift, with the statistics behind each inferred type."""
    return profile_columns(_load_sheets(spark, data_dir))


def upsert_route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recent workbooks, then older ones, into a master catalog that keeps the latest record per route."""
    target = new_scratch_path(spark, "master-catalog")
    older_df, recent_df = split_by_dates(
        Inputs.from_folder(spark, data_dir).workbooks(),
        "modificado",
        [dt.date(2024, 3, 1)],
    )
    jobs.upsert_route_catalog(recent_df, target)
    return jobs.upsert_route_catalog(older_df, target).drop("row_no")


def catalog_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and removals in each new version of a company's workbook."""
    return versions.catalog_version_changes(materialize(_load_sheets(spark, data_dir)))


def route_trunk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each route-to-trunk assignment."""
    return overwrite_table(
        versions.route_trunk_history(_load_sheets(spark, data_dir)),
        new_scratch_path(spark, "trunk-history"),
    )


def validations_by_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly validations per trunk, using the route assignment in effect at the time of each tap."""
    events_df = Inputs.from_folder(spark, data_dir).events()
    return versions.validations_by_catalog_version(
        events_df, _load_sheets(spark, data_dir)
    )
