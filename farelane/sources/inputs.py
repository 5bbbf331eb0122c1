"""Storage-independent access to the transit network's input tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane import schemas
from farelane.sources.errors import MissingTableError
from farelane.sources.jdbc import JdbcTable
from farelane.sources.parquet import ParquetTable
from farelane.sources.tables import Source, open_table, read_source, source_exists
from farelane.sources.ticketing import EventTable
from farelane.workspace import materialize

TABLE_NAMES = (
    "c_transacciones",
    "catalogo_rutas",
    "eots",
    "feriados",
    "gremios",
    "libros_catalogo",
    "promedio_diario_operacion",
)


class Inputs:
    """Input sources keyed by table name. Each reader applies the declared schema and raises on a mismatch.

    Create one instance per run: file listings of plain Parquet directories are cached, so all jobs see the
    same files. Published tables are reopened on every read, so a job sees the output of earlier jobs.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]):
        self.spark = spark
        self.sources = dict(sources)
        self._listed: dict[tuple[str, StructType], DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs that read each table from `<folder>/<table name>.parquet`."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in TABLE_NAMES})

    def events(self, columns: Sequence[str] = schemas.EVENT_COLUMNS) -> DataFrame:
        """Read card events, including duplicates. Only the given `columns` are required in the source.

        Reads from an event store also include `fecha`, its event-date partition column. In any other
        source that column is dropped because its meaning is unknown. A database table is read in
        parallel, partitioned by time range.
        """
        if event_table := self.ticketing():
            return event_table.rows(columns)
        df = self._read("c_transacciones", _event_schema(columns))
        table = self._parquet_table("c_transacciones")
        is_date_partitioned = table is not None and table.divided_by() == "fecha"
        return df.select(*columns, *(["fecha"] if is_date_partitioned else []))

    def received_events(self) -> DataFrame:
        """Read card events with the time at which each row arrived in the database."""
        return self.events(schemas.RECEIVED_EVENTS.names).drop("fecha")

    def require_events(self, columns: Sequence[str]) -> None:
        """Raise if the event source is missing any of `columns`. No rows are read."""
        self._read("c_transacciones", _event_schema(columns))

    def presence(
        self, date_ranges: Sequence[tuple[dt.date, dt.date]], hourly: bool = False
    ) -> DataFrame:
        """Read events showing daily or hourly device presence on routes, for midnight-to-midnight `date_ranges`.

        A database source returns only the first event per device, route and day (or hour). Other sources return all events.
        """
        if event_table := self.ticketing():
            time_ranges = [
                (
                    dt.datetime.combine(start, dt.time()),
                    dt.datetime.combine(end, dt.time(second=1)),
                )
                for start, end in date_ranges
            ]
            return materialize(event_table.presence(time_ranges, hourly))
        return self.events(schemas.PRESENCE_COLUMNS)

    def ticketing(self) -> EventTable | None:
        """Return the database event table, or None if the event source is not a JDBC table."""
        source = self.sources.get("c_transacciones")
        return (
            EventTable(self.spark, source.database, source.name)
            if isinstance(source, JdbcTable)
            else None
        )

    def routes(self) -> DataFrame:
        """Read the current route catalog."""
        return self._declared("catalogo_rutas", schemas.ROUTES)

    def companies(self) -> DataFrame:
        """Read the transport companies."""
        return self._declared("eots", schemas.COMPANIES)

    def associations(self) -> DataFrame:
        """Read the companies' trade associations."""
        return self._declared("gremios", schemas.ASSOCIATIONS)

    def dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the route, company and association dimension tables."""
        return self.routes(), self.companies(), self.associations()

    def holidays(self) -> DataFrame:
        """Read the public holiday dates."""
        return self._declared("feriados", schemas.HOLIDAYS)

    def workbooks(self) -> DataFrame:
        """Read the submitted route workbooks, one row per file."""
        return self._declared("libros_catalogo", schemas.WORKBOOK_FILES)

    def refresh_stamps(self) -> DataFrame | None:
        """Read the last refresh date of each period's averages, in wide or long format; None if never computed."""
        name = "promedio_diario_operacion"
        if name not in self.sources or not source_exists(
            self.spark, self.sources[name]
        ):
            return None
        is_long_format = "periodo" in map(
            str.lower, read_source(self.spark, self.sources[name]).columns
        )
        return self._declared(
            name, schemas.PUBLISHED_STAMPS if is_long_format else schemas.REFRESH_STAMPS
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name not in self.sources:
            raise MissingTableError(f"No source is given for {name}")
        if (name, schema) in self._listed:
            return self._listed[name, schema]
        df = read_source(self.spark, self.sources[name], schema)
        table = self._parquet_table(name)
        if table is not None and not table.is_managed():
            self._listed[name, schema] = df
        return df

    def _parquet_table(self, name: str) -> ParquetTable | None:
        """Open the source as a Parquet table, which may not be published yet; None if it is not path-based."""
        source = self.sources[name]
        return (
            open_table(self.spark, source)
            if isinstance(source, str | PathLike | ParquetTable)
            else None
        )

    def _declared(self, name: str, schema: StructType) -> DataFrame:
        return self._read(name, schema).select(*schema.names)


def _event_schema(columns: Sequence[str]) -> StructType:
    return StructType([schemas.RECEIVED_EVENTS[name] for name in columns])
