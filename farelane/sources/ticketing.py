"""Parallel JDBC reads of card events from the ticketing database, partitioned by time range.

Filters and report aggregations are pushed down to the database to minimize network transfer.
Timestamps are transferred as strings to avoid time zone conversions.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.operators.filters import FARE_TAP, OPERATING_TYPES, REPORTED_PRODUCTS
from farelane.schemas import (
    ARRIVAL_TIME,
    EVENT_TIME,
    PRESENCE_COLUMNS,
    RECEIVED_EVENTS,
    VALIDATION_COLUMNS,
    require_columns,
)
from farelane.sources.jdbc import (
    Database,
    JdbcQuery,
    JdbcTable,
    build_boundary_predicates,
    build_time_range_predicates,
)

ROWS_PER_PARTITION = 5_000_000


class DayCount(NamedTuple):
    """Total row count, `old` row count and min/max timestamp for one `day` (None for null timestamps)."""

    day: dt.date | None
    rows: int
    old: int
    first: dt.datetime | None
    last: dt.datetime | None


def build_range_predicate(column: str, start: dt.datetime, end: dt.datetime) -> str:
    """Build a SQL predicate matching timestamps from `start` (inclusive) to `end` (exclusive)."""
    return f"{column} >= '{start}' AND {column} < '{end}'"


def build_day_predicate(column: str, day: dt.date | None) -> str:
    """Build a SQL predicate matching timestamps on `day`, or null timestamps if `day` is None."""
    return (
        f"{column} BETWEEN '{day} 00:00:00' AND '{day} 23:59:59.999999'"
        if day
        else f"{column} IS NULL"
    )


class EventTable:
    """A database table of card events. Each method requires only the columns it uses."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str = "c_transacciones"
    ):
        self._table = JdbcTable(spark, database, name)

    @cached_property
    def columns(self) -> list[str]:
        return [name.lower() for name in self._table.read().columns]

    def rows(
        self, columns: Sequence[str], predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows matching the disjoint `predicates`, one partition per predicate. Defaults to all rows."""
        require_columns(self.columns, columns, self._table)
        if predicates is None:
            predicates = self.even_slices(EVENT_TIME, self.day_counts(EVENT_TIME))
        time_columns = [name for name in (EVENT_TIME, ARRIVAL_TIME) if name in columns]
        select_list = ", ".join(
            ["e.*", *(f"{_as_text(name)} AS {name}_text" for name in time_columns)]
        )
        df = self._query(
            f"SELECT {select_list} FROM {self._table.name} e", predicates or ["1 = 0"]
        )
        return _cast_event_columns(
            df.withColumns({name: col(f"{name}_text") for name in time_columns}),
            columns,
        )

    def day_counts(
        self, column: str, old_predicate: str = "1 = 0", where: str = "1 = 1"
    ) -> list[DayCount]:
        """Count all rows and those matching `old_predicate` per day of `column`. Collects only one row per day."""
        require_columns(self.columns, [column], self._table)
        counts_df = self._query(
            f"SELECT COUNT(*) AS n, COUNT(CASE WHEN {old_predicate} THEN 1 END) AS n_old,"
            f" {_as_text(f'MIN({column})')} AS earliest, {_as_text(f'MAX({column})')} AS latest"
            f" FROM {self._table.name} WHERE {where} GROUP BY CAST({column} AS DATE)"
        )
        days = []
        for row_count, old_count, *timestamps in counts_df.orderBy(
            "earliest"
        ).collect():
            first, last = (ts and dt.datetime.fromisoformat(ts) for ts in timestamps)
            days.append(
                DayCount(first and first.date(), row_count, old_count, first, last)
            )
        return days

    def even_slices(self, column: str, days: Iterable[DayCount]) -> list[str]:
        """Build partition predicates that cover every row and spread the new (not `old`) rows about evenly."""
        days = [day for day in days if day.day and day.rows > day.old]
        total = sum(day.rows - day.old for day in days)
        size, bounds, offset = (
            min(
                math.ceil(total / self._table.database.connections), ROWS_PER_PARTITION
            ),
            [],
            0,
        )
        for day in days:
            new_rows = day.rows - day.old
            bounds += [
                day.first + (day.last - day.first) * (i / new_rows)
                for i in range(-offset % size, new_rows, size)
            ]
            offset += new_rows
        return build_boundary_predicates(column, bounds[1:]) or ["1 = 1"]

    def presence(
        self, time_ranges: Sequence[tuple[dt.datetime, dt.datetime]], hourly: bool
    ) -> DataFrame:
        """Read the first operating event per device, route and day (or hour) within `time_ranges`.

        This is enough to tell which device operated on which route. A day's non-operating events are
        aggregated into one extra row with a null event type.
        """
        require_columns(self.columns, PRESENCE_COLUMNS, self._table)
        is_operating = f"tipoevento IN ({', '.join(map(str, OPERATING_TYPES))})"
        keys = {
            name: f"CASE WHEN {is_operating} THEN {self._text(name)} END"
            for name in ("idsam", "idrutaestacion")
        }
        keys = _build_exact_group_keys(keys) | {
            "tipoevento": f"CASE WHEN {is_operating} THEN {FARE_TAP} END"
        }
        keys |= {"fecha": f"CAST({EVENT_TIME} AS DATE)"} | (
            {"hora": f"{{fn HOUR({EVENT_TIME})}}"} if hourly else {}
        )
        partitions_per_range = math.ceil(
            self._table.database.connections / len(time_ranges)
        )
        predicates = [
            f"{build_range_predicate(EVENT_TIME, *time_range)} AND {predicate}"
            for time_range in time_ranges
            for predicate in build_time_range_predicates(
                EVENT_TIME, *time_range, partitions_per_range
            )
            or ["1 = 1"]
        ]
        df = self._grouped(
            keys, f"{_as_text(f'MIN({EVENT_TIME})')} AS earliest", predicates
        )
        return _cast_event_columns(
            df.withColumn(EVENT_TIME, col("earliest")), PRESENCE_COLUMNS
        )

    def validation_counts(self, days: Sequence[dt.date]) -> DataFrame:
        """Count `validaciones` per raw route ID and `fecha`. Report days end at exactly 23:59:59."""
        require_columns(self.columns, VALIDATION_COLUMNS, self._table)
        if not days:
            raise ValueError("A report needs at least one day")
        product = self._text("idproducto")
        is_reported = " OR ".join(
            f"{product} = '{p}' AND LENGTH({product}) = {len(p)}"
            for p in REPORTED_PRODUCTS
        )
        predicates = [
            f"{EVENT_TIME} BETWEEN '{day} 00:00:00' AND '{day} 23:59:59' AND tipoevento = {FARE_TAP} AND ({is_reported})"
            for day in set(days)
        ]
        keys = _build_exact_group_keys({"idrutaestacion": self._text("idrutaestacion")})
        df = self._grouped(
            keys,
            f"COUNT(*) AS n, {_as_text(f'MIN({EVENT_TIME})')} AS earliest",
            predicates,
        )
        counts_df = df.select(
            "idrutaestacion", col("earliest").cast("date"), col("n").cast("bigint")
        )
        return counts_df.toDF("idrutaestacion", "fecha", "validaciones")

    def _grouped(
        self, keys: dict[str, str], aggregates: str, predicates: Iterable[str]
    ) -> DataFrame:
        """Compute `aggregates` by `keys` in the database, with one query per predicate, and union the results."""
        names = ", ".join(keys)
        key_exprs = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
        subqueries = (
            f"SELECT {key_exprs}, {EVENT_TIME} FROM {self._table.name} WHERE {pred}"
            for pred in predicates
        )
        dfs = (
            self._query(f"SELECT {names}, {aggregates} FROM ({sql}) e GROUP BY {names}")
            for sql in subqueries
        )
        return reduce(DataFrame.union, dfs).coalesce(self._table.database.connections)

    def _text(self, column: str) -> str:
        """Return a SQL expression for a text column, cast to a comparable type on Derby."""
        return (
            f"CAST({column} AS VARCHAR(32672))"
            if self._table.database.is_derby
            else column
        )

    def _query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        return JdbcQuery(self._table.database, sql, predicates).read(self._table.spark)


def _as_text(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AS VARCHAR(32))"


def _build_exact_group_keys(string_keys: dict[str, str]) -> dict[str, str]:
    """Add each string key's length as a grouping key, since some databases ignore trailing spaces in GROUP BY."""
    return string_keys | {
        f"{name}_length": f"LENGTH({expr})" for name, expr in string_keys.items()
    }


def _cast_event_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(
            col(name).cast(RECEIVED_EVENTS[name].dataType).alias(name, metadata={})
            for name in columns
        )
    )
