"""Queries for the operating averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.times import DAY, WEEK
from farelane.jobs import regularity as jobs
from farelane.operators import activity
from farelane.operators.filters import operating_events
from farelane.operators.staleness import recompute_stale
from farelane.plans import regularity
from farelane.queries.common import (
    HIERARCHY_CTE,
    PERIODS_CTE,
    LAST_MONTH,
    LAST_WEEK,
    LAST_YEAR,
    MEASURES_CTE,
    RUN_DATE,
    WITH_EVENTS,
    measures_sql,
)
from farelane.sources.inputs import Inputs
from farelane.sources.parquet import ParquetTable
from farelane.sources.tables import overwrite_table
from farelane.workspace import new_scratch_path

REFRESH_DATES = (
    dt.date(2024, 6, 26),
    dt.date(2024, 7, 3),
    dt.date(2024, 7, 10),
    dt.date(2024, 7, 11),
)


def _create_averages_table(spark: SparkSession) -> ParquetTable:
    return ParquetTable(
        spark, f"{new_scratch_path(spark, 'regularity')}/promedio_diario_operacion"
    )


def regularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each route's averages for the previous year, month and week, with its association and company."""
    return jobs.publish_regularity_report(
        Inputs.from_folder(spark, data_dir), RUN_DATE, _create_averages_table(spark)
    )


REGULARITY_REPORT_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE}, {MEASURES_CTE}
SELECT gre_nombre, eot, troncal, ruta_hex, idrutaestacion, periodo, tipo_dia, promedio,
       DATE '2024-07-03' AS fecha_calculo
FROM measures LEFT JOIN hierarchy ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def refresh_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the averages on four successive run dates, recomputing only stale periods."""
    inputs = Inputs.from_folder(spark, data_dir)
    table = _create_averages_table(spark)
    for run_date in REFRESH_DATES:
        jobs.refresh_regularity(inputs, run_date, table)
    return table.read()


REFRESH_REGULARITY_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE},
{measures_sql(LAST_YEAR, LAST_MONTH, ("semanal", "2024-07-01", "2024-07-07"))}
SELECT gre_nombre, eot, troncal, ruta_hex, idrutaestacion, periodo, tipo_dia, promedio,
       CASE periodo WHEN 'anual' THEN DATE '2024-06-26' WHEN 'mensual' THEN DATE '2024-07-03'
           ELSE DATE '2024-07-10' END AS fecha_calculo
FROM measures LEFT JOIN hierarchy ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def refresh_regularity_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the averages the day after an interrupted run that staged its output but never published it."""
    inputs = Inputs.from_folder(spark, data_dir)
    table = _create_averages_table(spark)
    jobs.refresh_regularity(inputs, RUN_DATE - WEEK, table, with_hierarchy=False)
    table.stage(jobs.refreshed_averages(inputs, RUN_DATE, table, with_hierarchy=False))
    return jobs.refresh_regularity(
        inputs, RUN_DATE + DAY, table.path, with_hierarchy=False
    ).select("periodo", "tipo_dia", "idrutaestacion", "promedio", "fecha_calculo")


REFRESH_REGULARITY_RESTART_SQL = f"""{WITH_EVENTS}, {MEASURES_CTE}
SELECT periodo, tipo_dia, idrutaestacion, promedio,
       CASE periodo WHEN 'anual' THEN DATE '2024-06-26' ELSE DATE '2024-07-04' END AS fecha_calculo
FROM measures
"""


def regularity_without_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's averages for the previous year, month and week, treating holidays as Sundays."""
    inputs = Inputs.from_folder(spark, data_dir)
    return regularity.regularity_without_holidays(
        inputs.events(), inputs.holidays(), RUN_DATE
    )


REGULARITY_WITHOUT_HOLIDAYS_SQL = f"""{WITH_EVENTS},
cells AS (
    SELECT idsam, idrutaestacion, fecha, operating, periodo, holiday,
           CASE WHEN holiday THEN 'dom' ELSE tipo_dia END AS tipo_dia
    FROM e LEFT JOIN (SELECT fecha, true AS holiday FROM feriados) USING (fecha)
    JOIN (VALUES {LAST_YEAR}, {LAST_MONTH}, {LAST_WEEK}) p(periodo, lo, hi)
        ON fecha BETWEEN CAST(lo AS DATE) AND CAST(hi AS DATE)
),
days AS (
    SELECT periodo, tipo_dia, count(DISTINCT fecha) AS observed_days, count(DISTINCT fecha) FILTER (holiday) AS holidays
    FROM cells GROUP BY ALL
)
SELECT idrutaestacion, periodo, tipo_dia, count(DISTINCT idsam) AS devices, observed_days, holidays,
       devices // observed_days AS promedio
FROM cells JOIN days USING (periodo, tipo_dia) WHERE operating
GROUP BY idrutaestacion, periodo, tipo_dia, observed_days, holidays
"""


def recompute_stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the averages for periods with stale refresh dates, and flag the skipped periods."""
    inputs = Inputs.from_folder(spark, data_dir)
    return recompute_stale(inputs.events(), inputs.refresh_stamps(), RUN_DATE)


def staleness_sql(year_start: str, month_start: str, week_start: str) -> str:
    """Build the `staleness` CTE, which flags periods whose refresh dates are missing or before the given start."""
    period_queries = (
        f"SELECT '{label}' AS periodo, coalesce(bool_or(fecha_calculo_{label} < '{start}'), true) AS stale"
        " FROM promedio_diario_operacion"
        for label, start in (
            ("anual", year_start),
            ("mensual", month_start),
            ("semanal", week_start),
        )
    )
    return f"staleness AS ({' UNION ALL '.join(period_queries)})"


RECOMPUTED_OR_SKIPPED_QUERY = """
SELECT periodo, tipo_dia, idrutaestacion, promedio, true AS recomputed
FROM measures JOIN staleness USING (periodo) WHERE stale
UNION ALL
SELECT periodo, unnest(['lun_vie', 'sab', 'dom']), NULL, NULL, false FROM staleness WHERE NOT stale
"""

RECOMPUTE_STALE_PERIODS_SQL = f"""{WITH_EVENTS}, {MEASURES_CTE}, {staleness_sql("2024-01-01", "2024-07-01", "2024-07-01")}
{RECOMPUTED_OR_SKIPPED_QUERY}"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct (device, route, date) combinations of all operating events to a table."""
    events = operating_events(Inputs.from_folder(spark, data_dir).events())
    return overwrite_table(
        activity.daily_activity(events), new_scratch_path(spark, "daily-activity")
    )


DAILY_ACTIVITY_SQL = f"""{WITH_EVENTS}
SELECT DISTINCT idsam, idrutaestacion, fecha, CAST(dayofweek(t) AS INTEGER) AS dia_semana FROM e WHERE operating
"""


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with data per year, month and week, to audit the averages' denominators against the calendar."""
    return regularity.observed_days(Inputs.from_folder(spark, data_dir).events())


OBSERVED_DAYS_SQL = f"""{WITH_EVENTS}, {PERIODS_CTE},
seen AS (
    SELECT periodo, period_start, span, tipo_dia,
           count(DISTINCT fecha) AS observed_days, count(DISTINCT fecha) FILTER (operating) AS operating_days
    FROM in_periods WHERE t IS NOT NULL GROUP BY ALL
)
SELECT periodo, period_start, tipo_dia, observed_days, operating_days, count(*) AS calendar_days
FROM (SELECT *, isodow(unnest(range(period_start, period_start + span, INTERVAL 1 DAY))) AS weekday FROM seen)
WHERE tipo_dia = CASE weekday WHEN 6 THEN 'sab' WHEN 7 THEN 'dom' ELSE 'lun_vie' END GROUP BY ALL
"""


def daily_mean_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true mean daily device count alongside the published, truncated average."""
    return regularity.daily_mean_devices(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


DAILY_MEAN_DEVICES_SQL = f"{WITH_EVENTS}, {MEASURES_CTE} SELECT *, device_days / observed_days AS daily_mean FROM measures"


def regularity_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each route's nine averages into one column per period and day type."""
    return regularity.regularity_wide(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


_WIDE_COLUMNS = ", ".join(
    f"any_value(promedio) FILTER (periodo = '{periodo}' AND tipo_dia = '{tipo_dia}') AS promedio_{periodo}_{tipo_dia}"
    for periodo in ("anual", "mensual", "semanal")
    for tipo_dia in ("lun_vie", "sab", "dom")
)
REGULARITY_WIDE_SQL = f"{WITH_EVENTS}, {MEASURES_CTE} SELECT idrutaestacion, {_WIDE_COLUMNS} FROM measures GROUP BY ALL"


def regularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the averages for every completed year, month and week to a table."""
    history = regularity.regularity_history(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )
    return overwrite_table(history, new_scratch_path(spark, "regularity-history"))


REGULARITY_HISTORY_SQL = f"""{WITH_EVENTS}, {PERIODS_CTE},
counted AS (
    SELECT *, count(DISTINCT fecha) OVER (PARTITION BY periodo, period_start, tipo_dia) AS observed_days
    FROM in_periods WHERE period_start + span - INTERVAL 1 DAY < DATE '2024-07-03'
)
SELECT periodo, period_start, tipo_dia, idrutaestacion, count(DISTINCT idsam) AS devices, observed_days,
       devices // observed_days AS promedio
FROM counted WHERE operating GROUP BY periodo, period_start, tipo_dia, idrutaestacion, observed_days
"""


def regularity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the operating fleet size to company trunk, company, association and network level."""
    inputs = Inputs.from_folder(spark, data_dir)
    return regularity.regularity_rollup(inputs.events(), *inputs.dimensions(), RUN_DATE)


REGULARITY_ROLLUP_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE},
cells AS (
    SELECT *, count(DISTINCT fecha) OVER (PARTITION BY periodo, tipo_dia) AS observed_days
    FROM e JOIN (VALUES {LAST_YEAR}, {LAST_MONTH}, {LAST_WEEK}) p(periodo, first_day, last_day)
        ON fecha BETWEEN CAST(first_day AS DATE) AND CAST(last_day AS DATE)
),
owned AS (FROM cells JOIN hierarchy ON ruta_hex IS NOT DISTINCT FROM idrutaestacion WHERE sighting),
scoped AS (
    SELECT 'trunk' AS scope, * FROM owned
    UNION ALL SELECT 'company', * REPLACE (NULL AS troncal) FROM owned
    UNION ALL SELECT 'association', * REPLACE (NULL AS troncal, NULL AS cod_catalogo) FROM owned
    UNION ALL SELECT 'network', * REPLACE (NULL AS troncal, NULL AS cod_catalogo, NULL AS gre_id) FROM owned
)
SELECT scope, gre_id, cod_catalogo, troncal, periodo, tipo_dia,
       count(DISTINCT idsam) AS devices, count(DISTINCT idsam) // max(observed_days) AS promedio
FROM scoped GROUP BY ALL
"""


def regularity_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the routes that averaged fewer devices per day last week than last month."""
    return regularity.regularity_shortfall(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


REGULARITY_SHORTFALL_SQL = f"""{WITH_EVENTS}, {measures_sql(LAST_MONTH, LAST_WEEK)},
week_days AS (SELECT tipo_dia, count(DISTINCT fecha) AS days FROM e WHERE week_start = '2024-06-24' GROUP BY ALL),
compared AS (
    SELECT m.idrutaestacion, m.tipo_dia,
           coalesce(w.device_days, 0) / days AS week_mean, m.device_days / m.observed_days AS month_mean,
           m.device_days * days - coalesce(w.device_days, 0) * m.observed_days AS deficit
    FROM measures m
    JOIN week_days USING (tipo_dia)
    LEFT JOIN measures w
        ON w.periodo = 'semanal' AND w.tipo_dia = m.tipo_dia AND w.idrutaestacion IS NOT DISTINCT FROM m.idrutaestacion
    WHERE m.periodo = 'mensual'
)
SELECT * EXCLUDE (deficit), CAST(rank() OVER (PARTITION BY tipo_dia ORDER BY deficit DESC) AS INTEGER) AS shortfall_rank
FROM compared WHERE deficit > 0
"""


def regularity_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly averages changed by late-arriving events received after the week closed."""
    return regularity.regularity_restatement(
        Inputs.from_folder(spark, data_dir).received_events()
    )


def weekly_averages_sql(condition: str) -> str:
    """Build a query for the weekly averages of events matching `condition`."""
    return f"""
    SELECT week_start, tipo_dia, idrutaestacion, count(DISTINCT idsam) AS devices, observed_days,
           devices // observed_days AS promedio
    FROM (SELECT *, count(DISTINCT fecha) OVER (PARTITION BY week_start, tipo_dia) AS observed_days
          FROM e WHERE t IS NOT NULL AND ({condition}))
    WHERE operating GROUP BY week_start, tipo_dia, idrutaestacion, observed_days"""


REGULARITY_RESTATEMENT_SQL = f"""{WITH_EVENTS},
f AS ({weekly_averages_sql("true")}),
c AS ({weekly_averages_sql("fecharecepcion IS NULL OR fecharecepcion < week_start + 7")})
SELECT f.week_start, f.tipo_dia, f.idrutaestacion, c.devices AS closing_devices, f.devices AS final_devices,
       c.promedio AS closing_promedio, f.promedio AS final_promedio
FROM f LEFT JOIN c
    ON c.week_start = f.week_start AND c.tipo_dia = f.tipo_dia
    AND c.idrutaestacion IS NOT DISTINCT FROM f.idrutaestacion
WHERE c.devices IS DISTINCT FROM f.devices OR c.promedio IS DISTINCT FROM f.promedio
"""
