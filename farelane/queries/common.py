"""Run dates and SQL fragments shared by the predefined queries."""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2024, 7, 3)

# Dates covered by the validation report: a Monday, a Saturday and a Sunday.
REPORT_DAYS = (dt.date(2024, 6, 24), dt.date(2024, 6, 29), dt.date(2024, 6, 30))

# (label, first day, last day) of each reporting period, relative to RUN_DATE.
LAST_YEAR = ("anual", "2023-01-01", "2023-12-31")
LAST_MONTH = ("mensual", "2024-06-01", "2024-06-30")
LAST_WEEK = ("semanal", "2024-06-24", "2024-06-30")

# Opening WITH clause that defines the CTE `e`: the events plus their derived columns.
WITH_EVENTS = """
WITH RECURSIVE e AS (
    SELECT *,
           fechahoraevento AS t,
           CAST(t AS DATE) AS fecha,
           CAST(hour(t) AS INTEGER) AS hora,
           CAST(date_trunc('month', t) AS DATE) AS month_start,
           CAST(date_trunc('week', t) AS DATE) AS week_start,
           CASE WHEN isodow(t) <= 5 THEN 'lun_vie' WHEN isodow(t) = 6 THEN 'sab' WHEN isodow(t) = 7 THEN 'dom' END
               AS tipo_dia,
           coalesce(upper(idrutaestacion), 'NONE') AS route,
           tipoevento IN (4, 8) AS operating,
           operating AND idsam IS NOT NULL AND t IS NOT NULL AS sighting,
           tipoevento = 4 AND idproducto IN ('4d4f', '4553') AS validation,
           validation AND CAST(t AS TIME) <= TIME '23:59:59' AS reported,
           t BETWEEN TIMESTAMP '2024-07-02' AND TIMESTAMP '2024-07-03' AS yesterday
    FROM c_transacciones
)"""

EVENT_FIELDS = (
    "idsam, consecutivoevento, serialmediopago, fechahoraevento, idproducto,"
    " identidad, iddispositivo, montoevento, tipoevento, idrutaestacion"
)

EVENT_KEY = "idsam || CAST(consecutivoevento AS VARCHAR) || serialmediopago"

HIERARCHY_CTE = """
hierarchy AS (
    SELECT g.gre_id, g.gre_nombre, c.cod_catalogo, c.eot_nombre AS eot, r.identificador_troncal AS troncal, r.ruta_hex
    FROM gremios g
    JOIN eots c ON c.gre_id = g.gre_id
    JOIN catalogo_rutas r ON r.id_eot_catalogo = c.cod_catalogo
)"""

CATALOGUED_ROUTES_CTE = "catalogued AS (SELECT DISTINCT upper(ruta_hex) AS route FROM catalogo_rutas WHERE ruta_hex IS NOT NULL)"

PERIODS_CTE = """
in_periods AS (
    SELECT *, 'anual' AS periodo, CAST(date_trunc('year', t) AS DATE) AS period_start, INTERVAL 1 YEAR AS span FROM e
    UNION ALL SELECT *, 'mensual', month_start, INTERVAL 1 MONTH FROM e
    UNION ALL SELECT *, 'semanal', week_start, INTERVAL 7 DAY FROM e
)"""


def measures_sql(*periods: tuple[str, str, str]) -> str:
    """Build the `measures` CTE: device counts and average per route, period and day type."""
    period_queries = (
        f"""
    SELECT idrutaestacion, '{label}' AS periodo, tipo_dia,
           count(DISTINCT idsam) AS devices,
           count(DISTINCT (idsam, fecha)) FILTER (idsam IS NOT NULL) AS device_days,
           (SELECT count(DISTINCT fecha) FROM e o WHERE o.fecha BETWEEN '{start_date}' AND '{end_date}'
               AND o.tipo_dia = e.tipo_dia) AS observed_days
    FROM e WHERE operating AND fecha BETWEEN '{start_date}' AND '{end_date}' GROUP BY idrutaestacion, tipo_dia"""
        for label, start_date, end_date in periods
    )
    return f"measures AS (SELECT *, devices // observed_days AS promedio FROM ({' UNION ALL '.join(period_queries)}))"


MEASURES_CTE = measures_sql(LAST_YEAR, LAST_MONTH, LAST_WEEK)

DAY_COUNTS_CTE = """
day_counts AS (
    SELECT idrutaestacion,
           nullif(count(*) FILTER (fecha = '2024-06-24'), 0) AS validaciones_20240624,
           nullif(count(*) FILTER (fecha = '2024-06-29'), 0) AS validaciones_20240629,
           nullif(count(*) FILTER (fecha = '2024-06-30'), 0) AS validaciones_20240630
    FROM e WHERE reported AND fecha IN ('2024-06-24', '2024-06-29', '2024-06-30') GROUP BY ALL
)"""
