"""Data quality queries for the current route catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import catalog
from farelane.queries.common import CATALOGUED_ROUTES_CTE, RUN_DATE, WITH_EVENTS
from farelane.sources.inputs import Inputs


def catalog_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue rows that the reports would drop, duplicate or mismatch, with the affected event counts."""
    inputs = Inputs.from_folder(spark, data_dir)
    return catalog.catalog_faults(inputs.events(), *inputs.dimensions())


CATALOG_FAULTS_SQL = """
WITH r AS (
    SELECT *, coalesce(ruta_hex SIMILAR TO '[0-9A-F]{4}', false) AS well_formed,
           EXISTS (FROM eots WHERE cod_catalogo = id_eot_catalogo) AS owned,
           EXISTS (FROM eots JOIN gremios USING (gre_id) WHERE cod_catalogo = id_eot_catalogo) AS associated
    FROM catalogo_rutas
),
faults AS (
    SELECT ruta_hex, 'bad_code' AS fault FROM r WHERE NOT well_formed
    UNION ALL SELECT ruta_hex, 'wrong_decimal' FROM r
        WHERE well_formed AND ruta_dec IS DISTINCT FROM TRY_CAST('0x' || ruta_hex AS BIGINT)
    UNION ALL (SELECT ruta_hex, 'repeated_code' FROM r QUALIFY count(*) OVER (PARTITION BY ruta_hex) > 1)
    UNION ALL SELECT ruta_hex, 'no_company' FROM r WHERE NOT owned
    UNION ALL SELECT ruta_hex, 'no_association' FROM r WHERE owned AND NOT associated
)
SELECT ruta_hex, fault, count(*) AS catalog_rows,
       (SELECT count(*) FROM c_transacciones WHERE idrutaestacion IS NOT DISTINCT FROM ruta_hex) AS events
FROM faults GROUP BY ruta_hex, fault
"""


def uncatalogued_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route codes that have operating events but no catalogue entry, with their likely catalogue match."""
    inputs = Inputs.from_folder(spark, data_dir)
    return catalog.uncatalogued_traffic(inputs.events(), inputs.routes())


UNCATALOGUED_TRAFFIC_SQL = f"""{WITH_EVENTS}
SELECT idrutaestacion, count(*) AS events, count(DISTINCT idsam) AS devices,
       min(fecha) AS first_date, max(fecha) AS last_date,
       (SELECT min(ruta_hex) FROM catalogo_rutas
        WHERE nullif(ltrim(trim(upper(ruta_hex), ' '), '0'), '') = ltrim(trim(upper(idrutaestacion), ' '), '0'))
           AS likely_code
FROM e ANTI JOIN catalogo_rutas ON ruta_hex = idrutaestacion
WHERE operating AND idrutaestacion IS NOT NULL GROUP BY idrutaestacion
"""


def idle_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogued routes that did not operate on one or more days of last month."""
    inputs = Inputs.from_folder(spark, data_dir)
    return catalog.idle_routes(inputs.events(), inputs.routes(), RUN_DATE)


IDLE_ROUTES_SQL = f"""{WITH_EVENTS}, {CATALOGUED_ROUTES_CTE},
ran AS (SELECT DISTINCT upper(idrutaestacion) AS route, fecha FROM e WHERE operating AND fecha < '2024-07-01'),
counts AS (
    SELECT route, count(*) FILTER (fecha >= '2024-06-01') AS active_days, max(fecha) AS last_active
    FROM catalogued LEFT JOIN ran USING (route) GROUP BY ALL
)
FROM (SELECT route, (SELECT count(DISTINCT fecha) FROM ran WHERE fecha >= '2024-06-01') - active_days AS idle_days,
             active_days, last_active FROM counts)
WHERE idle_days > 0
"""
