"""Declared schemas of the input tables. All columns are nullable and any table may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class MissingColumnsError(ValueError):
    """An input is missing columns that a job requires."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT_TIME = "fechahoraevento"
ARRIVAL_TIME = "fecharecepcion"

EVENTS = _schema(
    idsam=StringType(),
    consecutivoevento=LongType(),
    serialmediopago=StringType(),
    fechahoraevento=TimestampNTZType(),
    idproducto=StringType(),
    identidad=StringType(),
    iddispositivo=StringType(),
    montoevento=DecimalType(18, 2),
    tipoevento=IntegerType(),
    idrutaestacion=StringType(),
)

# Deduplication key: rows that match on all of these columns are duplicates of the same event.
EVENT_COLUMNS = tuple(EVENTS.names)

# The only event columns the reports need to determine device presence on routes and to count validations.
PRESENCE_COLUMNS = ("idsam", EVENT_TIME, "tipoevento", "idrutaestacion")
VALIDATION_COLUMNS = (EVENT_TIME, "idproducto", "tipoevento", "idrutaestacion")

RECEIVED_EVENTS = StructType([*EVENTS, StructField(ARRIVAL_TIME, TimestampNTZType())])

ROUTES = _schema(
    eot=StringType(),
    ruta_dec=LongType(),
    ruta_hex=StringType(),
    sentido=StringType(),
    linea=StringType(),
    ramal=StringType(),
    origen=StringType(),
    destino=StringType(),
    identificacion=StringType(),
    identificador_troncal=StringType(),
    id_eot_catalogo=LongType(),
)

COMPANIES = _schema(cod_catalogo=LongType(), eot_nombre=StringType(), gre_id=LongType())

ASSOCIATIONS = _schema(gre_id=LongType(), gre_nombre=StringType())

REFRESH_STAMPS = _schema(
    fecha_calculo_anual=DateType(),
    fecha_calculo_mensual=DateType(),
    fecha_calculo_semanal=DateType(),
)

PUBLISHED_STAMPS = _schema(periodo=StringType(), fecha_calculo=DateType())

HOLIDAYS = _schema(fecha=DateType())

WORKBOOK_FILES = _schema(
    archivo=StringType(),
    carpeta=StringType(),
    modificado=TimestampNTZType(),
    contenido=BinaryType(),
)


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: object
) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing them along with the source."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
