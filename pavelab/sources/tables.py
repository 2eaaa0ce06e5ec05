"""Declared schemas of the raw study tables and their reader.

Every table is read with a declared schema, so section ids are always text
(an inferred ``0101`` would become the number 101 and miss its joins), and a
scan reads only the columns a plan uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pavelab import presets as P
from pavelab.sources.csv_io import read_csv_typed


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_I, _L, _D, _S = IntegerType(), LongType(), DoubleType(), StringType()
_CLIMATE_KEY = (("MERRA_ID", _L), ("YEAR", _I), ("MONTH", _I))

RAW_SCHEMAS: dict[str, StructType] = {
    "humidity": _schema(*_CLIMATE_KEY, ("REL_HUM_AVG_AVG", _D)),
    "precipitation": _schema(
        *_CLIMATE_KEY, ("PRECIPITATION", _D), ("EVAPORATION", _D), ("PRECIP_DAYS", _I)
    ),
    "solar": _schema(*_CLIMATE_KEY, ("CLOUD_COVER_AVG", _D), ("SHORTWAVE_SURFACE_AVG", _D)),
    "temperature": _schema(
        *_CLIMATE_KEY, ("TEMP_AVG", _D), ("FREEZE_INDEX", _D), ("FREEZE_THAW", _I)
    ),
    "wind": _schema(*_CLIMATE_KEY, ("WIND_VELOCITY_AVG", _D)),
    "grid_section": _schema(
        ("MERRA_ID", _L), ("STATE_CODE", _I), ("SHRP_ID", _S),
        ("ELEVATION", _D), ("LATITUDE", _D), ("LONGITUDE", _D),
    ),
    "rutting": _schema(
        ("STATE_CODE", _I), ("STATE_CODE_EXP", _S), ("SHRP_ID", _S),
        ("CONSTRUCTION_NO", _I), ("SURVEY_DATE", _S), (P.TARGET, _D),
    ),
    "traffic_annual": _schema(
        ("STATE_CODE", _I), ("STATE_CODE_EXP", _S), ("SHRP_ID", _S),
        ("CONSTRUCTION_NO", _I), ("YEAR", _I), *[(c, _I) for c in P.TRAFFIC_FEATURES],
    ),
    "traffic_daily": _schema(
        ("STATE_CODE", _I), ("SHRP_ID", _S), ("YEAR", _I), ("MONTH", _I), ("DAY", _I),
        ("DIRECTION", _I), ("LANE_NO", _I), *[(c, _I) for c in P.DAILY_COUNTS],
    ),
    "traffic_daily_old": _schema(
        ("SHRP_ID", _S), ("STATE_CODE", _I), ("YEAR", _I), ("MONTH", _I), ("DAY", _I),
        ("DIRECTION", _I), *[(f"COUNT{k:02d}", _I) for k in list(range(1, 14)) + [15]],
        ("RECORD_STATUS", _S),
    ),
    "traffic_monthly": _schema(
        ("STATE_CODE", _I), ("SHRP_ID", _S), ("YEAR", _I), ("MONTH", _I), ("DIRECTION", _I),
        *[(c, _I) for c in P.MONTHLY_COUNTS],
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The eight inputs of the feature table, as lazy DataFrames."""

    rutting: DataFrame
    grid_section: DataFrame
    traffic_annual: DataFrame
    climate: dict[str, DataFrame]


def _load(read: Callable[[str], DataFrame]) -> RawTables:
    return RawTables(
        rutting=read("rutting"),
        grid_section=read("grid_section"),
        traffic_annual=read("traffic_annual"),
        climate={t: read(t) for t in P.CLIMATE_TABLES},
    )


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return _load(lambda name: read_raw(spark, data_dir, name))


def load_csv_tables(spark: SparkSession, export_dir: str) -> RawTables:
    """The same inputs from CSV exports ``<table>.csv``, whose missing values read ``NULL``."""
    return _load(lambda name: read_csv_typed(spark, f"{export_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], "NULL"))
