"""Data-quality audits over the raw section and climate tables.

All of them are aggregations and equi-joins of aggregated keys; none brings
rows to the driver. Distinct counts are computed by grouping on the finer
key first, so a hot section or cell is spread over many groups before the
final, small aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete, normalize_id, parse_strict_date
from pavelab.operators.integrate import (
    complete_rows,
    normalized_bridge,
    normalized_traffic,
)
from pavelab.plans.sql_common import PREP_CTES, norm_sql
from pavelab.sources import load_raw_tables, read_raw


# ---------------------------------------------------------------- unmatched

def unmatched_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-region surveys without a feature-table row, with the first reason.

    Reasons are checked in order: bad date, no bridge row, no climate month
    in any of the section's cells, no cell with all five tables complete for
    the month, no traffic year, no complete traffic row, missing target.
    Each check is an existence flag from a join of distinct keys, so the
    surveys are never multiplied by the lookups.
    """
    raw = load_raw_tables(spark, data_dir)
    rut = raw.rutting.where(F.col("STATE_CODE_EXP").isin(list(P.STUDY_STATES)))
    d = parse_strict_date("SURVEY_DATE")
    s = rut.select(
        "STATE_CODE",
        normalize_id("SHRP_ID").alias("SHRP_ID"),
        "CONSTRUCTION_NO",
        F.col("SURVEY_DATE").alias("RAW_DATE"),
        F.year(d).alias("YEAR"),
        F.month(d).alias("MONTH"),
        P.TARGET,
    )

    bridge = normalized_bridge(raw.grid_section).select("MERRA_ID", *P.SECTION_KEYS).distinct()
    month_keys = s.where(F.col("YEAR").isNotNull()).select(*P.SURVEY_MONTH_KEYS).distinct()
    cells = month_keys.join(bridge, list(P.SECTION_KEYS), "inner")
    # Only the surveyed cell-months matter: each climate table is trimmed to
    # them by a semi-join before its keys are de-duplicated.
    cell_months = cells.select(*P.CLIMATE_KEYS).distinct()

    def surveyed_keys(df: DataFrame) -> DataFrame:
        return df.select(*P.CLIMATE_KEYS).join(cell_months, list(P.CLIMATE_KEYS), "left_semi").distinct()

    any_month = reduce(
        DataFrame.unionByName,
        [surveyed_keys(raw.climate[t]) for t in P.CLIMATE_TABLES],
    ).distinct().withColumn("has_climate", F.lit(True))
    complete_sets = [
        surveyed_keys(complete_rows(raw.climate[t], ms)) for t, ms in P.CLIMATE_TABLES.items()
    ]
    complete_month = reduce(
        lambda a, b: a.join(b, list(P.CLIMATE_KEYS), "inner"), complete_sets
    ).withColumn("has_complete", F.lit(True))

    climate_flags = (
        cells.join(any_month, list(P.CLIMATE_KEYS), "left")
        .join(complete_month, list(P.CLIMATE_KEYS), "left")
        .groupBy(*P.SURVEY_MONTH_KEYS)
        .agg(
            F.lit(True).alias("has_bridge"),
            F.coalesce(F.max("has_climate"), F.lit(False)).alias("has_climate"),
            F.coalesce(F.max("has_complete"), F.lit(False)).alias("has_complete"),
        )
    )
    traffic = normalized_traffic(raw.traffic_annual)
    traffic_flags = traffic.groupBy(*P.TRAFFIC_KEYS).agg(
        F.lit(True).alias("has_traffic"),
        F.max(is_complete(traffic, P.TRAFFIC_FEATURES)).alias("has_full_traffic"),
    )
    flagged = s.join(climate_flags, list(P.SURVEY_MONTH_KEYS), "left").join(
        traffic_flags, list(P.TRAFFIC_KEYS), "left"
    )
    t = F.col(P.TARGET)
    reason = (
        F.when(F.col("YEAR").isNull(), "bad_date")
        .when(F.col("has_bridge").isNull(), "no_bridge")
        .when(~F.col("has_climate"), "no_climate")
        .when(~F.col("has_complete"), "incomplete_climate")
        .when(F.col("has_traffic").isNull(), "no_traffic")
        .when(~F.col("has_full_traffic"), "incomplete_traffic")
        .when(t.isNull() | F.isnan(t), "missing_target")
    )
    return flagged.select(
        "STATE_CODE",
        "SHRP_ID",
        "CONSTRUCTION_NO",
        F.col("RAW_DATE").alias("SURVEY_DATE"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


_ALL_COMPLETE_CLIMATE = " AND ".join(
    f"{c} IS NOT NULL" for c in P.CLIMATE_FEATURES
) + " AND " + " AND ".join(
    f"NOT isnan({c})" for c in P.CLIMATE_FEATURES if c not in ("PRECIP_DAYS", "FREEZE_THAW")
)
_ALL_TRAFFIC = " AND ".join(f"{c} IS NOT NULL" for c in P.TRAFFIC_FEATURES)

UNMATCHED_SURVEYS_SQL = PREP_CTES + f""",
sc AS (SELECT sc.*, {_ALL_COMPLETE_CLIMATE} AS ok FROM section_climate sc WHERE SHRP_ID IS NOT NULL),
tr AS (SELECT t.*, {_ALL_TRAFFIC} AS ok FROM traffic t),
flags AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM bridge b WHERE b.STATE_CODE = r.STATE_CODE AND b.SHRP_ID = r.SHRP_ID) AS has_bridge,
    EXISTS (SELECT 1 FROM sc WHERE sc.STATE_CODE = r.STATE_CODE AND sc.SHRP_ID = r.SHRP_ID
            AND sc.YEAR = r.YEAR AND sc.MONTH = r.MONTH) AS has_climate,
    EXISTS (SELECT 1 FROM sc WHERE sc.STATE_CODE = r.STATE_CODE AND sc.SHRP_ID = r.SHRP_ID
            AND sc.YEAR = r.YEAR AND sc.MONTH = r.MONTH AND sc.ok) AS has_complete,
    EXISTS (SELECT 1 FROM tr WHERE tr.STATE_CODE = r.STATE_CODE AND tr.SHRP_ID = r.SHRP_ID
            AND tr.CONSTRUCTION_NO = r.CONSTRUCTION_NO AND tr.YEAR = r.YEAR) AS has_traffic,
    EXISTS (SELECT 1 FROM tr WHERE tr.STATE_CODE = r.STATE_CODE AND tr.SHRP_ID = r.SHRP_ID
            AND tr.CONSTRUCTION_NO = r.CONSTRUCTION_NO AND tr.YEAR = r.YEAR AND tr.ok) AS has_full
  FROM region r)
SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, RAW_DATE AS SURVEY_DATE, reason FROM (
  SELECT *, CASE
    WHEN YEAR IS NULL THEN 'bad_date'
    WHEN NOT has_bridge THEN 'no_bridge'
    WHEN NOT has_climate THEN 'no_climate'
    WHEN NOT has_complete THEN 'incomplete_climate'
    WHEN NOT has_traffic THEN 'no_traffic'
    WHEN NOT has_full THEN 'incomplete_traffic'
    WHEN MAX_MEAN_DEPTH_1_8 IS NULL OR isnan(MAX_MEAN_DEPTH_1_8) THEN 'missing_target'
  END AS reason FROM flags) WHERE reason IS NOT NULL"""


# ------------------------------------------------------------------- fan-out

def _key_text(cols) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _fanout(name: str, df: DataFrame, keys, normalized: tuple[str, ...] = ()) -> DataFrame:
    """Keys held by 2+ rows; ``normalized`` key columns are compared after
    id normalization while whole rows are compared as stored."""
    raw_cols = list(df.columns)
    keyed = df.select(
        *raw_cols, *[normalize_id(k).alias(f"_key_{k}") for k in normalized]
    )
    key_cols = [f"_key_{k}" if k in normalized else k for k in keys]
    rows = keyed.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols]))
    # Level 1: one group per distinct whole row; level 2: per key.
    per_row = rows.groupBy(*key_cols, *[c for c in raw_cols if c not in key_cols]).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_row.groupBy(*key_cols).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        F.lit(name).alias("table_name"), _key_text(key_cols).alias("key_text"), "n_rows", "n_distinct"
    )


def lookup_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by two or more rows, which multiply surveys in joins."""
    raw = load_raw_tables(spark, data_dir)
    parts = [_fanout(t, raw.climate[t], P.CLIMATE_KEYS) for t in P.CLIMATE_TABLES]
    parts.append(
        _fanout("grid_section", raw.grid_section, ("MERRA_ID", "STATE_CODE", "SHRP_ID"), ("SHRP_ID",))
    )
    parts.append(_fanout("traffic_annual", raw.traffic_annual, P.TRAFFIC_KEYS, ("SHRP_ID",)))
    return reduce(DataFrame.unionByName, parts)


def _fanout_sql(name: str, src: str, keys) -> str:
    k = ", ".join(keys)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return (
        f"SELECT '{name}' AS table_name, concat_ws('|', {k}) AS key_text, count(*) AS n_rows, "
        f"count(DISTINCT r) AS n_distinct FROM (SELECT {k}, r FROM {src} WHERE {notnull}) "
        f"GROUP BY {k} HAVING count(*) >= 2"
    )


LOOKUP_KEY_FANOUT_SQL = (
    f"WITH g AS (SELECT * REPLACE ({norm_sql('SHRP_ID')} AS SHRP_ID), x AS r FROM grid_section x),\n"
    f"t AS (SELECT * REPLACE ({norm_sql('SHRP_ID')} AS SHRP_ID), x AS r FROM traffic_annual x),\n"
    + ",\n".join(f"{t}_r AS (SELECT *, x AS r FROM {t} x)" for t in P.CLIMATE_TABLES) + "\n"
    + "\nUNION ALL ".join(
        [_fanout_sql(t, f"{t}_r", P.CLIMATE_KEYS) for t in P.CLIMATE_TABLES]
        + [
            _fanout_sql("grid_section", "g", ("MERRA_ID", "STATE_CODE", "SHRP_ID")),
            _fanout_sql("traffic_annual", "t", P.TRAFFIC_KEYS),
        ]
    )
)


# ----------------------------------------------------------------- registry

_REGISTRY_SOURCES = (
    ("grid_section", "in_bridge"),
    ("rutting", "in_rutting"),
    ("traffic_annual", "in_traffic_annual"),
    ("traffic_daily", "in_daily"),
    ("traffic_monthly", "in_monthly"),
)


def section_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per road section in any section table: where it appears and
    how many raw id spellings map to it."""
    parts = []
    for table, flag in _REGISTRY_SOURCES:
        df = read_raw(spark, data_dir, table)
        # Pre-aggregate per raw spelling before the union: the daily table
        # collapses to a handful of rows per section.
        parts.append(
            df.select("STATE_CODE", F.col("SHRP_ID").alias("RAW_ID"))
            .distinct()
            .select(
                "STATE_CODE",
                normalize_id("RAW_ID").alias("SHRP_ID"),
                "RAW_ID",
                *[F.lit(f == flag).alias(f) for _, f in _REGISTRY_SOURCES],
            )
        )
    seen = reduce(DataFrame.unionByName, parts).where(F.col("SHRP_ID").isNotNull())
    return seen.groupBy("STATE_CODE", "SHRP_ID").agg(
        *[F.max(f).alias(f) for _, f in _REGISTRY_SOURCES],
        F.count_distinct("RAW_ID").cast("int").alias("n_spellings"),
    )


SECTION_REGISTRY_SQL = "WITH seen AS (\n" + "\nUNION ALL ".join(
    f"SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, SHRP_ID AS RAW_ID, "
    + ", ".join(f"{'TRUE' if f == flag else 'FALSE'} AS {f}" for _, f in _REGISTRY_SOURCES)
    + f" FROM {table}"
    for table, flag in _REGISTRY_SOURCES
) + ")\nSELECT STATE_CODE, SHRP_ID, " + ", ".join(
    f"bool_or({f}) AS {f}" for _, f in _REGISTRY_SOURCES
) + ", CAST(count(DISTINCT RAW_ID) AS INTEGER) AS n_spellings FROM seen WHERE SHRP_ID IS NOT NULL GROUP BY STATE_CODE, SHRP_ID"


# ----------------------------------------------------------------- coverage

def climate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and climate table: months present, months usable, rows."""
    parts = []
    for t, measures in P.CLIMATE_TABLES.items():
        df = read_raw(spark, data_dir, t)
        per_month = df.groupBy(*P.CLIMATE_KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.max(is_complete(df, measures)).alias("ok")
        )
        parts.append(
            per_month.groupBy("MERRA_ID").agg(
                F.count(F.lit(1)).cast("bigint").alias("n_months"),
                F.count_if(F.col("ok")).cast("bigint").alias("n_complete"),
                F.sum("n").cast("bigint").alias("n_rows"),
            ).select("MERRA_ID", F.lit(t).alias("table_name"), "n_months", "n_complete", "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _coverage_sql(t: str, measures) -> str:
    ok = " AND ".join(
        f"{m} IS NOT NULL AND NOT isnan({m})" if m not in ("PRECIP_DAYS", "FREEZE_THAW") else f"{m} IS NOT NULL"
        for m in measures
    )
    return (
        f"SELECT MERRA_ID, '{t}' AS table_name, count(DISTINCT (YEAR, MONTH)) AS n_months, "
        f"count(DISTINCT CASE WHEN {ok} THEN (YEAR, MONTH) END) AS n_complete, count(*) AS n_rows "
        f"FROM {t} GROUP BY MERRA_ID"
    )


CLIMATE_COVERAGE_SQL = "\nUNION ALL ".join(_coverage_sql(t, ms) for t, ms in P.CLIMATE_TABLES.items())
