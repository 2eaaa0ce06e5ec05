"""Preparation jobs: raw tables in, the stored feature table and its audits out.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
file per raw table, and returns a DataFrame. Jobs that write tables put them
under :func:`pavelab.sources.storage.storage_root`.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pavelab import presets as P
from pavelab.functions import null_count
from pavelab.operators.clean import clean_surveys, in_states, split_quarantine
from pavelab.operators.integrate import (
    enrich_complete,
    enrich_outer,
    growing,
    merge_climate,
    normalized_traffic,
    region_surveys,
    section_climate,
)
from pavelab.plans.sql_common import (
    ALL_STATES_CTES,
    FT_COLUMNS_SQL,
    PREP_CTES,
    STUDY_STATES_SQL,
    date_sql,
)
from pavelab.sources import RAW_SCHEMAS, load_raw_tables, read_csv_typed, read_raw, write_csv
from pavelab.sources.storage import input_state, stored_path, write_stored
from pavelab.sources.tables import RawTables, load_csv_tables, table_path

log = logging.getLogger(__name__)

FEATURE_TABLE = "feature_table"
FEATURE_TABLE_ALL_STATES = "feature_table_all_states"

# Tables written by this process, so later jobs of one run reuse them.
# the state of the inputs that each feature table of this run was built from
_built: dict[tuple[str, str], tuple[str, str]] = {}


def _app_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, path)


# ---------------------------------------------------------------- the table

def feature_rows(spark: SparkSession, data_dir: str, states=P.STUDY_STATES) -> DataFrame:
    """The complete feature rows as one lazy plan (nothing written)."""
    return complete_feature_rows(load_raw_tables(spark, data_dir), states)


def complete_feature_rows(raw: RawTables, states=P.STUDY_STATES) -> DataFrame:
    """Feature rows of the surveys that pass the quarantine's checks."""
    _, usable = split_quarantine(raw.rutting)
    return enrich_complete(region_surveys(usable, states), raw.climate, raw.grid_section, raw.traffic_annual)


def _inputs(spark: SparkSession, data_dir: str) -> str:
    tables = ["rutting", "grid_section", "traffic_annual", *P.CLIMATE_TABLES]
    return input_state(spark, [table_path(data_dir, name) for name in tables])


def _build(spark: SparkSession, data_dir: str, states, name: str) -> DataFrame:
    rows = feature_rows(spark, data_dir, states)
    state = _inputs(spark, data_dir)
    path = write_stored(rows, spark, data_dir, name)
    _built[_app_key(spark, stored_path(spark, data_dir, name))] = (state, path)
    for stage, n in preparation_counts(spark, data_dir, states, stored=spark.read.parquet(path)).collect():
        log.info("preparation %s: %d rows", stage, n)
    return spark.read.parquet(path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-region surveys with their month's climate and year's traffic.

    Writes ``feature_table`` (replacing any earlier run; the overwrite commit
    makes a rerun after a stop give the same table), logs the stage counts
    of the preparation report and returns the stored rows.
    """
    return _build(spark, data_dir, P.STUDY_STATES, FEATURE_TABLE)


def build_feature_table_with_west(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over all 50 states (``feature_table_all_states``)."""
    return _build(spark, data_dir, P.ALL_STATES, FEATURE_TABLE_ALL_STATES)


def build_feature_table_from_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """The feature table from a folder of CSV exports, one headed file or folder ``<table>.csv`` per raw table.

    Missing values are written ``NULL``. Columns are found by name; numbers that
    cannot be read are null. The result is stored as ``feature_table``.
    """
    rows = complete_feature_rows(load_csv_tables(spark, export_dir))
    return spark.read.parquet(write_stored(rows, spark, export_dir, FEATURE_TABLE))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table, built first unless this run wrote it from the same input files."""
    state, path = _built.get(_app_key(spark, stored_path(spark, data_dir, FEATURE_TABLE)), (None, None))
    if state != _inputs(spark, data_dir):
        return build_feature_table(spark, data_dir)
    return spark.read.parquet(path)


FEATURE_TABLE_SQL = PREP_CTES + "SELECT * FROM feature_table"
FEATURE_TABLE_WITH_WEST_SQL = ALL_STATES_CTES + "SELECT * FROM feature_table"


# ---------------------------------------------------------- intermediate steps

def clean_surveys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey rows: parsed date, year, month and normalized id."""
    return clean_surveys(read_raw(spark, data_dir, "rutting"))


CLEAN_SURVEYS_SQL = PREP_CTES + """SELECT STATE_CODE, STATE_CODE_EXP, SHRP_ID, CONSTRUCTION_NO,
  SURVEY_DATE, CAST(year(SURVEY_DATE) AS INTEGER) AS YEAR,
  CAST(month(SURVEY_DATE) AS INTEGER) AS MONTH, MAX_MEAN_DEPTH_1_8
FROM typed_surveys"""


def quarantine_bad_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows that cannot be used, with the first failed check.

    The quarantined rows are written to ``quarantined_surveys`` and the clean
    remainder to ``clean_surveys_raw``; the feature table is built from the
    same remainder.
    """
    bad, good = split_quarantine(read_raw(spark, data_dir, "rutting"))
    path = write_stored(bad, spark, data_dir, "quarantined_surveys")
    write_stored(good, spark, data_dir, "clean_surveys_raw")
    return spark.read.parquet(path)


QUARANTINE_BAD_SURVEYS_SQL = f"""SELECT * FROM (
  SELECT *, CASE
    WHEN SHRP_ID IS NULL OR regexp_replace(SHRP_ID, '\\s', '', 'g') = '' THEN 'bad_id'
    WHEN {date_sql('SURVEY_DATE')} IS NULL THEN 'bad_date'
    WHEN MAX_MEAN_DEPTH_1_8 IS NULL OR isnan(MAX_MEAN_DEPTH_1_8) THEN 'no_target'
  END AS reason
  FROM rutting) WHERE reason IS NOT NULL"""


def merge_climate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of the five monthly climate tables."""
    raw = load_raw_tables(spark, data_dir)
    return merge_climate(raw.climate)


MERGE_CLIMATE_SQL = PREP_CTES + "SELECT * FROM merged_climate"


def section_climate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged climate fanned out to every section of each cell."""
    raw = load_raw_tables(spark, data_dir)
    return section_climate(raw.climate, raw.grid_section)


SECTION_CLIMATE_SQL = PREP_CTES + "SELECT * FROM section_climate"


def _outer(spark: SparkSession, data_dir: str, states=P.STUDY_STATES):
    raw = load_raw_tables(spark, data_dir)
    surveys = region_surveys(raw.rutting, states)
    with_climate, with_traffic = enrich_outer(
        surveys, raw.climate, raw.grid_section, raw.traffic_annual
    )
    return raw, surveys, with_climate, with_traffic


def enriched_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-region surveys with climate and traffic attached, before the drop."""
    _, _, _, with_traffic = _outer(spark, data_dir)
    return with_traffic.select(*P.FEATURE_TABLE_COLUMNS)


ENRICHED_SURVEYS_SQL = PREP_CTES + "SELECT * FROM enriched"


# ------------------------------------------------------------------- audits

def _fanout_counts(spark: SparkSession, data_dir: str, states=P.STUDY_STATES) -> DataFrame:
    """One row of counts over the joined rows, without materializing the
    traffic fan-out.

    Traffic is pre-aggregated per key into (rows, incomplete rows); each
    climate-joined survey row then stands for max(1, rows) traffic-joined
    rows, of which the incomplete ones (or the single unmatched one) lack a
    traffic value.
    """
    raw = load_raw_tables(spark, data_dir)
    surveys = region_surveys(raw.rutting, states)
    with_climate, _ = enrich_outer(surveys, raw.climate, raw.grid_section, raw.traffic_annual)
    traffic = normalized_traffic(raw.traffic_annual)
    per_key = traffic.groupBy(*P.TRAFFIC_KEYS).agg(
        F.count(F.lit(1)).alias("t_rows"),
        F.count_if(null_count(P.TRAFFIC_FEATURES) >= 1).alias("t_missing"),
    )
    rows = with_climate.join(growing(per_key), list(P.TRAFFIC_KEYS), "left")
    matched = F.coalesce(F.col("t_rows"), F.lit(0))
    weight = F.greatest(matched, F.lit(1))
    return rows.agg(
        F.count(F.lit(1)).alias("with_climate"),
        F.sum(weight).alias("with_traffic"),
        F.sum(F.when(null_count(P.CLIMATE_FEATURES) >= 1, weight).otherwise(0)).alias("missing_climate"),
        F.sum(F.when(matched == 0, 1).otherwise(F.col("t_missing"))).alias("missing_traffic"),
    )


def _stages(df: DataFrame, names) -> DataFrame:
    return df.select(
        F.inline(
            F.array(*[F.struct(F.lit(k).alias("stage"), F.coalesce(F.col(k).cast("bigint"), F.lit(0)).alias("n_rows")) for k in names])
        )
    )


def preparation_counts(
    spark: SparkSession, data_dir: str, states=P.STUDY_STATES, stored: DataFrame | None = None
) -> DataFrame:
    rutting = read_raw(spark, data_dir, "rutting")
    complete = stored if stored is not None else feature_rows(spark, data_dir, states)
    scans = rutting.agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(in_states("STATE_CODE_EXP", states)).alias("in_region"),
    )
    joined = _fanout_counts(spark, data_dir, states)
    parts = [
        _stages(scans, ("surveys", "in_region")),
        _stages(joined, ("with_climate", "with_traffic", "missing_climate", "missing_traffic")),
        _stages(complete.agg(F.count(F.lit(1)).alias("complete")), ("complete",)),
    ]
    return reduce(DataFrame.unionByName, parts)


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of feature-table preparation."""
    return preparation_counts(spark, data_dir)


PREPARATION_REPORT_SQL = PREP_CTES + f"""
SELECT 'surveys' AS stage, count(*) AS n_rows FROM rutting
UNION ALL SELECT 'in_region', count(*) FROM region
UNION ALL SELECT 'with_climate', count(*) FROM with_climate
UNION ALL SELECT 'with_traffic', count(*) FROM with_traffic
UNION ALL SELECT 'missing_climate', count(*) FROM with_traffic
  WHERE {" OR ".join(c + " IS NULL" for c in P.CLIMATE_FEATURES)}
UNION ALL SELECT 'missing_traffic', count(*) FROM with_traffic
  WHERE {" OR ".join(c + " IS NULL" for c in P.TRAFFIC_FEATURES)}
UNION ALL SELECT 'complete', count(*) FROM feature_table"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows lacking any climate value, and any traffic value."""
    counts = _fanout_counts(spark, data_dir)
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("climate").alias("group_name"), F.col("missing_climate").cast("bigint").alias("n_missing")),
                F.struct(F.lit("traffic").alias("group_name"), F.col("missing_traffic").cast("bigint").alias("n_missing")),
            )
        )
    )


MISSING_VALUE_AUDIT_SQL = PREP_CTES + f"""
SELECT 'climate' AS group_name, count(*) AS n_missing FROM with_traffic
  WHERE {" OR ".join(c + " IS NULL" for c in P.CLIMATE_FEATURES)}
UNION ALL SELECT 'traffic', count(*) FROM with_traffic
  WHERE {" OR ".join(c + " IS NULL" for c in P.TRAFFIC_FEATURES)}"""


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with missing climate or traffic values and how many."""
    _, _, _, with_traffic = _outer(spark, data_dir)
    out = with_traffic.select(
        *P.FEATURE_TABLE_COLUMNS,
        null_count(P.CLIMATE_FEATURES).cast("int").alias("n_climate_missing"),
        null_count(P.TRAFFIC_FEATURES).cast("int").alias("n_traffic_missing"),
    )
    return out.where((F.col("n_climate_missing") + F.col("n_traffic_missing")) >= 1)


def _null_count_sql(cols) -> str:
    return " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)


ROWS_WITH_MISSING_VALUES_SQL = PREP_CTES + f"""
SELECT * FROM (
  SELECT {FT_COLUMNS_SQL},
         CAST({_null_count_sql(P.CLIMATE_FEATURES)} AS INTEGER) AS n_climate_missing,
         CAST({_null_count_sql(P.TRAFFIC_FEATURES)} AS INTEGER) AS n_traffic_missing
  FROM enriched) WHERE n_climate_missing + n_traffic_missing >= 1"""


def _region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rutting = read_raw(spark, data_dir, "rutting")
    return rutting.where(in_states("STATE_CODE_EXP", P.STUDY_STATES)).select(
        "STATE_CODE", "STATE_CODE_EXP"
    ).distinct()


def state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state code, name) pairs passing the region filter, by code."""
    return _region_pairs(spark, data_dir).orderBy("STATE_CODE", "STATE_CODE_EXP")


STATE_LIST_SQL = f"""SELECT DISTINCT STATE_CODE, STATE_CODE_EXP FROM rutting
WHERE STATE_CODE_EXP IN ({STUDY_STATES_SQL}) ORDER BY STATE_CODE, STATE_CODE_EXP"""


def state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of those pairs, a pair with a null member included."""
    return _region_pairs(spark, data_dir).agg(F.count(F.lit(1)).alias("n_states"))


STATE_COUNT_SQL = f"""SELECT count(*) AS n_states FROM (
  SELECT DISTINCT STATE_CODE, STATE_CODE_EXP FROM rutting WHERE STATE_CODE_EXP IN ({STUDY_STATES_SQL}))"""


# ------------------------------------------------------- feature-table views

def feature_rows_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sections and survey months per state of the feature table."""
    ft = feature_table(spark, data_dir)
    # Distinct counts go through an exact two-level aggregation: the first
    # groupBy spreads a large state over many (section, month) groups.
    per_month = ft.groupBy("STATE_CODE", "SHRP_ID", "CONSTRUCTION_NO", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("n"), F.max("STATE_CODE_EXP").alias("STATE_CODE_EXP")
    )
    per_section = per_month.groupBy("STATE_CODE", "SHRP_ID").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("m"), F.max("STATE_CODE_EXP").alias("STATE_CODE_EXP")
    )
    return per_section.groupBy("STATE_CODE").agg(
        F.max("STATE_CODE_EXP").alias("STATE_CODE_EXP"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_sections"),
        F.sum("m").cast("bigint").alias("n_months"),
    )


FEATURE_ROWS_BY_STATE_SQL = PREP_CTES + """SELECT STATE_CODE, max(STATE_CODE_EXP) AS STATE_CODE_EXP,
  count(*) AS n_rows, count(DISTINCT SHRP_ID) AS n_sections,
  count(DISTINCT (SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH)) AS n_months
FROM feature_table GROUP BY STATE_CODE"""


def feature_table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` rows in the order of all 27 columns, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k per partition, so no full sort.
    """
    ft = feature_table(spark, data_dir)
    cols = list(P.FEATURE_TABLE_COLUMNS)
    top = ft.orderBy(*cols).limit(n)
    # n rows: the global window is tiny.
    w = Window.orderBy(*cols)
    return top.select(F.row_number().over(w).cast("int").alias("row_no"), *cols)


FEATURE_TABLE_PREVIEW_SQL = PREP_CTES + f"""SELECT CAST(row_number() OVER (ORDER BY {FT_COLUMNS_SQL}) AS INTEGER) AS row_no, *
FROM feature_table ORDER BY {FT_COLUMNS_SQL} LIMIT 5"""


def feature_table_schema() -> StructType:
    """Declared types of the 27 feature-table columns."""
    fields = {f.name: f.dataType for s in RAW_SCHEMAS.values() for f in s.fields}
    return StructType([StructField(c, fields[c], True) for c in P.FEATURE_TABLE_COLUMNS])


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported feature-table CSV folder with the declared types."""
    return read_csv_typed(spark, path, feature_table_schema())


def export_feature_csv(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """Write the feature table as a headed CSV folder and read it back typed."""
    ft = feature_table(spark, data_dir)
    path = stored_path(spark, data_dir, "feature_table_csv")
    write_csv(ft, path, num_files)
    return read_feature_csv(spark, path)


EXPORT_FEATURE_CSV_SQL = FEATURE_TABLE_SQL
