"""Traffic jobs over the daily and monthly count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete, normalize_id, row_total
from pavelab.operators.integrate import complete_rows, normalized_bridge, region_surveys
from pavelab.operators.traffic import rollup_period, union_evolving
from pavelab.plans.sql_common import PREP_CTES, norm_sql
from pavelab.sources import load_raw_tables, read_raw
from pavelab.sources.storage import write_stored

PERIOD_KEYS = ("STATE_CODE", "SHRP_ID", "YEAR", "MONTH")


def daily_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both daily extracts stacked by column name, current layout first."""
    daily = read_raw(spark, data_dir, "traffic_daily")
    old = read_raw(spark, data_dir, "traffic_daily_old")
    return union_evolving([daily, old], daily.columns + ["RECORD_STATUS"])


def union_daily_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the current and older daily count extracts by column name."""
    return daily_extracts(spark, data_dir)


_DAILY_COLS = (
    "STATE_CODE, SHRP_ID, YEAR, MONTH, DAY, DIRECTION, LANE_NO, "
    + ", ".join(P.DAILY_COUNTS)
)
_OLD_COLS = "STATE_CODE, SHRP_ID, YEAR, MONTH, DAY, DIRECTION, NULL, " + ", ".join(
    c if c in {f"COUNT{k:02d}" for k in list(range(1, 14)) + [15]} else "NULL" for c in P.DAILY_COUNTS
)
UNION_DAILY_EXTRACTS_SQL = (
    f"SELECT {_DAILY_COLS}, CAST(NULL AS VARCHAR) AS RECORD_STATUS FROM traffic_daily\n"
    f"UNION ALL SELECT {_OLD_COLS}, RECORD_STATUS FROM traffic_daily_old"
)


def daily_traffic_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of all extracts summed per section and month."""
    return rollup_period(daily_extracts(spark, data_dir), PERIOD_KEYS, P.DAILY_COUNTS)


def _rollup_sql(src: str, measures) -> str:
    sums = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in measures)
    total = " + ".join(measures)
    return (
        f"SELECT *, {total} AS TOTAL_VOLUME FROM (SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, "
        f"YEAR, MONTH, {sums} FROM {src} GROUP BY ALL)"
    )


DAILY_TRAFFIC_MONTHLY_ROLLUP_SQL = (
    f"WITH u AS ({UNION_DAILY_EXTRACTS_SQL})\n" + _rollup_sql("u", P.DAILY_COUNTS)
)


def monthly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly class sums added over directions and repeated rows."""
    return rollup_period(read_raw(spark, data_dir, "traffic_monthly"), PERIOD_KEYS, P.MONTHLY_COUNTS)


MONTHLY_TRAFFIC_ROLLUP_SQL = _rollup_sql("traffic_monthly", P.MONTHLY_COUNTS)


def daily_count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days counted per direction, repeated records and failed counters.

    Exact distinct counts in three levels: whole rows (spread by their hash,
    so a station with a tenth of all rows is split across many tasks), then
    (section, month, day), then (section, month); each level is
    pre-aggregated before its shuffle.
    """
    daily = read_raw(spark, data_dir, "traffic_daily").withColumn("SHRP_ID", normalize_id("SHRP_ID"))
    sentinel = sum(F.when(F.col(c) == -1, 1).otherwise(0) for c in P.DAILY_COUNTS)
    per_row = daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_row.groupBy(*PERIOD_KEYS, "DAY").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(sentinel * F.col("n")).alias("n_sentinel"),
        F.max(F.col("DIRECTION") == 1).alias("d1"),
        F.max(F.col("DIRECTION") == 2).alias("d2"),
    )
    return per_day.groupBy(*PERIOD_KEYS).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count_if("d1").cast("int").alias("n_days_dir1"),
        F.count_if("d2").cast("int").alias("n_days_dir2"),
        (F.sum("n") - F.sum("n_distinct")).cast("bigint").alias("n_repeated"),
        F.sum("n_sentinel").cast("bigint").alias("n_sentinel"),
    )


DAILY_COUNT_COVERAGE_SQL = f"""WITH d AS (
  SELECT * REPLACE ({norm_sql('SHRP_ID')} AS SHRP_ID) FROM traffic_daily)
SELECT STATE_CODE, SHRP_ID, YEAR, MONTH, count(*) AS n_rows,
  CAST(count(DISTINCT DAY) AS INTEGER) AS n_days,
  CAST(count(DISTINCT CASE WHEN DIRECTION = 1 THEN DAY END) AS INTEGER) AS n_days_dir1,
  CAST(count(DISTINCT CASE WHEN DIRECTION = 2 THEN DAY END) AS INTEGER) AS n_days_dir2,
  count(*) - count(DISTINCT d) AS n_repeated,
  CAST(sum({" + ".join(f"CAST(coalesce({c} = -1, false) AS INTEGER)" for c in P.DAILY_COUNTS)}) AS BIGINT) AS n_sentinel
FROM d GROUP BY STATE_CODE, SHRP_ID, YEAR, MONTH"""


MONTHLY_TRUCK_CLASSES = tuple(f"COUNT{k:02d}" for k in range(5, 14))
MONTHLY_FEATURE_COLUMNS = (
    P.ID_COLUMNS + (P.TARGET,) + P.CLIMATE_FEATURES + MONTHLY_TRUCK_CLASSES
)


def monthly_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw_tables(spark, data_dir)
    surveys = region_surveys(raw.rutting, P.STUDY_STATES)
    s = surveys.where(
        F.col("SHRP_ID").isNotNull()
        & F.col("YEAR").isNotNull()
        & is_complete(surveys, [P.TARGET, "STATE_CODE_EXP"])
    )
    out = s.join(normalized_bridge(raw.grid_section).select("MERRA_ID", *P.SECTION_KEYS), list(P.SECTION_KEYS))
    for t, measures in P.CLIMATE_TABLES.items():
        side = raw.climate[t].select(*P.CLIMATE_KEYS, *measures)
        out = out.join(complete_rows(side, measures), list(P.CLIMATE_KEYS))
    # The largest table is summed before anything else: tasks add up their own
    # rows first, so a station with very many rows shuffles only sums.
    daily = daily_extracts(spark, data_dir).withColumn("SHRP_ID", normalize_id("SHRP_ID"))
    rolled = rollup_period(daily, PERIOD_KEYS, P.DAILY_COUNTS, normalized=True)
    counts = complete_rows(rolled.select(*PERIOD_KEYS, *MONTHLY_TRUCK_CLASSES), MONTHLY_TRUCK_CLASSES)
    return out.join(counts, list(PERIOD_KEYS)).select(*MONTHLY_FEATURE_COLUMNS)


def monthly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table with the survey month's summed daily counts of classes
    5 to 13 in place of annual truck volumes; written as
    ``monthly_feature_table``."""
    path = write_stored(monthly_feature_rows(spark, data_dir), spark, data_dir, "monthly_feature_table")
    return spark.read.parquet(path)


_MF_COLS = ", ".join(MONTHLY_FEATURE_COLUMNS)
_MF_DOUBLES = (P.TARGET, "REL_HUM_AVG_AVG", "PRECIPITATION", "EVAPORATION", "CLOUD_COVER_AVG",
               "SHORTWAVE_SURFACE_AVG", "TEMP_AVG", "FREEZE_INDEX", "WIND_VELOCITY_AVG")
MONTHLY_FEATURE_TABLE_SQL = PREP_CTES + f""",
u AS ({UNION_DAILY_EXTRACTS_SQL}),
rollup AS ({_rollup_sql("u", P.DAILY_COUNTS)}),
joined AS (
  SELECT w.*, {", ".join("m." + c for c in MONTHLY_TRUCK_CLASSES)}
  FROM with_climate w LEFT JOIN rollup m
    ON m.STATE_CODE = w.STATE_CODE AND m.SHRP_ID = w.SHRP_ID AND m.YEAR = w.YEAR AND m.MONTH = w.MONTH)
SELECT {_MF_COLS} FROM joined
WHERE {" AND ".join(c + " IS NOT NULL" for c in MONTHLY_FEATURE_COLUMNS)}
  AND {" AND ".join(f"NOT isnan({c})" for c in _MF_DOUBLES)}"""


DAILY_TRAFFIC_ROLLUP_SQL = _rollup_sql("traffic_daily", P.DAILY_COUNTS)


# ------------------------------------------------ cross-source traffic checks

SHARED_CLASSES = tuple(f"{k:02d}" for k in list(range(1, 14)) + [15])


def traffic_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and monthly count sources side by side per section and month.

    Both are summed over the classes both sources carry (1 to 13 and 15):
    ``daily_volume`` from all daily extracts, ``monthly_volume`` from the
    monthly table (directions and repeats included), each null when any of
    its class sums is null. One row per section-month in either source.
    """
    daily = daily_traffic_monthly_rollup(spark, data_dir).select(
        *PERIOD_KEYS, row_total([f"COUNT{k}" for k in SHARED_CLASSES]).alias("daily_volume")
    )
    monthly = monthly_traffic_rollup(spark, data_dir).select(
        *PERIOD_KEYS, row_total([f"CT_SUM_{k}" for k in SHARED_CLASSES]).alias("monthly_volume")
    )
    both = daily.withColumn("in_daily", F.lit(True)).join(
        monthly.withColumn("in_monthly", F.lit(True)), list(PERIOD_KEYS), "full"
    )
    return both.select(
        *PERIOD_KEYS,
        F.coalesce("in_daily", F.lit(False)).alias("in_daily"),
        F.coalesce("in_monthly", F.lit(False)).alias("in_monthly"),
        "daily_volume",
        "monthly_volume",
        (F.col("daily_volume") - F.col("monthly_volume")).alias("difference"),
    )


TRAFFIC_SOURCE_AGREEMENT_SQL = f"""WITH u AS ({UNION_DAILY_EXTRACTS_SQL}),
d AS ({_rollup_sql("u", P.DAILY_COUNTS)}),
m AS ({_rollup_sql("traffic_monthly", P.MONTHLY_COUNTS)}),
dv AS (SELECT STATE_CODE, SHRP_ID, YEAR, MONTH, {" + ".join(f"COUNT{k}" for k in SHARED_CLASSES)} AS daily_volume FROM d),
mv AS (SELECT STATE_CODE, SHRP_ID, YEAR, MONTH, {" + ".join(f"CT_SUM_{k}" for k in SHARED_CLASSES)} AS monthly_volume FROM m)
SELECT coalesce(dv.STATE_CODE, mv.STATE_CODE) AS STATE_CODE, coalesce(dv.SHRP_ID, mv.SHRP_ID) AS SHRP_ID,
  coalesce(dv.YEAR, mv.YEAR) AS YEAR, coalesce(dv.MONTH, mv.MONTH) AS MONTH,
  dv.STATE_CODE IS NOT NULL AS in_daily, mv.STATE_CODE IS NOT NULL AS in_monthly,
  daily_volume, monthly_volume, daily_volume - monthly_volume AS difference
FROM dv FULL OUTER JOIN mv ON dv.STATE_CODE = mv.STATE_CODE AND dv.SHRP_ID = mv.SHRP_ID
  AND dv.YEAR = mv.YEAR AND dv.MONTH = mv.MONTH"""


TRUCK_CLASSES = tuple(range(4, 14))


def daily_truck_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily trucks of classes 4 to 13 per section and year, from the
    daily counts of all extracts.

    A day's count is summed over its directions and lanes first; the yearly average of a class
    is taken over the days that have a count of it. Failed counters (-1) and nulls are left out, so a day whose
    counters all failed is no day without trucks. Two-level aggregation: per day (which
    splits a long-running station across many groups), then per year.
    """
    extracts = daily_extracts(spark, data_dir).withColumn("SHRP_ID", normalize_id("SHRP_ID"))
    counts = [f"COUNT{k:02d}" for k in TRUCK_CLASSES]
    valid = [F.when(F.col(c) >= 0, F.col(c)) for c in counts]
    per_day = extracts.groupBy("STATE_CODE", "SHRP_ID", "YEAR", "MONTH", "DAY").agg(
        *[F.sum(v).alias(c) for v, c in zip(valid, counts)]
    )
    per_year = per_day.groupBy("STATE_CODE", "SHRP_ID", "YEAR").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *[F.avg(c).alias(f"TRUCKS_CLASS_{k}") for k, c in zip(TRUCK_CLASSES, counts)],
    )
    return per_year


DAILY_TRUCK_AVERAGE_SQL = f"""WITH u AS ({UNION_DAILY_EXTRACTS_SQL}),
n AS (SELECT * REPLACE ({norm_sql('SHRP_ID')} AS SHRP_ID) FROM u),
per_day AS (
  SELECT STATE_CODE, SHRP_ID, YEAR, MONTH, DAY,
    {", ".join(f"sum(CASE WHEN COUNT{k:02d} >= 0 THEN COUNT{k:02d} END) AS c{k}" for k in TRUCK_CLASSES)}
  FROM n GROUP BY ALL)
SELECT STATE_CODE, SHRP_ID, YEAR, CAST(count(*) AS INTEGER) AS n_days,
  {", ".join(f"sum(c{k}) / count(c{k}) AS TRUCKS_CLASS_{k}" for k in TRUCK_CLASSES)}
FROM per_day GROUP BY STATE_CODE, SHRP_ID, YEAR"""
