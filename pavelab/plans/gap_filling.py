"""A feature table that keeps surveys whose weather or truck records have gaps.

What is missing is filled from the same section: weather from the same month of other years, truck counts
from the years around. Each row tells how many of its values were filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete
from pavelab.operators.integrate import normalized_bridge, normalized_traffic, region_surveys
from pavelab.plans.sql_common import STUDY_STATES_SQL, date_sql, norm_sql
from pavelab.sources import load_raw_tables
from pavelab.sources.storage import save_table

GAP_FILLED_TABLE = "gap_filled_feature_table"
SITE_MONTH = (*P.SECTION_KEYS, "MONTH")
PAVEMENT_KEYS = (*P.SECTION_KEYS, "CONSTRUCTION_NO")


def mean_of_distinct(value: Column) -> Column:
    """Aggregate: mean of the distinct values, added up in order so that it repeats; null without any."""
    values = F.array_sort(F.collect_set(value))
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))


def monthly_weather(climate: Mapping[str, DataFrame], bridge: DataFrame, site_months: DataFrame) -> DataFrame:
    """One row for each of ``site_months``: the weather of that month ``by_year``, and its ``usual`` values.

    A value is the mean of the distinct ones that the section's cells have, and the usual one its mean over the years.
    A row holds one entry for each year on record, so surveys of any year find theirs in a single join.
    """
    cells = bridge.select("MERRA_ID", *P.SECTION_KEYS).distinct().join(site_months, list(P.SECTION_KEYS))
    tables = [climate[t].select(*P.CLIMATE_KEYS, *measures) for t, measures in P.CLIMATE_TABLES.items()]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in P.CLIMATE_FEATURES}
    years = records.join(cells, ["MERRA_ID", "MONTH"]).groupBy(*SITE_MONTH, "YEAR").agg(*[mean_of_distinct(v).alias(c) for c, v in values.items()])
    return years.groupBy(*SITE_MONTH).agg(
        F.map_from_entries(F.collect_list(F.struct("YEAR", F.struct(*P.CLIMATE_FEATURES)))).alias("by_year"),
        F.struct(*[F.avg(c).alias(c) for c in P.CLIMATE_FEATURES]).alias("usual"),
    )


def yearly_trucks(traffic: DataFrame, pavements: DataFrame) -> DataFrame:
    """One row for each of ``pavements``: for each vehicle class the counted years with their mean, in order."""
    counts = traffic.join(pavements, list(PAVEMENT_KEYS), "left_semi")
    years = counts.groupBy(*PAVEMENT_KEYS, "YEAR").agg(*[mean_of_distinct(F.col(c).cast("double")).alias(c) for c in P.TRAFFIC_FEATURES])
    return years.groupBy(*PAVEMENT_KEYS).agg(*[
        F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(F.col("YEAR").alias("year"), F.col(c).alias("value"))))).alias(f"{c}_years")
        for c in P.TRAFFIC_FEATURES
    ])


def value_in_year(series: Column, year: Column) -> Column:
    """The value of ``year``: as counted, on the line between the nearest counted years, or the nearest one's."""
    before = F.get(F.filter(series, lambda p: p.year <= year), F.size(F.filter(series, lambda p: p.year <= year)) - 1)
    after = F.get(F.filter(series, lambda p: p.year >= year), F.lit(0))
    slope = (after.value - before.value) / F.nullif(after.year - before.year, F.lit(0))
    return F.coalesce(before.value + slope * (year - before.year), before.value, after.value)


def gap_filled_rows(
    rutting: DataFrame, climate: Mapping[str, DataFrame], grid: DataFrame, traffic: DataFrame, states: Iterable[str] = P.STUDY_STATES
) -> DataFrame:
    """Feature rows of all surveys whose gaps can be filled, and ``n_filled``, the number of filled values.

    Surveys without a section, a date or a depth are left out, and so are those that still lack a value.
    Repeated surveys stay; repeated lookup rows change nothing.
    """
    surveys = region_surveys(rutting, states)
    surveys = surveys.where(is_complete(surveys, ["SHRP_ID", "YEAR", P.TARGET]))
    weather = monthly_weather(climate, normalized_bridge(grid), surveys.select(*SITE_MONTH).distinct())
    trucks = yearly_trucks(normalized_traffic(traffic), surveys.select(*PAVEMENT_KEYS).distinct())
    joined = surveys.join(weather, list(SITE_MONTH)).join(trucks, list(PAVEMENT_KEYS))

    known = {c: F.try_element_at("by_year", F.col("YEAR"))[c] for c in P.CLIMATE_FEATURES}
    values = {c: F.coalesce(v, F.col("usual")[c]) for c, v in known.items()}
    missing = [v.isNull() for v in known.values()]
    for c in P.TRAFFIC_FEATURES:
        values[c] = value_in_year(F.col(f"{c}_years"), F.col("YEAR"))
        missing.append(~F.exists(f"{c}_years", lambda p: p.year == F.col("YEAR")))
    filled = joined.select(
        *P.ID_COLUMNS, P.TARGET, *[v.alias(c) for c, v in values.items()], reduce(lambda a, b: a + b, [m.cast("int") for m in missing]).alias("n_filled")
    )
    return filled.where(is_complete(filled, P.FEATURES))


def build_gap_filled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``gap_filled_feature_table``, in which one missing month or year no longer costs the survey."""
    raw = load_raw_tables(spark, data_dir)
    return save_table(gap_filled_rows(raw.rutting, raw.climate, raw.grid_section, raw.traffic_annual), data_dir, GAP_FILLED_TABLE)


_SITE = "STATE_CODE, SHRP_ID"
_PAVEMENT = f"{_SITE}, CONSTRUCTION_NO"
_WEATHER_RECORDS = "\n  UNION ALL ".join(
    f"SELECT MERRA_ID, YEAR, MONTH, '{m}' AS name, CAST({m} AS DOUBLE) AS v FROM {t}" for t, ms in P.CLIMATE_TABLES.items() for m in ms
)
_TRUCK_RECORDS = "\n  UNION ALL ".join(
    f"SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO, YEAR, '{c}' AS name, {c} AS v FROM traffic_annual" for c in P.TRAFFIC_FEATURES
)
GAP_FILLED_FEATURE_TABLE_SQL = f"""WITH typed AS (
  SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO, {date_sql('SURVEY_DATE')} AS d, STATE_CODE_EXP, {P.TARGET} FROM rutting),
s AS (
  SELECT row_number() OVER () AS n, *, CAST(year(d) AS INTEGER) AS YEAR, CAST(month(d) AS INTEGER) AS MONTH FROM typed
  WHERE STATE_CODE_EXP IN ({STUDY_STATES_SQL}) AND SHRP_ID IS NOT NULL AND d IS NOT NULL AND {P.TARGET} IS NOT NULL AND NOT isnan({P.TARGET})),
cells AS (SELECT DISTINCT {_SITE}, MERRA_ID FROM (SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, MERRA_ID FROM grid_section)),
weather_records AS (
  {_WEATHER_RECORDS}),
weather AS (
  SELECT {_SITE}, YEAR, MONTH, name, avg(DISTINCT v) AS v FROM weather_records JOIN cells USING (MERRA_ID) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
usual AS (SELECT {_SITE}, MONTH, name, avg(v) AS v FROM weather GROUP BY ALL),
truck_records AS (
  {_TRUCK_RECORDS}),
trucks AS (SELECT {_PAVEMENT}, YEAR, name, avg(DISTINCT v) AS v FROM truck_records WHERE v IS NOT NULL GROUP BY ALL),
near AS (
  SELECT s.n, t.name, s.YEAR AS y, max(t.YEAR) FILTER (t.YEAR <= s.YEAR) AS y0, arg_max(t.v, t.YEAR) FILTER (t.YEAR <= s.YEAR) AS v0,
    min(t.YEAR) FILTER (t.YEAR >= s.YEAR) AS y1, arg_min(t.v, t.YEAR) FILTER (t.YEAR >= s.YEAR) AS v1
  FROM s JOIN trucks t USING ({_PAVEMENT}) GROUP BY ALL),
found AS (
  SELECT s.n, u.name, coalesce(w.v, u.v) AS v, w.v IS NULL AS filled FROM s JOIN usual u USING ({_SITE}, MONTH)
  LEFT JOIN weather w ON w.STATE_CODE = s.STATE_CODE AND w.SHRP_ID = s.SHRP_ID AND w.YEAR = s.YEAR AND w.MONTH = s.MONTH AND w.name = u.name
  UNION ALL SELECT n, name, CASE WHEN y0 = y1 OR y1 IS NULL THEN v0 WHEN y0 IS NULL THEN v1 ELSE v0 + (v1 - v0) * (y - y0) / (y1 - y0) END,
    y0 IS DISTINCT FROM y OR y1 IS DISTINCT FROM y FROM near),
wide AS (
  SELECT n, {", ".join(f"max(v) FILTER (name = '{c}') AS {c}" for c in P.FEATURES)}, CAST(count(*) FILTER (filled) AS INTEGER) AS n_filled
  FROM found GROUP BY n HAVING count(*) = {len(P.FEATURES)})
SELECT {", ".join(P.FEATURE_TABLE_COLUMNS)}, n_filled FROM s JOIN wide USING (n)"""
