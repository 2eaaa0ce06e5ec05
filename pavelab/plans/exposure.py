"""What a road section went through between two surveys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete, normalize_id
from pavelab.operators.asof import latest_at
from pavelab.operators.clean import clean_surveys
from pavelab.plans.sql_common import date_sql, norm_sql
from pavelab.sources import read_raw

PAVEMENT_KEYS = (*P.SECTION_KEYS, "CONSTRUCTION_NO")


def month_number(year: Column | str, month: Column | str) -> Column:
    return (F.col(year) if isinstance(year, str) else year) * 12 + (F.col(month) if isinstance(month, str) else month)


def survey_depths(rutting: DataFrame) -> DataFrame:
    """One depth for each pavement and survey date: the mean of the distinct ones measured that day."""
    surveys = clean_surveys(rutting)
    usable = surveys.where(is_complete(surveys, ["SHRP_ID", "SURVEY_DATE", P.TARGET]))
    return usable.select(*PAVEMENT_KEYS, "SURVEY_DATE", P.TARGET).distinct().groupBy(*PAVEMENT_KEYS, "SURVEY_DATE").agg(F.avg(P.TARGET).alias("depth"))


def weather_totals(climate: dict[str, DataFrame], grid: DataFrame, sections: DataFrame) -> DataFrame:
    """Running totals of rain and freeze-thaw cycles for each of ``sections``, by ``month`` number.

    A month counts if both are known. Each is the mean of the distinct values that the section's cells have.
    """
    cells = grid.select(*P.SECTION_KEYS[:1], normalize_id("SHRP_ID").alias("SHRP_ID"), "MERRA_ID").distinct().join(sections, list(P.SECTION_KEYS), "left_semi")

    def monthly(table: str, measure: str) -> DataFrame:
        rows = climate[table].select(*P.CLIMATE_KEYS, measure)
        by_section = rows.where(is_complete(rows, [measure])).join(cells, "MERRA_ID")
        values = by_section.select(*P.SECTION_KEYS, month_number("YEAR", "MONTH").alias("month"), measure).distinct()
        return values.groupBy(*P.SECTION_KEYS, "month").agg(F.avg(measure).alias(measure))

    known = monthly("precipitation", "PRECIPITATION").join(monthly("temperature", "FREEZE_THAW"), [*P.SECTION_KEYS, "month"])
    so_far = Window.partitionBy(*P.SECTION_KEYS).orderBy("month")
    return known.select(
        *P.SECTION_KEYS, "month", F.count("*").over(so_far).alias("months_known"),
        F.sum("PRECIPITATION").over(so_far).alias("precipitation"), F.sum("FREEZE_THAW").over(so_far).alias("freeze_thaw"),
    )


def truck_totals(traffic: DataFrame, pavements: DataFrame) -> DataFrame:
    """For each of ``pavements`` and year with a count: trucks a day, and days and trucks of all years before."""
    counts = traffic.select("STATE_CODE", normalize_id("SHRP_ID").alias("SHRP_ID"), "CONSTRUCTION_NO", F.col("YEAR").alias("year"), *P.TRAFFIC_FEATURES)
    total = reduce(lambda a, b: a + b, [F.col(c).cast("long") for c in P.TRAFFIC_FEATURES])
    daily = (
        counts.where(is_complete(counts, P.TRAFFIC_FEATURES)).select(*PAVEMENT_KEYS, "year", total.alias("total")).distinct()
        .join(pavements, list(PAVEMENT_KEYS), "left_semi").groupBy(*PAVEMENT_KEYS, "year").agg(F.avg("total").alias("a_day"))
    )
    days = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    before = Window.partitionBy(*PAVEMENT_KEYS).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumn("days", days).select(
        "*", F.coalesce(F.sum("days").over(before), F.lit(0)).alias("days_before"),
        F.coalesce(F.sum(F.col("a_day") * F.col("days")).over(before), F.lit(0.0)).alias("trucks_before"),
    )


def interval_exposure(rutting: DataFrame, climate: dict[str, DataFrame], grid: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per two successive survey dates of a pavement: both depths, weather and trucks in between.

    Weather and trucks are added up along time once. What lies between two dates is the difference of the totals at
    both, so the work does not grow with the length of the intervals. Repeated input rows change nothing.
    """
    depths = survey_depths(rutting).withColumns({"year": F.year("SURVEY_DATE"), "month": month_number(F.year("SURVEY_DATE"), F.month("SURVEY_DATE"))})
    weather = latest_at(depths, weather_totals(climate, grid, depths.select(*P.SECTION_KEYS).distinct()), P.SECTION_KEYS, "month")
    weather = weather.withColumnRenamed("latest", "weather")
    both = latest_at(weather, truck_totals(traffic, depths.select(*PAVEMENT_KEYS).distinct()), PAVEMENT_KEYS, "year").withColumnRenamed("latest", "traffic")

    # in a year with a count only the days up to the survey have passed, after it all of them
    days = F.when(F.col("traffic.year") == F.col("year"), F.dayofyear("SURVEY_DATE")).otherwise(F.col("traffic.days"))
    totals = {
        "months_known": F.col("weather.months_known"), "precipitation": F.col("weather.precipitation"), "freeze_thaw": F.col("weather.freeze_thaw"),
        "days_known": F.col("traffic.days_before") + days, "trucks": F.col("traffic.trucks_before") + F.col("traffic.a_day") * days,
    }
    at_survey = both.select(
        *PAVEMENT_KEYS, F.struct("SURVEY_DATE", "depth", *[F.coalesce(v, F.lit(0)).alias(n) for n, v in totals.items()]).alias("now")
    )
    pairs = at_survey.withColumn("next", F.lead("now").over(Window.partitionBy(*PAVEMENT_KEYS).orderBy("now.SURVEY_DATE"))).where("next IS NOT NULL")

    def between(name: str) -> Column:
        return F.col(f"next.{name}") - F.col(f"now.{name}")

    def known(name: str, count: str) -> Column:
        return F.when(between(count) > 0, between(name)).alias(name)

    return pairs.select(
        *PAVEMENT_KEYS, F.col("now.SURVEY_DATE").alias("from_date"), F.col("next.SURVEY_DATE").alias("to_date"),
        F.col("now.depth").alias("from_depth"), F.col("next.depth").alias("to_depth"), between("depth").alias("depth_change"), between("months_known").cast("int").alias("months_known"),
        known("precipitation", "months_known"), known("freeze_thaw", "months_known"),
        between("days_known").cast("int").alias("days_known"), known("trucks", "days_known"),
    )


def read_interval_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    climate = {t: read_raw(spark, data_dir, t) for t in ("precipitation", "temperature")}
    return interval_exposure(read_raw(spark, data_dir, "rutting"), climate, read_raw(spark, data_dir, "grid_section"), read_raw(spark, data_dir, "traffic_annual"))


def survey_interval_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each pavement's ruts deepened from survey to survey, and the rain, frost and trucks in between."""
    return read_interval_exposure(spark, data_dir).drop("from_depth", "to_depth")


_TEN_CLASSES = " + ".join(P.TRAFFIC_FEATURES)
SURVEY_INTERVAL_EXPOSURE_SQL = f"""WITH s AS (
  SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO, {date_sql('SURVEY_DATE')} AS d, {P.TARGET} AS y FROM rutting),
depths AS (
  SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, d, avg(DISTINCT y) AS depth FROM s
  WHERE SHRP_ID IS NOT NULL AND d IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY ALL),
pairs AS (
  SELECT *, lead(d) OVER w AS to_date, lead(depth) OVER w - depth AS depth_change FROM depths
  WINDOW w AS (PARTITION BY STATE_CODE, SHRP_ID, CONSTRUCTION_NO ORDER BY d)),
intervals AS (SELECT * FROM pairs WHERE to_date IS NOT NULL),
cells AS (SELECT DISTINCT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, MERRA_ID FROM grid_section),
rain AS (
  SELECT STATE_CODE, SHRP_ID, YEAR * 12 + MONTH AS m, avg(DISTINCT PRECIPITATION) AS v FROM precipitation JOIN cells USING (MERRA_ID)
  WHERE PRECIPITATION IS NOT NULL AND NOT isnan(PRECIPITATION) GROUP BY ALL),
frost AS (
  SELECT STATE_CODE, SHRP_ID, YEAR * 12 + MONTH AS m, avg(DISTINCT FREEZE_THAW) AS v FROM temperature JOIN cells USING (MERRA_ID)
  WHERE FREEZE_THAW IS NOT NULL GROUP BY ALL),
weather AS (
  SELECT i.STATE_CODE, i.SHRP_ID, i.CONSTRUCTION_NO, i.d, count(*) AS months_known, sum(r.v) AS precipitation, sum(f.v) AS freeze_thaw
  FROM intervals i JOIN rain r ON r.STATE_CODE = i.STATE_CODE AND r.SHRP_ID = i.SHRP_ID
    AND r.m > year(i.d) * 12 + month(i.d) AND r.m <= year(i.to_date) * 12 + month(i.to_date)
  JOIN frost f ON f.STATE_CODE = r.STATE_CODE AND f.SHRP_ID = r.SHRP_ID AND f.m = r.m GROUP BY ALL),
a_day AS (
  SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO, YEAR, avg(DISTINCT {_TEN_CLASSES}) AS v
  FROM traffic_annual WHERE {_TEN_CLASSES} IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT i.STATE_CODE, i.SHRP_ID, i.CONSTRUCTION_NO, i.d, a.v,
    date_diff('day', greatest(i.d, make_date(a.YEAR - 1, 12, 31)), least(i.to_date, make_date(a.YEAR, 12, 31))) AS days
  FROM intervals i JOIN a_day a ON a.STATE_CODE = i.STATE_CODE AND a.SHRP_ID = i.SHRP_ID AND a.CONSTRUCTION_NO = i.CONSTRUCTION_NO),
traffic AS (
  SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, d, sum(days) AS days_known, sum(days * v) AS trucks FROM shares WHERE days > 0 GROUP BY ALL)
SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, d AS from_date, to_date, depth_change, CAST(coalesce(months_known, 0) AS INTEGER) AS months_known,
  precipitation, freeze_thaw, CAST(coalesce(days_known, 0) AS INTEGER) AS days_known, trucks
FROM intervals LEFT JOIN weather USING (STATE_CODE, SHRP_ID, CONSTRUCTION_NO, d) LEFT JOIN traffic USING (STATE_CODE, SHRP_ID, CONSTRUCTION_NO, d)"""
