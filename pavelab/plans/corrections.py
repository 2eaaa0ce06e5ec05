"""Bring a stored feature table up to date after weather or traffic records changed.

Only surveys that a changed record touches are built again; all other rows are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.clean import split_quarantine
from pavelab.operators.integrate import enrich_complete, growing, normalized_bridge, normalized_traffic, region_surveys
from pavelab.plans.prepare import FEATURE_TABLE, complete_feature_rows
from pavelab.sources import RawTables, read_stored
from pavelab.sources.storage import save_table


def mark_touched(rows: DataFrame, changes: Mapping[str, DataFrame], grid: DataFrame) -> DataFrame:
    """``rows`` with ``touched``: whether a changed climate or annual traffic record bears on them.

    ``changes`` maps table names to their changed records: as they were, as they are now, or both. A climate
    record bears on all sections of its cell.
    """
    climate = [changes[t].select(*P.CLIMATE_KEYS) for t in P.CLIMATE_TABLES if t in changes]
    marked, touched = rows, F.lit(False)
    if climate:
        months = reduce(DataFrame.union, climate).distinct().join(growing(normalized_bridge(grid).select("MERRA_ID", *P.SECTION_KEYS)), "MERRA_ID")
        months = months.select(*P.SURVEY_MONTH_KEYS).distinct().withColumn("_weather", F.lit(True))
        marked = marked.join(growing(months), list(P.SURVEY_MONTH_KEYS), "left")
        touched |= F.col("_weather").isNotNull()
    if "traffic_annual" in changes:
        years = normalized_traffic(changes["traffic_annual"]).select(*P.TRAFFIC_KEYS).distinct()
        marked = marked.join(growing(years.withColumn("_traffic", F.lit(True))), list(P.TRAFFIC_KEYS), "left")
        touched |= F.col("_traffic").isNotNull()
    return marked.select(*[marked[c] for c in rows.columns], touched.alias("touched"))


def build_release(spark: SparkSession, data_dir: str, release: RawTables) -> DataFrame:
    """Build ``feature_table`` of ``data_dir`` from all records of a release."""
    return save_table(complete_feature_rows(release), data_dir, FEATURE_TABLE)


def apply_corrections(spark: SparkSession, data_dir: str, release: RawTables, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Update the stored ``feature_table`` to ``release``, given what changed since it was built.

    Rows whose records were withdrawn go, surveys that newly find their records come in. The update is written as a
    new version, so a run that stops leaves the old table in force, and applying the same changes again changes nothing.
    Returns the table with ``recomputed``: whether the changes touch the row.
    """
    stored = mark_touched(read_stored(spark, data_dir, FEATURE_TABLE), changes, release.grid_section)
    _, usable = split_quarantine(release.rutting)
    surveys = mark_touched(region_surveys(usable, P.STUDY_STATES), changes, release.grid_section).where("touched").drop("touched")
    again = enrich_complete(surveys, release.climate, release.grid_section, release.traffic_annual)
    updated = save_table(stored.where("NOT touched").select(*P.FEATURE_TABLE_COLUMNS).unionByName(again), data_dir, FEATURE_TABLE)
    return mark_touched(updated, changes, release.grid_section).withColumnRenamed("touched", "recomputed")
