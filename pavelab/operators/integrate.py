"""Joins that bring climate, bridge and traffic rows to the surveys.

Two plans share these pieces:

* the *outer* plan keeps every survey and every unmatched side as nulls; the
  audits need it;
* the *complete* plan keeps only rows with every value present. Since a
  combination is complete exactly when each of its parts is, each side is
  filtered to complete rows first and all joins are inner equi-joins on
  the same keys the outer plan uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete, normalize_id
from pavelab.operators.clean import clean_surveys, in_states


def growing(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the input, so that joins exchange it between tasks and never send it through the driver."""
    return df.hint("merge")


def normalized_bridge(grid: DataFrame) -> DataFrame:
    """Grid rows with normalized ids; repeated rows stay and multiply."""
    return grid.select(
        "MERRA_ID",
        "STATE_CODE",
        normalize_id("SHRP_ID").alias("SHRP_ID"),
        "ELEVATION",
        "LATITUDE",
        "LONGITUDE",
    )


def normalized_traffic(traffic: DataFrame) -> DataFrame:
    """Annual traffic keyed by normalized id; its own state name is dropped."""
    return traffic.select(
        "STATE_CODE",
        normalize_id("SHRP_ID").alias("SHRP_ID"),
        "CONSTRUCTION_NO",
        "YEAR",
        *P.TRAFFIC_FEATURES,
    )


def suffix_conflicts(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_right") -> DataFrame:
    """Rename the non-key columns of ``right`` that ``left`` also has."""
    clash = [c for c in right.columns if c in set(left.columns) and c not in set(keys)]
    return right.withColumnsRenamed({c: c + suffix for c in clash})


def merge_outer(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """N-way full outer join on ``keys``; keys are never null in the output.

    Every key present in any frame yields the product of the matching rows of
    each frame, a frame without the key contributing one row of nulls.
    Written as the distinct key union left-joined to each frame: all joins
    then share one partitioning on ``keys``, where chained full outer joins
    would re-shuffle on each coalesced key.
    """
    keys = list(keys)
    key_union = reduce(
        lambda a, b: a.unionByName(b), [f.select(*keys) for f in frames]
    ).distinct()
    return reduce(lambda acc, f: acc.join(f, keys, "left"), frames, key_union)


def merge_climate(climate: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer merge of the monthly climate tables on cell, year and month."""
    frames = [climate[t].select(*P.CLIMATE_KEYS, *P.CLIMATE_TABLES[t]) for t in P.CLIMATE_TABLES]
    merged = merge_outer(frames, P.CLIMATE_KEYS)
    return merged.select(*P.CLIMATE_KEYS, *P.CLIMATE_FEATURES)


def attach_sites(series: DataFrame, bridge: DataFrame, how: str = "left") -> DataFrame:
    """Fan each cell-month out to every section of its cell."""
    return series.join(bridge, "MERRA_ID", how)


def section_climate(climate: Mapping[str, DataFrame], grid: DataFrame) -> DataFrame:
    return attach_sites(merge_climate(climate), normalized_bridge(grid), "left")


def region_surveys(rutting: DataFrame, states: Iterable[str], **clean_options) -> DataFrame:
    """Typed surveys whose state name is in ``states`` (the region filter)."""
    return clean_surveys(rutting.where(in_states("STATE_CODE_EXP", states)), **clean_options)


def enrich_outer(
    surveys: DataFrame,
    climate: Mapping[str, DataFrame],
    grid: DataFrame,
    traffic: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """(with_climate, with_traffic): surveys left-joined to climate, then traffic.

    A survey meets the climate rows of the cells its section maps to in its
    own month; unmatched surveys stay once with nulls and repeated matches
    multiply. Bridge rows whose cell has no climate month match nothing.

    Each climate table is first cut to the surveyed cell-months, so only those
    are merged and fanned out to sections.
    """
    keys = list(P.SURVEY_MONTH_KEYS)
    surveyed = surveys.where(
        F.col("SHRP_ID").isNotNull() & F.col("YEAR").isNotNull()
    ).select(*keys).distinct()
    cells = surveyed.join(growing(normalized_bridge(grid).select("MERRA_ID", *P.SECTION_KEYS)), list(P.SECTION_KEYS))
    cell_months = cells.select(*P.CLIMATE_KEYS).distinct()
    known, present = cell_months, F.lit(False)
    for t, measures in P.CLIMATE_TABLES.items():
        side = climate[t].select(*P.CLIMATE_KEYS, *measures).join(growing(cell_months), list(P.CLIMATE_KEYS), "left_semi")
        known = known.join(growing(side.withColumn(f"in_{t}", F.lit(True))), list(P.CLIMATE_KEYS), "left")
        present = present | F.col(f"in_{t}").isNotNull()
    site_climate = cells.join(growing(known.where(present)), list(P.CLIMATE_KEYS)).select(*keys, *P.CLIMATE_FEATURES)
    with_climate = surveys.join(growing(site_climate), keys, "left")
    with_traffic = with_climate.join(growing(normalized_traffic(traffic)), list(P.TRAFFIC_KEYS), "left")
    return with_climate, with_traffic


def complete_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.where(is_complete(df, list(cols)))


def enrich_complete(
    surveys: DataFrame,
    climate: Mapping[str, DataFrame],
    grid: DataFrame,
    traffic: DataFrame,
) -> DataFrame:
    """Complete feature rows only: inner joins over pre-filtered sides.

    Surveys meet the bridge first (few rows), then the five climate tables on
    one shared key, so the growing side is shuffled once for all five, then
    annual traffic. No side is broadcast: each grows with the input.
    """
    s = surveys.where(
        F.col("SHRP_ID").isNotNull()
        & F.col("YEAR").isNotNull()
        & is_complete(surveys, [P.TARGET, "STATE_CODE_EXP"])
    )
    bridge = normalized_bridge(grid).select("MERRA_ID", *P.SECTION_KEYS)
    out = s.join(growing(bridge), list(P.SECTION_KEYS), "inner")
    for t, measures in P.CLIMATE_TABLES.items():
        side = climate[t].select(*P.CLIMATE_KEYS, *measures)
        out = out.join(growing(complete_rows(side, measures)), list(P.CLIMATE_KEYS), "inner")
    tr = complete_rows(normalized_traffic(traffic), P.TRAFFIC_FEATURES)
    out = out.join(growing(tr), list(P.TRAFFIC_KEYS), "inner")
    return out.select(*P.FEATURE_TABLE_COLUMNS)
