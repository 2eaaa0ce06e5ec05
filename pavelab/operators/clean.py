"""Typing and cleaning of raw survey rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import normalize_id, parse_lenient_date, parse_strict_date, trim_id


def in_states(col: str, states: Iterable[str]) -> Column:
    """Exact membership: case and spaces count, and null never matches."""
    return F.col(col).isin(list(states))


def clean_surveys(rutting: DataFrame, pad_ids: bool = True, lenient_dates: bool = False) -> DataFrame:
    """One typed row per raw survey: normalized id, parsed date, YEAR, MONTH.

    Bad dates give null date, year and month; the state name and the depth
    are copied unchanged. ``pad_ids=False`` only trims the survey ids, so an
    id that lost its leading zeros no longer meets its padded lookups;
    ``lenient_dates`` also accepts one-digit months and days.
    """
    d = parse_lenient_date("SURVEY_DATE") if lenient_dates else parse_strict_date("SURVEY_DATE")
    sid = normalize_id("SHRP_ID") if pad_ids else trim_id("SHRP_ID")
    return rutting.select(
        F.col("STATE_CODE"),
        F.col("STATE_CODE_EXP"),
        sid.alias("SHRP_ID"),
        F.col("CONSTRUCTION_NO"),
        d.alias("SURVEY_DATE"),
        F.year(d).alias("YEAR"),
        F.month(d).alias("MONTH"),
        F.col(P.TARGET).cast("double").alias(P.TARGET),
    )


def quarantine_reason() -> Column:
    """First failed check of a raw survey row, or null when it is usable."""
    sid = F.col("SHRP_ID")
    bad_id = sid.isNull() | (F.regexp_replace(sid, r"\s", "") == "")
    bad_date = parse_strict_date("SURVEY_DATE").isNull()
    t = F.col(P.TARGET)
    no_target = t.isNull() | F.isnan(t)
    return (
        F.when(bad_id, "bad_id")
        .when(bad_date, "bad_date")
        .when(no_target, "no_target")
    )


def split_quarantine(rutting: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with a reason, clean remainder), raw columns kept."""
    tagged = rutting.withColumn("reason", quarantine_reason())
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good
