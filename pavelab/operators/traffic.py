"""Vehicle-count rollups: stacking drifting extracts and summing by period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab.functions import normalize_id, row_total


def union_evolving(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is null there.

    Duplicates stay. ``columns`` fixes the output order, otherwise the first
    frame's columns come first, then new ones in order of appearance.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select(*columns) if columns else stacked


def rollup_period(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    total: str | None = "TOTAL_VOLUME",
    normalized: bool = False,
) -> DataFrame:
    """Sum each measure per key group, with ids normalized first.

    A sum ignores nulls and is null only when every value is; the optional
    total is null when any class sum is. Partial sums are taken before the
    shuffle, so a station holding a large share of the rows costs one
    partial row per task, not a hot reducer.
    """
    typed = df if normalized else df.withColumn("SHRP_ID", normalize_id("SHRP_ID"))
    out = typed.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    if total:
        out = out.withColumn(total, row_total(measures))
    return out
