"""Look up the latest row of a series at given points in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(points: DataFrame, series: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """``points`` with ``latest``: the row of ``series`` with equal ``keys`` and the largest ``at`` up to the point's own.

    ``latest`` is a struct of all columns of ``series``, or null if none is that early. Both sides are stacked and
    sorted once for each key, so nothing is multiplied as in a join on a range. ``series`` should hold
    one row for each ``keys`` and ``at``; of several, any may be taken. Points with a null key or time find nothing.
    """
    keys = list(keys)
    known = series.select(*keys, F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct(*series.columns).alias("latest"))
    asked = points.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*points.columns).alias("_point"))
    usable = " AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, "_at"])
    both = known.where(usable).unionByName(asked, allowMissingColumns=True)
    upto = Window.partitionBy(*keys).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("latest", F.last("latest", ignorenulls=True).over(upto)).where("_side = 1")
    return found.select("_point.*", F.when(F.expr(usable), F.col("latest")).alias("latest"))
