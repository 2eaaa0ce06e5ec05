"""Missing-value predicates over column groups."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_count(cols: Iterable[str]) -> Column:
    """Number of nulls among ``cols`` in a row (NaN is not null)."""
    return reduce(
        lambda a, b: a + b,
        [F.col(c).isNull().cast("int") for c in cols],
        F.lit(0),
    )


def _floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def is_complete(df: DataFrame, cols: Iterable[str]) -> Column:
    """True when every column is non-null and, for floating columns, not NaN.

    Written per column so the optimizer can turn outer joins feeding it into
    inner joins and push the checks into the scans.
    """
    preds = []
    for c in cols:
        p = F.col(c).isNotNull()
        if _floating(df, c):
            p = p & ~F.isnan(F.col(c))
        preds.append(p)
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def row_total(cols: Iterable[str]) -> Column:
    """Sum across columns of one row; a single null makes the total null."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])
