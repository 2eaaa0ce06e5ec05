"""Section id normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_id(col: Column | str) -> Column:
    """Trim outer spaces and tabs only; an empty id becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.btrim(c.cast("string"), F.lit(" \t"))
    return F.when(F.length(t) > 0, t)


def normalize_id(col: Column | str, width: int = 4, pad: str = "0") -> Column:
    """Trim outer spaces and tabs, then left-pad short ids to ``width``.

    Raw exports spell one id several ways: ``113``, `` 0113``, ``0113\\t``.
    An empty id becomes null, and ids already ``width`` long or longer stay
    whole, so two distinct long ids never merge (``lpad`` alone would cut
    ``12345`` to ``1234``).
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.btrim(c.cast("string"), F.lit(" \t"))
    n = F.length(t)
    return (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n < width, F.lpad(t, width, pad))
        .otherwise(t)
    )
