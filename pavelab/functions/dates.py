"""Survey date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MM_DD_YYYY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_lenient_date(col: Column | str) -> Column:
    """Date from ``M/d/yyyy`` text, one- or two-digit month and day.

    Impossible dates and other formats still give null, never an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))


def parse_strict_date(col: Column | str) -> Column:
    """Date from ``MM/dd/yyyy`` text; anything else gives null, never an error.

    Only two-digit month and day and a four-digit year are accepted, and the
    date must exist (``02/30/2003`` is null). Other export formats, empty
    strings and nulls give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_MM_DD_YYYY), F.try_to_date(c, "MM/dd/yyyy"))
