"""Portable hash split: the same rows land on the same side in any engine.

``h`` is the lower-case hex md5 of ``'<seed>|k1|k2|...'`` with every key as
decimal text. The bucket (first 8 hex digits, mod 100) decides train or test
and the fold (hex digits 9 to 16, mod the fold count) decides the
cross-validation fold. Rows with equal keys always stay together, and the
result does not depend on partitioning, unlike ``randomSplit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(keys: Sequence[str], seed: int = 42) -> Column:
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def _hex_to_long(h: Column, start: int) -> Column:
    return F.conv(F.substring(h, start, 8), 16, 10).cast("bigint")


def hash_bucket(h: Column, buckets: int = 100) -> Column:
    return (_hex_to_long(h, 1) % buckets).cast("int")


def hash_fold(h: Column, folds: int = 5) -> Column:
    return (_hex_to_long(h, 9) % folds).cast("int")
