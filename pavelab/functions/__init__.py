"""Column expressions used inside the jobs; all run in the JVM."""

from pavelab.functions.dates import parse_lenient_date, parse_strict_date
from pavelab.functions.keys import normalize_id, trim_id
from pavelab.functions.nulls import is_complete, null_count, row_total
from pavelab.functions.hashing import hash_bucket, hash_fold, split_hash

__all__ = [
    "hash_bucket",
    "hash_fold",
    "is_complete",
    "normalize_id",
    "null_count",
    "parse_lenient_date",
    "parse_strict_date",
    "row_total",
    "split_hash",
    "trim_id",
]
