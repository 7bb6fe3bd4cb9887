"""Column expressions shared by the lake jobs."""
from lakeshift.functions.numbers import exact_sum
from lakeshift.functions.timestamps import ISO_LOCAL_PATTERN, strict_iso_timestamp

__all__ = [
    "ISO_LOCAL_PATTERN",
    "exact_sum",
    "strict_iso_timestamp",
]
