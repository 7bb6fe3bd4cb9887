"""Strict parsing of the ISO-8601 event-time text that raw transactions carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, a literal 'T', time, an optional fraction of one to six digits,
# and no zone designator; \z (not $) so that a trailing line break is rejected too.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def strict_iso_timestamp(text: Column | str) -> Column:
    """The text as TIMESTAMP_NTZ when it has the accepted shape and names a real
    calendar time; NULL otherwise (other shapes, impossible dates, NULL text).

    The shape check is a regular expression; ``try_cast`` then rejects impossible
    values such as February 30th or hour 24 without failing the job under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_LOCAL_PATTERN), c.try_cast("timestamp_ntz"))
