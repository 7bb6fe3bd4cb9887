"""Column expressions: strict timestamps, masks and table patterns.

The addresses and names below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from lakeshift.functions import (
                                 strict_iso_timestamp)


def test_strict_iso_timestamp(spark):
    rows = [
        ("2026-05-15T14:08:07.983360", dt.datetime(2026, 5, 15, 14, 8, 7, 983360)),
        ("2026-05-15T14:08:07", dt.datetime(2026, 5, 15, 14, 8, 7)),
        ("2026-05-15T14:08:07.5", dt.datetime(2026, 5, 15, 14, 8, 7, 500000)),
        ("2026-05-15 14:08:07", None),          # space instead of 'T'
        ("2026-05-15T14:08:07Z", None),         # zone designator
        ("15/05/2026 14:08", None),             # other layout
        ("2026-02-30T10:00:00", None),          # no such day
        ("2026-05-15T24:00:00", None),          # no such hour
        ("2026-05-15T14:08:07.1234567", None),  # seven fraction digits
        ("2026-05-15T14:08:07\n", None),       # trailing line break
        (" 2026-05-15T14:08:07", None),         # leading space
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, expected timestamp_ntz")
    got = df.select(strict_iso_timestamp("t").alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]
