"""Operators against brute-force Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshift.functions import strict_iso_timestamp
from lakeshift.operators import reports

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

DELIV = ("delivery_time timestamp_ntz, distribution_center_id bigint, product_id bigint, "
         "quantity_to_delivery bigint")

times = st.one_of(st.none(), st.integers(0, 5).map(
    lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=11 * h)))
rows = st.lists(st.tuples(times, st.one_of(st.none(), st.integers(1, 2)), st.integers(1, 2),
                          st.one_of(st.none(), st.integers(-2, 9))), max_size=30)


def brute_running(data):
    kept = [r for r in data if r[3] is not None and r[3] > 0]
    out = []
    for t, c, p, q in kept:
        total = sum(q2 for t2, c2, p2, q2 in kept
                    if c2 == c and p2 == p and (t2 is None or (t is not None and t2 <= t)))
        out.append((None if t is None else t.date(), c, p, q, total))
    return Counter(out)


@SETTINGS
@given(rows)
def test_running_totals_match_brute_force(spark, data):
    df = spark.createDataFrame(data, DELIV)
    got = Counter(tuple(r) for r in reports.running_deliveries(df).collect())
    assert got == brute_running(data)


# Letters and digits of several scripts, punctuation, spaces and symbols.
ALPHABET = "aZéÉßжЖ日本한αΩ٣५9_-.@ !/ç"


def brute_mask(s, n=4):
    def hide(ch):
        return "x" if unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd" else ch
    return s[:n] + "".join(hide(ch) for ch in s[n:])


def brute_parse(text):
    import re
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


stamps = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 60), st.integers(0, 61),
    st.sampled_from(["", ".5", ".123456", ".1234567", "Z", ".25Z"]), st.sampled_from(["T", " "]))


@SETTINGS
@given(st.lists(stamps, max_size=25))
def test_strict_timestamps_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(strict_iso_timestamp("t").alias("p")).collect()]
    assert got == [brute_parse(t) for t in texts]
