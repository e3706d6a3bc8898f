"""Property test: daily quote statistics agree with a plain-Python model on random quotes."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetfx.operators import quotes as q
from fleetfx.schemas import QUOTES

T0 = dt.datetime(2024, 5, 1, 0, 0)

QUOTE = st.tuples(
    st.integers(min_value=1, max_value=12),                           # quote_id
    st.sampled_from(["AAA", "BBB", "aaa", None]),                     # code
    st.sampled_from([1.0, 2.5, 2.5, 0.0, -1.0, float("nan"), None]),  # rate
    st.integers(min_value=0, max_value=3 * 24 * 60),                  # minutes after T0
)


def build(raw):
    # Made-up quotes; copies of one quote_id are exact repeats, as in the feed.
    by_id = {}
    for qid, code, rate, minutes in raw:
        by_id.setdefault(qid, (code, rate, minutes))
    rows = []
    for qid, (code, rate, minutes) in by_id.items():
        at = T0 + dt.timedelta(minutes=minutes)
        rows.append(("c", code, rate, at.date(), "n", at, qid, "test://feed", at))
    return rows + rows[: len(rows) // 2]


def usable(r):
    return r[1] is not None and r[3] is not None and r[2] is not None and not math.isnan(r[2])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(QUOTE, max_size=20))
def test_closes_ranges_and_moves(spark, raw):
    rows = build(raw)
    df = spark.createDataFrame(rows, QUOTES)
    groups = defaultdict(list)
    for r in rows:
        if usable(r):
            groups[(r[1], r[3])].append(r)
    closes = {k: max(v, key=lambda r: (r[5], r[6]))[2] for k, v in groups.items()}
    got = {(r.code, r.date): r.close_rate for r in q.daily_closes(df).collect()}
    assert got == closes
    ranges = {k: (min(r[2] for r in v), max(r[2] for r in v)) for k, v in groups.items()}
    got_ranges = {(r.code, r.date): (r.low, r.high) for r in q.daily_ranges(df).collect()}
    assert got_ranges == ranges
    best = {}
    for (code, date), (lo, hi) in sorted(ranges.items()):
        cand = (hi - lo, code)
        if date not in best or cand[0] > best[date][0] or (cand[0] == best[date][0] and code < best[date][1]):
            best[date] = cand
    got_moves = {r.date: (r.spread, r.code) for r in q.biggest_intraday_move(df).collect()}
    assert got_moves == best
