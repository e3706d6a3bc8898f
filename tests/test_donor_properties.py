"""Property test: the donor-rule reports agree with a plain-Python model on random tables."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetfx.operators import incidents as inc
from fleetfx.schemas import INCIDENTS

ROW = st.tuples(
    st.integers(min_value=1, max_value=8),                      # incident_id, ties likely
    st.sampled_from(["A", "I", "R", "a", " A", None]),          # incident_type
    st.sampled_from(["V1", "V2", "v1", "V1 ", None]),           # vin_number
    st.sampled_from(["Oak", "Ash", "", None]),                  # make
    st.sampled_from([None, "M"]),                               # model
    st.sampled_from([2001, 2002, 0, None]),                     # year
)


def model_report(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    out = []
    for vin, recs in groups.items():
        cands = sorted((r[0], r[3], r[5]) for r in recs if r[3] is not None and r[5] is not None)
        if not cands:
            continue
        _, make, year = cands[0]
        if make == "" or year == 0:
            continue
        n = sum(1 for r in recs if r[1] == "A")
        if n:
            out.append((f"{make}-{year}", n))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=14), partitions=st.integers(min_value=1, max_value=4))
def test_report_matches_model(spark, rows, partitions):
    full = [(i, t, v, m, mo, y, None, "x") for (i, t, v, m, mo, y) in rows]
    df = spark.createDataFrame(full, INCIDENTS).repartition(partitions)
    got = sorted(tuple(r) for r in inc.accidents_per_vehicle(df).collect())
    assert got == model_report(full)
    merged = sorted(tuple(r) for r in inc.accidents_by_make_year(inc.accidents_per_vehicle(df)).collect())
    assert sum(c for _, c in merged) == sum(c for _, c in got)
