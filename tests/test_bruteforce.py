"""Reports without reference SQL, checked against plain-Python versions of their definitions."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from fleetfx.plans import incident_reports as ir
from fleetfx.plans import rate_reports as rr
from fleetfx.plans import snapshot_reports as sr


def table_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        dirs.append(os.path.join(root, "odd"))
    return dirs


def rows_of(tables, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


# ---- incident CSV lines -------------------------------------------------

HEADER = "incident_id,incident_type,vin_number,make,model,year,incident_date,description"


def split_fields(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            m = re.match(r'"((?:[^"]|"")*)"(?=,|$)', line[i:])
            if m:
                fields.append(m.group(1).replace('""', '"'))
                i += m.end()
            else:
                j = line.find(",", i)
                j = n if j < 0 else j
                fields.append(line[i:j])
                i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def is_int(s, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return False
    return -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)


def is_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def expected_scan(tables):
    valid, rejects = [], []
    for r in rows_of(tables, "incident_csv"):
        text = r["line"]
        if r["line_no"] == 1 and text.startswith("﻿"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if re.fullmatch(r"\s*", text) or text == HEADER:
            continue
        f = [x if x != "" else None for x in split_fields(text)]
        if len(f) != 8:
            reason = "field_count"
        elif f[0] is None or not is_int(f[0], 64):
            reason = "bad_id"
        elif f[5] is not None and not is_int(f[5], 32):
            reason = "bad_year"
        elif f[6] is not None and not is_date(f[6]):
            reason = "bad_date"
        else:
            reason = None
        if reason:
            rejects.append((r["file_name"], r["line_no"], r["line"], reason))
        else:
            valid.append(
                (
                    r["file_name"], r["line_no"], int(f[0]), f[1], f[2], f[3], f[4],
                    None if f[5] is None else int(f[5]),
                    None if f[6] is None else dt.date.fromisoformat(f[6]),
                    f[7],
                )
            )
    return valid, rejects


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_csv_scan_and_rejects(spark, tables):
    valid, rejects = expected_scan(tables)
    got_valid = sorted(tuple(r) for r in ir.incidents_csv_scan(spark, tables).collect())
    got_rejects = sorted(tuple(r) for r in ir.incident_csv_rejects(spark, tables).collect())
    assert got_rejects == sorted(rejects)
    assert got_valid == sorted(valid, key=lambda t: tuple((x is None, x) for x in t)) or sorted(
        got_valid, key=repr
    ) == sorted(valid, key=repr)


# ---- VIN check digits ---------------------------------------------------

VALUES = dict(zip("ABCDEFGHJKLMNPRSTUVWXYZ", [1, 2, 3, 4, 5, 6, 7, 8, 1, 2, 3, 4, 5, 7, 9, 2, 3, 4, 5, 6, 7, 8, 9]))
WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_vin_check_digits(spark, tables):
    counts = Counter(r["vin_number"] for r in rows_of(tables, "vehicle_incidents"))
    expected = []
    for vin, n in counts.items():
        if vin is None or not re.fullmatch(r"[0-9A-HJ-NPR-Z]{17}", vin):
            continue
        total = sum((int(c) if c.isdigit() else VALUES[c]) * w for c, w in zip(vin, WEIGHTS))
        check = "X" if total % 11 == 10 else str(total % 11)
        expected.append((vin, check, vin[8], check == vin[8], n))
    got = sorted(tuple(r) for r in ir.vin_check_digit_validation(spark, tables).collect())
    assert got == sorted(expected)


# ---- sigma clipping -----------------------------------------------------


def clip(values, sigmas=3.0):
    kept = list(values)
    while True:
        m = sum(kept) / len(kept)
        sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if not abs(x - m) > sigmas * sd]
        if len(nxt) == len(kept):
            return kept
        kept = nxt


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_rate_outlier_filter(spark, tables):
    groups = defaultdict(dict)
    for r in rows_of(tables, "rate_quotes"):
        if r["code"] is None or r["date"] is None or r["rate"] is None or math.isnan(r["rate"]):
            continue
        groups[(r["code"], r["date"])][r["quote_id"]] = r["rate"]
    got = {(r.code, r.date): r for r in rr.rate_outlier_filter(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, by_id in groups.items():
        vals = list(by_id.values())
        kept = clip(vals)
        row = got[key]
        assert (row.n_kept, row.n_removed) == (len(kept), len(vals) - len(kept)), key
        mean = sum(kept) / len(kept)
        assert math.isclose(row.clean_mean, mean, rel_tol=1e-9, abs_tol=1e-12)


# ---- JSON rows ----------------------------------------------------------


def test_rates_as_json(spark, tables_dir):
    got = rr.rates_as_json(spark, tables_dir).collect()
    source = rows_of(tables_dir, "rate_quotes")
    assert len(got) == len(source)
    by_id = defaultdict(list)
    for r in source:
        by_id[r["quote_id"]].append(r)
    for row in got:
        data = json.loads(row.data)
        original = by_id[row.quote_id][0]
        for k, v in original.items():
            if v is None:
                assert k not in data
            elif k == "rate":
                assert data[k] == "NaN" if math.isnan(v) else data[k] == v
            elif isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(data[k]) == v
            elif isinstance(v, dt.date):
                assert data[k] == v.isoformat()
            else:
                assert data[k] == v


# ---- snapshot bodies ----------------------------------------------------

DATE_RX = re.compile(
    r"(?i)[a-z]{3}, (\d{1,2}) ([a-z]{3}) (\d{4}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d (?:GMT|UTC)"
)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_date(text):
    if text is None:
        return None
    m = DATE_RX.fullmatch(text)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
    except ValueError:
        return None


def py_rate(value):
    if value is None or isinstance(value, bool):
        return None
    text = value if isinstance(value, str) else repr(value)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def expected_normalized(tables):
    out = []
    for r in rows_of(tables, "rate_snapshots"):
        body = r["body"]
        if body is None or not body.strip():
            continue
        try:
            obj = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for cur, entry in obj.items():
            entry = entry if isinstance(entry, dict) else {}
            out.append(
                (
                    r["source"],
                    r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None),
                    cur,
                    entry.get("code"),
                    py_rate(entry.get("rate")),
                    py_date(entry.get("date")),
                    entry.get("name"),
                )
            )
    return out


def _key(t):
    return repr(t)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_rates_normalize(spark, tables):
    got = [tuple(r) for r in sr.rates_normalize(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected_normalized(tables), key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_top_ten_rates_job(spark, tables):
    snapshots = defaultdict(set)
    for row in expected_normalized(tables):
        snapshots[(row[0], row[1])].add(row)
    expected = []
    for key, rows in snapshots.items():
        dates = [r[5] for r in rows if r[5] is not None]
        first = min(dates) if dates else None

        def order(r):
            rate, code, date, cur = r[4], r[3], r[5], r[2]
            return (
                rate is None, -(rate if rate is not None else 0.0),
                code is None, code or "", date is None, date or dt.date.min, cur is None, cur or "",
            )

        for i, r in enumerate(sorted(rows, key=order)[:10], start=1):
            expected.append((r[0], r[1], i, r[2], r[3], r[4], r[5], r[6], first))
    got = [tuple(r) for r in sr.top_ten_rates_job(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_feed_endpoint_health(spark, tables):
    snaps = rows_of(tables, "rate_snapshots")

    def usable(body):
        if body is None or not body.strip():
            return False
        try:
            obj = json.loads(body)
        except ValueError:
            return False
        return isinstance(obj, dict) and len(obj) > 0

    expected = []
    for e in rows_of(tables, "feed_endpoints"):
        mine = [s for s in snaps if s["source"] == e["url"]]
        good = [s["fetched_at"] for s in mine if usable(s["body"])]
        last = max((s["fetched_at"] for s in mine), default=None)
        expected.append(
            (
                e["endpoint_id"], e["url"], e["active"], len(mine),
                sum(1 for s in mine if not usable(s["body"])),
                last.astimezone(dt.timezone.utc).replace(tzinfo=None) if last else None,
                max(good).astimezone(dt.timezone.utc).replace(tzinfo=None) if good else None,
            )
        )
    got = [tuple(r) for r in sr.feed_endpoint_health(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


# ---- sketches and samples -----------------------------------------------


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_heavy_hitters_bounds(spark, tables):
    rows = rows_of(tables, "vehicle_incidents")
    n = len(rows)
    counts = Counter(r["vin_number"] for r in rows if r["vin_number"] is not None)
    got = {r.vin_number: r.est_rows for r in ir.heavy_hitter_vins(spark, tables).collect()}
    for vin, c in counts.items():
        if c >= 0.01 * n:
            assert vin in got
    for vin, est in got.items():
        assert counts[vin] >= 0.005 * n
        assert abs(est - counts[vin]) <= 0.001 * n


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_distinct_vehicles_approx(spark, tables):
    exact = defaultdict(set)
    for r in rows_of(tables, "vehicle_incidents"):
        if r["make"] is not None and r["vin_number"] is not None:
            exact[r["make"]].add(r["vin_number"])
    got = {r.make: r.approx_vins for r in ir.distinct_vehicles_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for make, vins in exact.items():
        if len(vins) <= 100:
            assert got[make] == len(vins)
        else:
            assert abs(got[make] - len(vins)) <= 0.05 * len(vins)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_rate_quantiles_within_rank_error(spark, tables):
    vals = defaultdict(list)
    for r in rows_of(tables, "rate_quotes"):
        if r["code"] is not None and r["rate"] is not None and not math.isnan(r["rate"]):
            vals[r["code"]].append(r["rate"])

    def q(sorted_vals, p):
        k = max(1, math.ceil(p * len(sorted_vals) / 100))
        return sorted_vals[k - 1]

    for row in rr.rate_quantiles_approx(spark, tables).collect():
        v = sorted(vals[row.code])
        assert row.n_rates == len(v)
        assert q(v, 49) <= row.p50 <= q(v, 51)
        assert q(v, 89) <= row.p90 <= q(v, 91)


def test_sample_is_repeatable_and_within_bounds(spark, tables_dir):
    a = sorted(tuple(r) for r in ir.incident_sample_by_type(spark, tables_dir).collect())
    b = sorted(tuple(r) for r in ir.incident_sample_by_type(spark, tables_dir).collect())
    assert a == b
    rows = rows_of(tables_dir, "vehicle_incidents")
    for is_acc, f in [(True, 0.1), (False, 0.01)]:
        n = sum(1 for r in rows if (r["incident_type"] == "A") == is_acc)
        kept = sum(1 for r in a if (r[1] == "A") == is_acc)
        assert abs(kept - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_forecast_follows_a_straight_line(spark):
    from fleetfx.operators.smoothing import rate_forecast_next_close
    from fleetfx.schemas import QUOTES

    # Made-up quotes: one code rising by 0.5 a day, one code with a single close.
    base = dt.datetime(2024, 1, 1, 12, 0)
    rows = [
        ("lin", "LIN", 10.0 + 0.5 * i, (base + dt.timedelta(days=i)).date(), "Line",
         base + dt.timedelta(days=i), i, "test://feed", base + dt.timedelta(days=i, seconds=5))
        for i in range(10)
    ]
    rows.append(("one", "ONE", 3.0, base.date(), "One", base, 100, "test://feed", base))
    out = {r.code: r for r in rate_forecast_next_close(spark.createDataFrame(rows, QUOTES)).collect()}
    assert math.isclose(out["LIN"].forecast_close, 15.0, rel_tol=1e-9)
    assert out["LIN"].forecast_date == dt.date(2024, 1, 11)
    assert out["ONE"].forecast_close == 3.0 and out["ONE"].n_points == 1


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_rate_snapshot_coverage(spark, tables):
    listed = sorted({r["currency"] for r in rows_of(tables, "currencies")})
    expected = []
    for r in rows_of(tables, "rate_snapshots"):
        body = r["body"]
        if body is None or not body.strip():
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        missing = sorted(set(listed) - set(obj))
        expected.append(
            (r["source"], r["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None),
             len(obj), len(missing), tuple(missing))
        )
    got = [tuple(r[:4]) + (tuple(r[4]),) for r in sr.rate_snapshot_coverage(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


# ---- snapshot entry reports ----------------------------------------------


def decoded_entries(tables):
    """Plain decode: one (row, key, fields-as-text, occurrences) per distinct key of each body."""
    out = []
    for r in rows_of(tables, "rate_snapshots"):
        body = r["body"]
        if body is None or not body.strip():
            continue
        try:
            pairs = json.loads(body, object_pairs_hook=list, parse_float=str, parse_int=str, parse_constant=str)
        except ValueError:
            continue
        if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
            continue
        counts = Counter(k for k, _ in pairs)
        last = dict(pairs)
        for key, value in last.items():
            fields = None
            if isinstance(value, list) and all(isinstance(p, tuple) for p in value):
                fields = {}
                for fk, fv in value:
                    fields[fk] = fv if (fv is None or isinstance(fv, str)) else json.dumps(fv)
            out.append((r, key, fields, counts[key]))
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_snapshot_scan(spark, tables):
    expected = [(r["source"], _utc(r["fetched_at"]), k, tuple(sorted((f or {}).items()))) for r, k, f, _ in decoded_entries(tables)]
    got = [(r.source, r.fetched_at, r.currency, tuple(sorted((r.fields or {}).items()))) for r in sr.snapshot_scan(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_quote_triples_dates_and_decimals(spark, tables):
    entries = decoded_entries(tables)
    triples = [
        (k, f.get("code"), f.get("rate"), f.get("date"))
        for _, k, f, _ in entries
        if f is not None and {"code", "rate", "date"} <= set(f)
    ]
    assert sorted(map(tuple, sr.quote_triples(spark, tables).collect()), key=_key) == sorted(triples, key=_key)
    dates = [(k, (f or {}).get("date"), py_date((f or {}).get("date"))) for _, k, f, _ in entries]
    assert sorted(map(tuple, sr.quote_dates(spark, tables).collect()), key=_key) == sorted(dates, key=_key)
    import decimal

    def dec(text):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            return None
        q = decimal.Decimal(text).quantize(decimal.Decimal("1e-14"), rounding=decimal.ROUND_HALF_UP)
        return None if abs(q) >= decimal.Decimal(10) ** 14 else q

    decimals = [(k, (f or {}).get("rate"), dec((f or {}).get("rate"))) for _, k, f, _ in entries]
    assert sorted(map(tuple, sr.rates_as_decimal(spark, tables).collect()), key=_key) == sorted(decimals, key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_typed_and_flat_entries(spark, tables):
    same = lambda report, expected: sorted(map(tuple, report(spark, tables).collect()), key=_key) == sorted(expected, key=_key)
    entries = [(r, k, f or {}) for r, k, f, _ in decoded_entries(tables)]
    iso = lambda text: (date := py_date(text)) and date.isoformat()
    assert same(sr.quote_dates_iso, [(k, f.get("date"), iso(f.get("date"))) for _, k, f in entries])
    assert same(sr.rates_as_double, [(k, f.get("rate"), py_rate(f.get("rate"))) for _, k, f in entries])
    typed = [(k, f["code"], py_rate(f["rate"]), py_date(f["date"])) for _, k, f in entries if {"code", "rate", "date"} <= set(f)]
    assert same(sr.rates_recast, typed)
    assert same(sr.code_rate_pairs, [(f.get("code"), py_rate(f.get("rate"))) for _, _, f in entries])
    flat = [(r["source"], _utc(r["fetched_at"]), k, *map(f.get, ("code", "rate", "date", "name"))) for r, k, f in entries]
    assert same(sr.snapshot_flatten, flat)
    found = [(r["source"], r["fetched_at"], r["currency"], tuple(sorted((r["fields"] or {}).items()))) for r in sr.quote_fields(spark, tables).collect()]
    kept = [(r["source"], _utc(r["fetched_at"]), k, tuple(sorted((n, f[n]) for n in ("code", "rate", "date", "name") if n in f))) for r, k, f in entries]
    assert sorted(found, key=_key) == sorted(kept, key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_daily_rate_table(spark, tables):
    positive = lambda rate: rate is not None and 0 < rate < math.inf
    best = {}
    for q in rows_of(tables, "rate_quotes"):
        if q["code"] is not None and q["date"] is not None and positive(q["rate"]):
            key, found = (q["code"], q["date"]), (True, _utc(q["quoted_at"]), q["quote_id"], q["rate"])
            best[key] = max(best.get(key, found), found)
    for _, at, _, code, rate, date, _ in expected_normalized(tables):
        if code is not None and date is not None and positive(rate):
            key, found = (code, date), (False, at, 0, rate)
            best[key] = max(best.get(key, found), found)
    first, last = min(d for _, d in best), max(d for _, d in best)
    expected = []
    for code in {r["code"] for r in rows_of(tables, "currencies")}:
        rate = since = None
        for date in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
            origin = since and "carried"
            if (code, date) in best:
                is_quote, _, _, rate = best[code, date]
                origin, since = "quote" if is_quote else "snapshot", date
            expected.append((code, date, rate, origin, since))
    assert sorted(map(tuple, sr.daily_rate_table_job(spark, tables).collect()), key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_snapshot_validation(spark, tables):
    expected = []
    for r in rows_of(tables, "rate_snapshots"):
        body = r["body"]
        key = (r["source"], _utc(r["fetched_at"]))
        if body is None or not body.strip():
            expected.append(key + (None, "empty"))
            continue
        try:
            obj = json.loads(body, object_pairs_hook=list)
            ok = isinstance(obj, list) and (not obj or isinstance(obj[0], tuple))
        except ValueError:
            ok = False
        if not ok:
            expected.append(key + (None, "not_json"))
    for r, k, f, n in decoded_entries(tables):
        key = (r["source"], _utc(r["fetched_at"]), k)
        expected += [key + ("repeated_key",)] * (n - 1)
        f = f or {}
        if "rate" not in f:
            expected.append(key + ("missing_rate",))
        elif py_rate(f["rate"]) is None:
            expected.append(key + ("bad_rate",))
        if "date" not in f:
            expected.append(key + ("missing_date",))
        elif py_date(f["date"]) is None:
            expected.append(key + ("bad_date",))
        if "name" not in f:
            expected.append(key + ("missing_name",))
    got = [tuple(r) for r in sr.snapshot_validation(spark, tables).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("sub_buckets", [2, 16, 4096])
def test_exact_percentiles_with_refinement(spark, sub_buckets):
    from fleetfx.operators.feeds import exact_percentiles

    # Made-up values: a wide spread, a heavy repeated value and negatives.
    rows = [("a", v) for v in list(range(-50, 950, 7)) + [400] * 60] + [("b", 5)] + [("c", v * v) for v in range(40)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.p50, r.p99) for r in exact_percentiles(df, "g", "v", [50, 99], sub_buckets=sub_buckets).collect()}
    for g in {"a", "b", "c"}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        expected = (n, vals[(50 * n + 99) // 100 - 1], vals[(99 * n + 99) // 100 - 1])
        assert got[g] == expected, g


# ---- CSV lines, generated ---------------------------------------------------


FIELD = st.sampled_from(
    ["", "7", "-3", "INC-9", "A", " A ", "x,y", '"q,uoted"', '"say ""hi"""', '"open', 'mid"quote',
     "2024-02-29", "2023-02-29", "12/01/2020", "n/a", "2015", "Ünïcode"]
)


def classify_py(file_name, line_no, line):
    text = line[1:] if line_no == 1 and line.startswith("﻿") else line
    if text.endswith("\r"):
        text = text[:-1]
    if re.fullmatch(r"\s*", text) or text == HEADER:
        return None
    f = [x if x != "" else None for x in split_fields(text)]
    if len(f) != 8:
        return "field_count"
    if f[0] is None or not is_int(f[0], 64):
        return "bad_id"
    if f[5] is not None and not is_int(f[5], 32):
        return "bad_year"
    if f[6] is not None and not is_date(f[6]):
        return "bad_date"
    return "ok"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(FIELD, min_size=1, max_size=10).map(",".join), min_size=1, max_size=25))
@example(lines=[',,,,,x,y,"q,uoted"'])
def test_generated_csv_lines(spark, lines):
    from fleetfx.sources import incident_csv

    # Made-up lines of one file, numbered from 1.
    rows = [("gen.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.line_no, r.reason or "ok") for r in incident_csv.classify_lines(df).select("line_no", "reason").collect()}
    expected = {(n, c) for n, c in ((ln, classify_py(f, ln, t)) for f, ln, t in rows) if c is not None}
    assert got == expected
