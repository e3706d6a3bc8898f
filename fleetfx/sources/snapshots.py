"""Raw JSON rate snapshots: decoding, typing and validation.

A snapshot is one fetched feed body: a JSON object keyed by lower-case
currency code whose values are objects with ``code``, ``rate``, ``date``,
``name`` and other fields.

Decoding keeps every field as text, with numbers exactly as written in the
body.  Spark's JSON reader re-prints numbers (``4.9e-05`` becomes
``4.9E-5``), ignores text after the object and keeps repeated keys, so the
one step of parsing a body runs in a Python UDF over the ``json`` module;
everything after it (exploding, typing, dates, checks) is Spark expressions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from fleetfx.functions.feed_text import feed_date, is_decimal_text, rate_as_double

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)

# Fields cross from Python as pairs, because a Python dict loses its order there.
FIELD_TYPE = StructType([StructField("key", StringType(), False), StructField("value", StringType())])
DECODED_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField(
            "entries",
            ArrayType(
                StructType(
                    [
                        StructField("currency", StringType()),
                        StructField("fields", ArrayType(FIELD_TYPE)),
                        StructField("occurrences", IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

_SURROGATE = re.compile("[\ud800-\udfff]")

# Body status values.
OK = "ok"
EMPTY = "empty"
NOT_JSON = "not_json"


class _Number(str):
    """A number as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _valid(text: str) -> str:
    """Text without halves of surrogate pairs, which no encoding can hold."""
    return _SURROGATE.sub("\ufffd", text)


class _Pairs(list):
    """Key/value pairs of one JSON object, in order, repeats kept."""


def _as_text(value):
    if value is None:
        return None
    return _valid(str(value) if isinstance(value, str) else _as_json(value))


def _as_json(value):
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Pairs):
        return "{" + ", ".join(f"{_as_json(k)}: {_as_json(v)}" for k, v in dict(value).items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_as_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def decode_body(body):
    """Decode one body into ``(status, entries)``.

    Numbers come back as the text written in the body.  Each top-level key
    gives one entry, holding the fields of its last value and the number of
    times the key occurs.  Whatever is not a JSON object, or nested too
    deeply to read, is ``not_json``.
    """
    if body is None or not body.strip():
        return EMPTY, None
    try:
        return _decode_object(body)
    except (ValueError, RecursionError):
        return NOT_JSON, None


def _decode_object(body):
    top = json.loads(
        body,
        object_pairs_hook=_Pairs,
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_no_constant,
    )
    if not isinstance(top, _Pairs):
        return NOT_JSON, None
    last = {}
    counts = {}
    for key, value in top:
        last[key] = value
        counts[key] = counts.get(key, 0) + 1
    entries = []
    for key, value in last.items():
        if isinstance(value, _Pairs):
            fields = {}
            for fk, fv in value:
                fields[_valid(fk)] = _as_text(fv)
            field_items = fields
        else:
            field_items = None
        entries.append({"currency": _valid(key), "fields": field_items, "occurrences": counts[key]})
    return OK, entries


def _decode_row(body):
    status, entries = decode_body(body)
    if entries is None:
        return status, None
    return status, [
        (e["currency"], None if e["fields"] is None else list(e["fields"].items()), e["occurrences"])
        for e in entries
    ]


# A plain UDF gets and returns a hundred rows at a time.  Arrow batches hold
# thousands, and that many decoded bodies don't fit a worker's memory.
#
# Declared non-deterministic so the optimizer never copies the call into an
# inferred filter: each body is decoded exactly once per query.
_decode_once = F.udf(_decode_row, DECODED_TYPE, useArrow=False).asNondeterministic()


def _with_field_map(entry: Column) -> Column:
    return F.struct(
        entry["currency"].alias("currency"),
        F.map_from_entries(entry["fields"]).alias("fields"),
        entry["occurrences"].alias("occurrences"),
    )


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``status`` and ``entries`` (array of currency, fields map, occurrences) per snapshot."""
    decoded = snapshots.withColumn("_decoded", _decode_once(F.col("body")))
    return decoded.select(
        *[c for c in snapshots.columns],
        F.col("_decoded.status").alias("status"),
        F.transform("_decoded.entries", _with_field_map).alias("entries"),
    )


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """One row per distinct key of every decodable body: source, fetched_at, currency, fields."""
    decoded = decode_snapshots(snapshots.select("source", "fetched_at", "body"))
    # Bodies that do not decode carry no entries, so ``inline`` drops them;
    # filtering on the status instead would make Spark decode every body twice.
    return decoded.select("source", "fetched_at", F.inline("entries"))


def field(name: str) -> Column:
    """A field of an entry as text; null when absent or null."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has_field(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("fields"), F.lit(name)), F.lit(False))


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Decoded entries with every field kept as text."""
    return snapshot_entries(snapshots).select("source", "fetched_at", "currency", "fields")


def typed_entries(decoded: DataFrame) -> DataFrame:
    """Typed rate rows of already decoded snapshots (see :func:`decode_snapshots`)."""
    entries = decoded.select("source", "fetched_at", F.inline("entries"))
    return entries.select(
        "source",
        "fetched_at",
        "currency",
        field("code").alias("code"),
        rate_as_double(field("rate")).alias("rate"),
        feed_date(field("date")).alias("date"),
        field("name").alias("name"),
    )


# Fields the rate table is built from.
QUOTE_FIELDS = ["code", "rate", "date", "name"]


def quote_fields(snapshots: DataFrame) -> DataFrame:
    """Each entry's code, rate, date and name, whichever exist, as a map of text."""
    entries = snapshot_entries(snapshots)
    keep = F.map_filter(F.col("fields"), lambda k, v: k.isin(*QUOTE_FIELDS))
    return entries.select("source", "fetched_at", "currency", keep.alias("fields"))


def snapshot_flatten(snapshots: DataFrame) -> DataFrame:
    """One row per currency per snapshot, the entry's rate fields as text columns."""
    entries = snapshot_entries(snapshots)
    return entries.select(
        "source",
        "fetched_at",
        "currency",
        field("code").alias("code"),
        field("rate").alias("rate_text"),
        field("date").alias("date_text"),
        field("name").alias("name"),
    )


def normalize_rates(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """The typed rate table: one row per currency per snapshot.

    ``rate`` is a JSON number or numeric text as a double; ``date`` is the
    calendar date written in the feed's date text, the same in every session
    time zone.  Leniently (the default) dirty values become nulls and bodies
    that do not decode give no rows.  With ``strict=True`` the job fails on
    the first body that does not decode and on the first entry with a
    missing, null or non-numeric rate, an unreadable date or no name field;
    a null name or code still passes.
    """
    if not strict:
        return typed_entries(decode_snapshots(snapshots.select("source", "fetched_at", "body")))
    decoded = decode_snapshots(snapshots.select("source", "fetched_at", "body"))
    body_failure = F.raise_error(
        F.concat(F.lit("snapshot body is "), F.col("status"), F.lit(": "), F.col("source"))
    )
    checked = decoded.select(
        "source",
        "fetched_at",
        F.when(F.col("status") == F.lit(OK), F.col("entries"))
        .otherwise(body_failure.cast(decoded.schema["entries"].dataType))
        .alias("entries"),
    )
    entries = checked.select("source", "fetched_at", F.inline("entries"))
    rate = rate_as_double(field("rate"))
    date = feed_date(field("date"))

    def fail(what):
        return F.raise_error(F.concat(F.lit(f"snapshot entry has {what}: "), F.col("currency")))

    return entries.select(
        "source",
        "fetched_at",
        "currency",
        field("code").alias("code"),
        F.when(rate.isNotNull(), rate).otherwise(fail("no usable rate").cast("double")).alias("rate"),
        F.when(date.isNotNull(), date).otherwise(fail("no readable date").cast("date")).alias("date"),
        F.when(has_field("name"), field("name")).otherwise(fail("no name").cast("string")).alias("name"),
    )


def quote_triples(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Code, rate text and date text of every entry that has all three fields.

    With ``strict=True`` the job fails on the first entry lacking one of them.
    """
    entries = snapshot_entries(snapshots)
    complete = has_field("code") & has_field("rate") & has_field("date")
    if strict:
        # The check sits inside the value it guards, so no filter can be
        # reordered ahead of it and skip the failure.
        failure = F.raise_error(
            F.concat(F.lit("snapshot entry lacks code, rate or date: "), F.col("currency"))
        )
        return entries.select(
            "currency",
            F.when(complete, field("code")).otherwise(failure.cast("string")).alias("code"),
            field("rate").alias("rate_text"),
            field("date").alias("date_text"),
        )
    return entries.where(complete).select(
        "currency",
        field("code").alias("code"),
        field("rate").alias("rate_text"),
        field("date").alias("date_text"),
    )


# Problems reported for an entry's last value, in report order.
ENTRY_CHECKS = ["missing_rate", "bad_rate", "missing_date", "bad_date", "missing_name"]


def snapshot_problems(snapshots: DataFrame) -> DataFrame:
    """One row per problem the strict rules find: body problems, then entry problems.

    Problems are gathered into one array per snapshot and exploded once, so
    every body is decoded a single time.
    """
    decoded = decode_snapshots(snapshots.select("source", "fetched_at", "body"))

    def entry_problems(e):
        fields = e["fields"]

        def has(name):
            return F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))

        def value(name):
            return F.try_element_at(fields, F.lit(name))

        checks = F.array(
            F.when(~has("rate"), F.lit("missing_rate")),
            F.when(has("rate") & ~is_decimal_text(value("rate")), F.lit("bad_rate")),
            F.when(~has("date"), F.lit("missing_date")),
            F.when(has("date") & feed_date(value("date")).isNull(), F.lit("bad_date")),
            F.when(~has("name"), F.lit("missing_name")),
        )
        names = F.concat(
            F.array_repeat(F.lit("repeated_key"), e["occurrences"] - 1), F.array_compact(checks)
        )
        return F.transform(names, lambda p: F.struct(e["currency"].alias("currency"), p.alias("problem")))

    body_problem = F.array(
        F.struct(F.lit(None).cast("string").alias("currency"), F.col("status").alias("problem"))
    )
    problems = F.when(F.col("status") != F.lit(OK), body_problem).otherwise(
        F.flatten(F.transform("entries", entry_problems))
    )
    return decoded.select("source", "fetched_at", F.inline(problems))


def usable_body(status: Column, entries: Column) -> Column:
    """A body is usable when it is exactly one non-empty JSON object."""
    return (status == F.lit(OK)) & (F.size(entries) > 0)
