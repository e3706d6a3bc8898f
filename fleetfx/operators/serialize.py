"""Row serialization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_as_json(rows: DataFrame, key: str, numeric: list[str]) -> DataFrame:
    """``key`` and ``data``: each row as one JSON object, null fields omitted.

    Spark writes a non-finite double as a bare ``NaN`` or ``Infinity``, which
    is not JSON; those values of the ``numeric`` columns are written as
    strings instead.  Dates are ``yyyy-MM-dd`` and timestamps ISO 8601 with
    the offset and microseconds, so every value denotes the same instant in any session zone.
    """
    data = F.to_json(
        F.struct(*rows.columns),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"},
    )
    for col in numeric:
        data = F.regexp_replace(data, f'"{col}":(NaN|-?Infinity)', f'"{col}":"$1"')
    return rows.select(key, data.alias("data"))
