"""Named parquet tables below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfx import schemas

_SCHEMAS = {
    "vehicle_incidents": schemas.INCIDENTS,
    "incident_csv": schemas.INCIDENT_LINES,
    "rate_snapshots": schemas.SNAPSHOTS,
    "rate_quotes": schemas.QUOTES,
    "currencies": schemas.CURRENCIES,
    "feed_endpoints": schemas.FEED_ENDPOINTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the library's fixed schema.

    The schema is given rather than inferred, so a scan never needs an extra
    pass, and column pruning and filter pushdown reach the parquet reader.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
