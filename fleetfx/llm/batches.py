"""Arrow batches in, Arrow batches out: the shape of the Python steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str, rows: int | None = None) -> DataFrame:
    """Apply a per-batch function to ``df``.

    ``make`` runs once in each task and returns a function from the batch's
    columns, as Python lists, to a dict of result columns.  It gets at most
    ``rows`` rows at once, where that is given.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in slices(batches, rows) if rows else batches:
            if batch.num_rows:
                out = f(*[c.to_pylist() for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array(out[x.name], x.type) for x in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no value of it is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int((values != values[-1]).nonzero()[0][-1]) + 1 if (values != values[-1]).any() else 0
        if last or (held and held[-1].column(key)[-1].as_py() != values[0]):
            if held and held[-1].column(key)[-1].as_py() != values[0]:
                yield pa.Table.from_batches(held)
                held = []
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
