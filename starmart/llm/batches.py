"""Running a Python function over Arrow batches of a DataFrame, one partition at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows are handed to a function in slices of about this many bytes, so that a batch of very long
# texts needs no more memory than a batch of short ones.
SLICE_BYTES = 16 << 20


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict]],
             schema: str | StructType, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``function`` gets slices of a partition's rows, of about ``slice_bytes`` each, and yields dicts
    of equally long columns, named and typed as in ``schema``. They are passed on in slices of that
    size too, so that Spark never holds a large result at once. The function is created once per
    task when it is a factory, that is when it has an attribute ``per_task``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function() if getattr(function, "per_task", False) else function
        for batch in batches:
            for part in slices(batch, slice_bytes):
                for columns in work(part):
                    yield from slices(pa.RecordBatch.from_arrays(
                        [c if isinstance(c := columns[f.name], pa.Array) and c.type == f.type
                         else pa.array(c, f.type) for f in arrow], schema=arrow), slice_bytes)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes, at least one row each."""
    if not batch.num_rows:
        return
    step = max(1, int(batch.num_rows * size / max(batch.nbytes, size)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def per_task(factory: Callable) -> Callable:
    """Marks a factory of functions for :func:`map_rows`: called once in each task."""
    factory.per_task = True
    return factory


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's values with null as empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
