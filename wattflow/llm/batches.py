"""Running a text function over a table in Arrow batches.

``annotate`` keeps every column of the table and appends one struct column of
results, named so that it never clashes with a column that is already there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

Results = dict[str, list]

#: Rows that a text function is given at a time.
ROWS_TOGETHER = 1000


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def small_batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_TOGETHER``, so that few texts are held as Python values at a time."""
    for batch in found:
        for start in range(0, batch.num_rows, ROWS_TOGETHER):
            yield batch.slice(start, ROWS_TOGETHER)


def annotate(df: DataFrame, text: str, into: str, fields: list[tuple[str, pa.DataType]],
             start: Callable[[], Callable[[list[bytes]], Results]]) -> DataFrame:
    """``df`` with a struct column ``into`` computed from the column ``text``.

    ``start`` runs once per task and returns the function that maps a batch of
    texts to one list per field.  Rows are handled a batch at a time, so memory
    does not grow with the partition.
    """
    kind = pa.struct([pa.field(name, t) for name, t in fields])
    schema = StructType([*df.schema.fields, StructField(into, from_arrow_type(kind))])

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in small_batches(found):
            results = work(text_bytes(batch.column(text)))
            struct = pa.StructArray.from_arrays(
                [pa.array(results[name], t) for name, t in fields], fields=list(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, into])

    return df.mapInArrow(run, schema)
