"""Running Python code over Arrow batches, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.session import written

__all__ = ["add_columns", "held_out", "slices", "table", "texts_of", "written"]

#: Rows that a Python function gets at a time: few, as its objects take many times the text's memory.
ROWS_AT_A_TIME = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in small pieces."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)


def add_columns(df: DataFrame, source: str, fields: str, make: Callable[[], Callable], keep_source: bool = True) -> DataFrame:
    """Append columns that a Python function computes from the column ``source``.

    ``fields`` is the DDL of the new columns. ``make`` runs once per task and returns
    the function, which gets one Arrow array and returns one array for each new column.
    Columns of ``df`` that bear a new column's name are replaced. Without
    ``keep_source`` the source column is left out, which spares its way back from Python.
    """
    new = T._parse_datatype_string(fields)
    kept = [c for c in df.columns if c not in new.names or c == source]
    replaced = source in new.names or not keep_source
    dropped = {*new.names} | (set() if keep_source else {source})
    schema = T.StructType([f for f in df.select(*kept).schema if not (replaced and f.name == source)] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches):
            made = compute(batch.column(source))
            columns = {c: batch.column(c) for c in batch.schema.names if c not in dropped}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(new.names, made, strict=True)))

    return df.select(*kept).mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of an Arrow array, null read as empty."""
    return [x or "" for x in column.to_pylist()]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
