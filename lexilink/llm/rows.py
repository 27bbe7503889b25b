"""Row-wise Python work inside tasks, exchanged with Spark in small Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUT_ROWS = 256


def packed(rows: Iterable[tuple], schema: pa.Schema, size: int = OUT_ROWS) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow batches of ``size`` rows, so few long texts are held at once."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield batch()
            held = []
    if held:
        yield batch()


def unpacked(batches: Iterable[pa.RecordBatch], size: int = OUT_ROWS) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, size).columns))


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run ``work`` over the row tuples of each partition; it yields tuples of ``schema``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: packed(work(unpacked(batches)), arrow), schema)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
