"""Small building blocks shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROWS_AT_ONCE = 256  # texts a worker holds decoded at any time


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def sent(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value with the code of its classes; workers get it by calling the result.

    A plain broadcast names the classes only, which workers without this package cannot load.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(shared.value)


def text_function(make: Callable[[], Callable[[list], list[tuple]]], schema: str,
                  rows_at_once: int = ROWS_AT_ONCE) -> Callable[[Column], Column]:
    """A column function over texts whose worker code is built once per task.

    ``make()`` returns a function from a list of values to one tuple per value, in
    the order of ``schema``; it is called on ``rows_at_once`` values at a time, so
    long texts do not pile up in memory.
    """
    fields = [part.split() for part in schema.split(",")]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
                 "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
                 "array<double>": pa.list_(pa.float64())}
        for batch in batches:
            rows = []
            for start in range(0, len(batch), rows_at_once):
                rows += function(batch.slice(start, rows_at_once).to_pylist())
            columns = list(zip(*rows)) if rows else [()] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)],
                names=[name for name, _ in fields])

    return arrow_udf(run, schema)


def remembered(cache: dict, keys: set, compute: Callable[[list], list], limit: int) -> None:
    """Fill ``cache`` with ``compute`` of the keys it lacks; it is emptied when it outgrows ``limit``."""
    missing = [key for key in keys if key not in cache]
    if len(cache) + len(missing) > limit:
        cache.clear()
        missing = list(keys)
    if missing:
        cache.update(zip(missing, compute(missing)))
