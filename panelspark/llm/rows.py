"""Row-wise Python work inside Spark tasks, and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.sources.storage import new_run_dir

#: Whether a query's shuffle files are removed when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows handled at once inside a task; bounds the Python objects alive together.
SLICE_ROWS = 128


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_slices(df: DataFrame, start: Callable[[], Callable[[list[tuple]], Iterable[tuple]]],
               schema: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a Python function to slices of rows and return the rows it yields.

    ``start`` runs once per task and returns the function, which gets a list of
    row tuples. Data crosses to Python in Arrow batches and becomes Python
    objects a slice at a time, so memory is bounded by a slice of rows, not by
    the partition.
    """
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                out = list(work(list(zip(*(c.to_pylist() for c in part.columns)))))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return df.mapInArrow(run, fields)


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]],
             schema: str) -> DataFrame:
    """``map_slices`` for a function that gets one row's columns as arguments."""

    def start_slices():
        work = start()
        return lambda rows: (out for row in rows for out in work(*row))

    return map_slices(df, start_slices, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it. The folder follows the shared folder's retention. Spark drops the
    shuffle files of the write at its end, so that a job of many steps needs disk
    for one of them at a time.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
