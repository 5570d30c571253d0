"""Stored tables: where they live and how they are written and read back.

Stored tables are Parquet datasets addressed by path. Jobs that are run
without an explicit destination write into a fresh folder below the shared
folder that the session names in ``spark.checkpoint.dir``, so every executor
sees the same files and a lost executor's work can be redone. A session with
no checkpoint folder gets a private temporary one only when it runs in local
mode; on a cluster that setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's stored tables under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/panelspark-runs/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def publish(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as a new version of the table at ``path``.

    Earlier versions stay readable while it is written. A version that is already
    complete is left alone, so repeating a publication is harmless.
    """
    target = f"{path}/version-{version:012d}"
    if not exists(df.sparkSession, f"{target}/_SUCCESS"):
        df.write.mode("overwrite").parquet(target)


def read_published(spark: SparkSession, path: str, schema: str,
                   before: int | None = None) -> DataFrame:
    """The newest complete version of a published table; no rows if there is none yet.

    With ``before``, the newest one below that number: what a step that publishes
    version ``before`` may build on, however often it is repeated.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    versions = [f.getPath().getParent().toString() for f in files or []]
    if before is not None:
        versions = [v for v in versions if int(v.rsplit("-", 1)[1]) < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(max(versions))


def read_all_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all versions together, for tables whose versions add to each other."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version-*")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new run folder and read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by position and cast them to its types."""
    renamed = df.toDF(*schema.names)
    return renamed.select(
        *[renamed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed table; fails if something already exists there."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def overwrite_table(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Replace the contents of the table at ``path`` with ``df``.

    With ``order_by`` the rows are written in that global order (a range
    shuffle, cheap for the aggregated tables this is used for).
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, schema: StructType) -> None:
    """Append ``df`` to the table at ``path``, columns matched by position."""
    conform(df, schema).write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schema).parquet(path)
