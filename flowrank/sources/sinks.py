"""Writing results: reports, partitioned tables and a refusal to overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.session import fresh_dir


def write_report(df: DataFrame, path: str, fmt: str = "parquet", sep: str = ",") -> None:
    """Store a report at ``path``; an existing folder is an error and nothing is overwritten."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").option("sep", sep).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None, mode: str = "errorifexists") -> None:
    """Store a table as Parquet, optionally partitioned by date-like columns.

    Rows of one partition value are brought together first, in as many tasks as
    their size calls for, so the number of files follows the data.
    """
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    columns = [partition_by] if isinstance(partition_by, str) else partition_by
    df.hint("rebalance", *[F.col(c) for c in columns]).write.mode(mode).partitionBy(*columns).parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the column order and types of the frame that produced it."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Store a table under the shared checkpoint folder and read it from there, so that it is computed once."""
    path = fresh_dir(df.sparkSession, label)
    write_table(df, path)
    return read_back(df.sparkSession, path, df)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
