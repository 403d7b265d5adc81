"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps start from the files, so nothing before them runs again when
    they are used twice or when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; it yields batches of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return df.mapInArrow(run, schema)


def crc_bucket(key: str, modulus: int) -> Column:
    """crc32 of a column written as text, modulo ``modulus``: a stable split of rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


# Steps in which the share of a sample is measured, fine enough for any number of rows.
_STEPS = 1 << 60


def _place(key: str) -> Column:
    """A row's place among the steps, by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df``, or all if it has no more; the same rows on every run.

    Rows are chosen by a hash of ``key``, so the choice does not depend on how
    the rows are partitioned.
    """
    rows = df.count()
    if rows <= limit:
        return df
    return df.where(_place(key) < _STEPS * limit // rows)


def bounded_samples(df: DataFrame, key: str, group: str, limit: int) -> DataFrame:
    """About ``limit`` rows of every value of ``group``, or all of those that have no more; the same rows on every run.

    The groups are counted on the driver, so ``group`` should have few values.
    """
    large = df.groupBy(group).count().where(F.col("count") > limit).collect()
    if not large:
        return df
    shares = df.sparkSession.createDataFrame([(r[group], _STEPS * limit // r["count"]) for r in large], f"{group} string, _share long")
    return df.join(F.broadcast(shares), group, "left").where(F.col("_share").isNull() | (_place(key) < F.col("_share"))).select(df.columns)


def small_enough(df: DataFrame, limit: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows; a larger one is joined by a shuffle.

    ``df`` is counted, so it should be a stored table of narrow rows.
    """
    return F.broadcast(df) if df.count() <= limit else df
