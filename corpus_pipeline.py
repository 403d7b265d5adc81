"""Prepare a text corpus for language-model training, one stage after another.

Each stage takes the documents the one before it kept, written as Parquet and
read again.  All but the last return the columns of ``documents``; the last
returns the packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm import decontamination, jaccard, language, line_dedup, packing
from flowrank.llm.frames import read_documents, stored
from flowrank.llm.tokens import default_tokenizer_file


# A sequence of very many short texts teaches little context, so no sequence holds more pieces than this.
SEQUENCE = packing.Capacity(tokens=1024, pieces=32)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one known language; texts without letters or without a main language go."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document has; documents of which only short lines or nothing is left go."""
    # Short lines are never removed, so a copy of an earlier document would stay as those alone.
    rest = F.exists(F.split("text", "\n"), lambda line: F.char_length(line) >= line_dedup.MIN_CHARS)
    cleaned = line_dedup.deduplicate_lines(docs).where(F.col("text").isNotNull() & ((F.col("n_removed") == 0) | rest))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    repeated = jaccard.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark text makes up a twentieth or more."""
    found = decontamination.find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(decontamination.contaminated()).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 1,024 tokens and 32 pieces at most.

    Attention cost has no limit of its own: one that a piece of 1,024 tokens keeps, any other sequence keeps too.
    """
    return packing.pack_documents(docs, default_tokenizer_file(), capacity=SEQUENCE, with_ids=True)


STAGES = [
    ("language", known_language),
    ("line_dedup", new_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a table folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
