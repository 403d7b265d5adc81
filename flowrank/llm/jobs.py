"""Corpus jobs over a table folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, huffman, jaccard, language, licenses, line_dedup, packing, quality, toxicity, url_filter, whitening
from .frames import bounded_sample, crc_bucket, read_documents, stored
from .tokens import default_tokenizer_file

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]

# Wordings that must be found whatever else a scan for licenses finds.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's token pieces in sequences of 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), default_tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one fold in five is held out of training."""
    docs = read_documents(spark, tables_dir)
    model = language.fit_languages(docs.where(crc_bucket("doc_id", 5) != 0))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document that lie in benchmark windows."""
    found = decontamination.find_benchmark_text(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and read them back."""
    return huffman.read_token_files(spark, huffman.write_token_files(read_documents(spark, tables_dir), default_tokenizer_file()))


def _labels(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page.

    Pages whose text is of poor quality teach which URLs are unwanted; what poor
    text looks like is learned from a bounded sample of the labelled documents.
    """
    labels = _labels(spark, tables_dir, "quality").where("label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    sample = F.broadcast(bounded_sample(labels, "doc_id", quality.TRAINING_DOCUMENTS))
    known = read_documents(spark, tables_dir).select("doc_id", "text").join(sample, "doc_id", "left_semi")
    rules = quality.fit_rules(stored(quality.text_statistics(known).join(sample, "doc_id"), "labelled-statistics"))
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = quality.text_statistics(pages.select(F.col("page_id").alias("doc_id"), url_filter.page_text("html").alias("text")))
    return url_filter.judge_urls(pages, URL_RULES, texts.select(F.col("doc_id").alias("page_id"), (rules.score() < 0.5).alias("unwanted")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; one fold in five is held out of training."""
    docs, held_out = read_documents(spark, tables_dir).select("doc_id", "text"), crc_bucket("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs.where(~held_out).join(_labels(spark, tables_dir, "toxic"), "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; one fold in three is held out of training."""
    held_out = crc_bucket("doc_id", 3) == 1
    statistics = stored(quality.text_statistics(read_documents(spark, tables_dir)), "text-statistics")
    rules = quality.fit_rules(statistics.where(~held_out).join(_labels(spark, tables_dir, "quality"), "doc_id"))
    return statistics.select("doc_id", held_out.alias("held_out"), rules.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one repeats."""
    return line_dedup.deduplicate_lines(read_documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicates(read_documents(spark, tables_dir))


def scanned_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names, and where the wordings in ``LICENSE_PHRASES`` stand."""
    found = licenses.scan_licenses(read_documents(spark, tables_dir), LICENSE_PHRASES)
    phrases = F.filter("detections", lambda d: d["rule"] == licenses.PHRASE)
    starts = F.transform(phrases, lambda d: d["first_word"])

    def labels(detections: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels("detections").alias("labels"),
                        F.coalesce(F.array_max(F.transform("detections", lambda d: d["sureness"])), F.lit(0.0)).alias("score"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's place on the strongest components, in steps of 1/64 before whitening."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(whitening.finite_vector("embedding")).select("vec_id", steps.alias("steps"))
    fitted = whitening.fit_whitening(vectors, "steps")
    whitened = stored(whitening.whiten(vectors, "vec_id", "steps", fitted), "whitened")
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:whitening.COMPONENTS]]).cast("array<double>")
    places = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return places.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
                         F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(whitened)).cast("double").alias("identity_error"))
