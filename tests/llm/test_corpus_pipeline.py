"""Stages of the corpus pipeline, and all of them together, on small tables."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_copies_do_not_stay_as_short_or_blank_lines(spark):
    # Made-up texts: copies with a short line and with several blank lines, a text of short lines, and one with a new line.
    text = "A first line of some length.\nLes.\n\n\nA second line of some length."
    blank = "Another line of some length.\n\n \n\n"
    texts = [text, text, blank, blank, "Les.\nEn.", text + "\nWords that no other document has.", None]
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.new_lines(spark, documents(spark, texts), "").collect()}
    assert found == {0: text, 2: blank, 4: texts[4], 5: "Les.\n\n\nWords that no other document has."}


def test_sequences_hold_a_limited_number_of_texts(spark):
    rows = corpus_pipeline.packed(spark, documents(spark, ["word"] * 100), "").groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in rows) == [4, 32, 32, 32]


def test_all_stages_keep_clean_documents_and_drop_the_others(spark, scratch_dir):
    # Made-up words of two languages; every clean document has its own.
    rng = random.Random(3)

    def words(letters, n):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(n))

    clean = [words("aeklmnt" if i % 2 else "iousrdg", 60) for i in range(80)]
    passage = words("aeklmnt", 30)
    near = clean[1].split()
    near[20] = "kelman"  # With one more word at the end, 51 of 62 shingles are shared.
    dropped = [clean[0], " ".join([*near, "mantel"]), f"{words('aeklmnt', 20)} {passage}", "123 456 ...", "", None]
    rows = [(i, t, "aa" if i % 2 else "bb", None, len(t or "")) for i, t in enumerate(clean)]
    rows += [(100 + i, t, None, None, len(t or "")) for i, t in enumerate(dropped)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(range(80))


def test_no_documents_give_no_sequences(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
