"""Corpus jobs over small tables written by the tests; all rows are made up."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest

from flowrank.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def write_documents(spark, folder, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")


def write_labels(spark, folder, name, labels, folds, fold):
    """Labels under ``name``; those of held-out documents are turned round, which must change nothing."""
    rows = [(i, 1 - label if held_out(i, folds, fold) else label) for i, label in enumerate(labels)]
    spark.createDataFrame(rows, f"doc_id long, {name} int").write.parquet(f"{folder}/labels.parquet")


def check_scores(found, labels, folds, fold):
    assert sorted(r["doc_id"] for r in found) == list(range(len(found)))
    for r in found:
        assert r["held_out"] == held_out(r["doc_id"], folds, fold) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    tests = [r for r in found if r["held_out"] and r["doc_id"] < len(labels)]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in tests) >= 0.9 * len(tests) > 20


def test_toxicity_is_learned_outside_the_held_out_fold(spark, scratch_dir):
    # Made-up words stand for insults.
    rng = random.Random(6)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    labels = [int(i % 4 == 0) for i in range(500)]
    texts = [" ".join([*rng.choices(words, k=40), *([rng.choice(["grumblox", "vuxapod"])] if bad else [])]) for bad in labels]
    write_documents(spark, scratch_dir, [*texts, None, ""])
    write_labels(spark, scratch_dir, "toxic", labels, 5, 0)
    check_scores(jobs.document_toxicity(spark, scratch_dir).collect(), labels, 5, 0)


def test_quality_is_learned_outside_the_held_out_fold(spark, scratch_dir):
    rng = random.Random(7)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    labels = [int(i % 3 != 0) for i in range(300)]
    texts = [" ".join(w if good else w + "###" for w in rng.choices(words, k=rng.randint(20, 60))) for good in labels]
    write_documents(spark, scratch_dir, [*texts, None, ""])
    write_labels(spark, scratch_dir, "quality", labels, 3, 1)
    check_scores(jobs.document_quality(spark, scratch_dir).collect(), labels, 3, 1)


def test_languages_are_learned_outside_the_held_out_fold(spark, scratch_dir):
    # Two made-up languages; held-out documents carry the other one's name.
    rng = random.Random(8)
    names, letters = ["aa", "bb"], ["aeklmnt", "iousrdg"]
    texts = [" ".join("".join(rng.choice(letters[i % 2]) for _ in range(rng.randint(2, 8))) for _ in range(30)) for i in range(200)]
    write_documents(spark, scratch_dir, [*texts, None, "12 ½ Ⅷ"], [names[(i + held_out(i, 5, 0)) % 2] for i in range(202)])
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, scratch_dir).collect()}
    assert all(found[i]["lang_pred"] == names[i % 2] and found[i]["held_out"] == held_out(i, 5, 0) for i in range(200))
    assert found[200]["lang_pred"] == found[201]["lang_pred"] == "und" and len(found) == 202


def test_contamination_digest(spark, scratch_dir):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(50)]
    items = [("q10", rng.choices(words, k=20)), ("q9", rng.choices(words, k=13)), ("q1", ["w1", "w2"]), ("q2", [])]
    texts = [rng.choices(words, k=100) + items[i % 4][1][:i % 15 + 5] + rng.choices(words, k=i * 9) for i in range(40)]
    write_documents(spark, scratch_dir, [*(" ".join(t).upper() for t in texts), None, ""])
    spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [("q3", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.contaminated_documents(spark, scratch_dir).collect()}
    for doc, text in enumerate([*texts, [], []]):
        hit, seen = set(), set()
        for item, passage in items:
            size = min(13, len(passage))
            windows = [passage[i:i + size] for i in range(len(passage) - size + 1)] if size else []
            for start in range(len(text)):
                if text[start:start + size] in windows:
                    hit |= set(range(start, start + size))
                    seen.add(item)
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        assert found[doc] == (len(text), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(text))


def test_license_digest(spark, scratch_dir):
    texts = ["Under the MIT License. CC BY-NC; under the MIT license", None, "", "Licensed under the GNU General Public License, version 3."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.scanned_licenses(spark, scratch_dir).collect()}
    assert tuple(found[0])[:7] == (0, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit") and found[0]["score"] >= 0.9
    assert tuple(found[1])[1:] == tuple(found[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[3]["n_base"], found[3]["base_labels"], found[3]["labels"]) == (0, "", "gpl-3")


def test_whitened_vectors(spark, scratch_dir):
    vectors = np.random.default_rng(2).normal(size=(200, 40)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [math.nan] * 40), (902, [None] * 40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, scratch_dir).collect()
    assert len(found) == 200 * 32 and {r["component"] for r in found} == set(range(1, 33)) and {r["n"] for r in found} == {200}
    steps = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    far = ((200 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    for r in found:
        assert r["deviation"] == far[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
