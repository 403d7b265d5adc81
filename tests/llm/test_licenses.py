"""License scans against a plain search, on made-up texts."""

import random
import re

from flowrank.llm import licenses

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "a b a": "aba"}
DOCS = "doc_id long, text string, label int"


def scan(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS), PHRASES).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    return rows


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["under", "the", "MIT", "license", "cc", "BY", "nc", "a", "b", "É", "中文", "x1"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", " "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ... ", "under the MITs license", "word " * 50_000 + "CC-BY-NC 4.0"]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(words)
        assert sorted((d["first_word"], d["label"]) for d in row["detections"] if d["rule"] == licenses.PHRASE) == places
        assert all(0 <= d["first_word"] < d["end_word"] <= len(words) and 0 < d["sureness"] <= 1 for d in row["detections"])


def test_signatures_name_the_license(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "This work is licensed under the GNU Lesser General Public License.": {"lgpl"},
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa", "cc-by-nc"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3"},
        "Licensed under the Apache License, Version 2.0.": {"apache-2"},
        "Code: Mozilla Public License 2.0; docs: Creative Commons Attribution-ShareAlike license": {"mpl-2", "cc-by-sa"},
        "The author placed it in the public domain": {"public-domain"},
        "He came mit dem Apache helicopter and no license": set(),
    }
    for (text, labels), row in zip(texts.items(), scan(spark, list(texts)), strict=True):
        assert {d["label"] for d in row["detections"]} == labels, text


def test_rules_compile_and_are_in_order():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and len({r.name for r in rules}) == len(rules)
    assert [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)
    for rule in rules:
        licenses.compiled(rule.expression)


def test_contained_detections_are_dropped():
    rng = random.Random(6)
    for _ in range(200):
        found = []
        for n in range(rng.randrange(9)):
            start = rng.randrange(8)
            found.append((start, start + rng.randrange(1, 6), rng.randrange(3), n))

        def beaten(d):
            return any(o != d and o[0] <= d[0] and o[1] >= d[1] and o[2] >= d[2] and (o[:3] != d[:3] or o[3] < d[3]) for o in found)

        assert sorted(licenses.outermost(found)) == sorted(d for d in found if not beaten(d))


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], DOCS), PHRASES).collect() == []
