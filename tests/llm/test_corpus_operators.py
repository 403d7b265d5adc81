"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from flowrank.llm import decontamination, huffman, jaccard, language, line_dedup, packing, quality, simhash, toxicity, url_filter
from flowrank.llm.tokens import PieceEncoder, default_tokenizer_file, encoder
from flowrank.llm.words import text_slices

# Null, empty, blank, repeated and odd texts; all made up for the tests.
ODD = [None, "", "  ", "...", "one two", "one two", "a  b\n\n c 's it's  \n <|endoftext|>it's<|endoftext|> x", "中文 字 é x 　y", "word " * 3000]
DOCS = "doc_id long, text string, lang string, extra int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokens_of(text):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts():
    for _, _, texts in text_slices(pa.array(ODD)):
        ids, bounds = encoder(default_tokenizer_file()).encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [tokens_of(t) for t in ODD]


def test_pieces_of_one_length_are_numbered_in_small_groups(spark):
    pieces = spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "1024L AS length")
    packed = packing.pack(pieces)
    assert packed.select("sequence_id").distinct().count() == 20_000
    groups = pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(20_000 // packing.ROWS_PER_BUCKET))).count()
    # With 1,024 ids of four bytes each.
    assert groups.agg(F.max("count")).first()[0] * 4096 < 20_000_000


def test_packing_is_complete_and_gapless(odd, empty):
    rows = packing.pack_documents(odd, default_tokenizer_file()).orderBy("sequence_id", "offset").collect()
    used = {}
    for r in rows:
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
        ids = (tokens_of(ODD[r["doc_id"]]) + [2])[r["start"]:r["start"] + r["length"]]
        assert crc(ids) == r["ids_crc32"]
    assert max(used.values()) <= 1024
    assert sum(used.values()) == sum(len(tokens_of(t)) + 1 for t in ODD)
    assert packing.pack_documents(empty, default_tokenizer_file()).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plan_keeps_every_capacity(rule):
    counts = {n: 1 + n % 7 for n in range(1, 101)}
    capacity = packing.Capacity(100, pieces=6, attention=7000 + 3000)
    bins, seen = {}, {}
    for length, first, end, sequence, copies, _ in packing.plan_sequences(counts, capacity, rule):
        for i in range(first, end):
            bins.setdefault(sequence + (i - first) // copies, []).append(length)
        seen[length] = seen.get(length, 0) + end - first
    assert seen == counts
    assert all(sum(b) <= 100 and len(b) <= 6 and sum(x * x for x in b) <= 10_000 for b in bins.values())


def test_token_files_round_trip(odd, empty):
    rows = huffman.read_token_files(odd.sparkSession, huffman.write_token_files(odd, default_tokenizer_file())).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, ODD, strict=True):
        ids = tokens_of(text) + [0]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    assert huffman.read_token_files(empty.sparkSession, huffman.write_token_files(empty, default_tokenizer_file())).count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = huffman.code_lengths(np.array([2**i for i in range(30)] + [0]))
    assert lengths.max() == huffman.MAX_BITS and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def edit_distance(a, b):
    before = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        row = [i]
        for j, d in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != d)))
        before = row
    return before[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_within_edits_of_an_earlier_one_go(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("etaino rsl") for _ in range(36)) for _ in range(6)]

    def changed(text):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text = rng.choice([text[:at] + text[at + 1:], text[:at] + "x" + text[at:], text[:at] + "y" + text[at + 1:]])
        return text

    rows = [(i, "\n".join(changed(rng.choice(base)) for _ in range(3)), None, 1) for i in range(40)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, DOCS), {30: edits}, breaks="").collect()}
    seen = []
    for doc_id, text, _, _ in rows:
        kept = []
        for line in text.split("\n"):
            if not any(edit_distance(line, other) <= edits for other in seen):
                kept.append(line)
            seen.append(line)
        assert found[doc_id] == "\n".join(kept)


def test_lines_with_changed_words_go(spark):
    # Made-up words; every second document repeats a line of the one before it with some words changed, added or left out.
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("etainorslhd") for _ in range(rng.randrange(2, 9)))

    rows, near = [], set()
    for i in range(0, 300, 2):
        words = [word() for _ in range(rng.choice([12, 19, 20, 39, 40, 41, 90, 250]))]
        changed = list(words)
        for _ in range(rng.choice([1, 1, 2, 2, 3])):
            at = rng.randrange(len(changed))
            changed[at:at + 1] = rng.choice([[word()], [], [changed[at], word()]])
        rows += [(i, " ".join(words), None, 1), (i + 1, " ".join(changed), None, 1)]
        shorter = min(len(words), len(changed))
        if words == changed or edit_distance(words, changed) <= (2 if shorter >= 40 else 1 if shorter >= 20 else 0):
            near.add(i + 1)
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, DOCS), {20: 1, 40: 2})
    assert 50 < len(near) < 130
    assert {r["doc_id"] for r in found.where("n_removed = 1").collect()} == near


def test_pieces_that_want_one_slot_are_all_found():
    # Made-up hashes that agree in their last bits, more of them than the table has slots at first.
    pieces = PieceEncoder(default_tokenizer_file())
    pieces.slots = np.zeros(8, np.int32)
    keys = np.arange(1, 41, dtype=np.uint64) << np.uint64(32)
    for some in (keys[:3], keys[3:]):
        assert not pieces._find(some).any()
        first = len(pieces.keys)
        pieces.keys = np.append(pieces.keys, some)
        pieces._place(first)
    assert pieces._find(keys).tolist() == list(range(1, 41))
    assert not pieces._find(keys + np.uint64(1)).any()


def test_lines_of_eight_words_may_have_one_changed(spark):
    # Made-up notices; seven words are too few for a changed one.
    rows = [(1, "all prices on this page include sales tax\nsee the notes at the very end"),
            (2, "all prices on this page include local tax\nsee the notes at the far end")]
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: rows[0][1], 2: "see the notes at the far end"}


def test_lines_keep_columns_of_any_name(spark):
    rows = [(1, "a line of text\nanother line here", 7, 8, 9, 10), (2, "a line of text\nshort", 7, 8, 9, 10)]
    names = "doc_id long, text string, kept int, row int, n_removed int, stays int"
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, names)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, rows[0][1], 7, 8, 10, 2, 0), (2, "short", 7, 8, 10, 2, 1)]


def test_repeated_rows_link_nothing_new(spark):
    # Made-up words; the documents share 59 of 85 shingles.
    words = [f"w{i}" for i in range(76)]
    rows = [(1, " ".join(words), None, 1), (2, " ".join(words[:63] + [f"v{i}" for i in range(13)]), None, 1)]
    for repeated in (rows, rows + rows[:1], rows * 3):
        found = jaccard.near_duplicates(spark.createDataFrame(repeated, DOCS)).distinct().collect()
        assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 2)}


def test_ids_beyond_sixteen_bits_are_refused(spark, tmp_path):
    vocabulary = {"x": 70_000, "[UNK]": 1}
    Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]")).save(f"{tmp_path}/wide.json")
    with pytest.raises(Exception, match="ids up to 65535"):
        huffman.write_token_files(spark.createDataFrame([(1, "x", None, 1)], DOCS), f"{tmp_path}/wide.json")


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate([("one word and more", "en"), ("ein Wort und mehr", "de"), ("\u00bd \u00b2", "en"), ("\u2167", "de")])], DOCS)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert found[2] == found[3] == language.UNKNOWN and found[0] == "en"


def test_odd_lines(odd, empty):
    found = {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(odd).collect()}
    assert found == dict(enumerate(ODD))
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, empty):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    base = [[rng.choice(words) for _ in range(60)] for _ in range(4)]
    texts = list(ODD)
    for _ in range(50):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(60)] = rng.choice(words)
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
    rows = jaccard.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert jaccard.near_duplicates(empty).count() == 0


def test_shared_shingles_of_long_texts_are_all_counted(spark):
    # So many shingles that some agree in half of their hash's bits; the texts lie in different partitions.
    text = " ".join(map(str, range(400_000)))
    docs = spark.createDataFrame([(0, text, None, 1)], DOCS).union(spark.createDataFrame([(1, text + " end", None, 1)], DOCS))
    shared = [r["shared"] for r in jaccard.shared_counts(docs, 1, 1).collect()]
    assert shared == [400_000 - 4] * 2


def test_benchmark_windows_match_brute_force(spark, odd):
    rng = random.Random(3)
    words = [rng.choice("abc") + rng.choice("xyz") for _ in range(200)]
    items = [(0, " ".join(words[:20])), (1, " ".join(words[50:63])), (2, "zz yy"), (3, None), (4, "..."), (None, "qq")]
    texts = [*ODD, " ".join(words), " ".join(words[5:19]).upper(), "a zz, yy b", "qq", " ".join(words[50:62])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        have, hit, found = split.findall((text or "").lower()), set(), set()
        for item, passage in items:
            want = split.findall(passage or "")
            size = min(13, len(want))
            for i in range(len(want) - size + 1 if want else 0):
                for j in range(len(have) - size + 1):
                    if have[j:j + size] == want[i:i + size]:
                        hit.update(range(j, j + size))
                        found |= set() if item is None else {str(item)}
        expected.append((len(have), len(hit), sorted(found)))
    for block_chars in (10, 1_000_000):
        rows = decontamination.find_benchmark_text(docs, benchmark, block_chars=block_chars).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == expected


def test_fingerprint_search_finds_every_pair(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints] + [prints[0]]
    table = spark.createDataFrame([(f"{p:016x}",) for p in prints] + [(None,)], "fingerprint string")
    found = {(r["a"], r["b"]) for r in simhash.pairs_within(table, 3, 4, bits=64).collect()}
    distinct = sorted({f"{p:016x}" for p in prints})
    assert found == {(a, b) for a, b in combinations(distinct, 2) if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}


def test_odd_fingerprints(odd):
    found = [r["print"] for r in simhash.fingerprints(odd, {"text": "print"}).orderBy("doc_id").collect()]
    assert found[0] == found[1] == found[2] == "0" * 64 and found[4] == found[5]


def test_languages_and_their_mixture(spark, odd):
    # Made-up languages, each with its own letters.
    rng = random.Random(1)

    def text(letters, words):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(words))

    rows = [(i, text("aeklm" if i % 2 else "iopst", 60), "xx" if i % 2 else "yy", 1) for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    tests = [(0, text("aeklm", 30), None, 1), (1, text("iopst", 20) + " " + text("aeklm", 10), None, 1), (2, "12 !?", None, 1), (3, None, None, 1)]
    found = language.identify_languages(spark.createDataFrame(tests, DOCS), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["xx", "yy", "und", "und"]
    assert found[1]["languages"]["xx"] == pytest.approx(1 / 3, abs=0.1)
    assert {r["lang_pred"] for r in language.identify_languages(odd, language.fit_languages(odd)).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up words of a frequent and a rare language.
    rows = [(i, "aek lma", "xx", 1) for i in range(3000)] + [(3000, "ios pti", "yy", 1), (3001, "pos tio", "yy", 1)]
    assert language.fit_languages(spark.createDataFrame(rows, DOCS), 20).languages == ["xx", "yy"]


def test_a_text_may_have_many_languages(spark):
    # Made-up languages, each with its own letters.
    rng = random.Random(2)
    alphabets = {"aa": "abc", "dd": "def", "gg": "ghi", "jj": "jkl", "mm": "mno", "pp": "pqr"}

    def text(letters, words):
        return " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(words))

    rows = [(i, text(letters, 300), lang, 1) for i, (lang, letters) in enumerate(alphabets.items())]
    mixed = [(0, " ".join(text(letters, 40) for letters in alphabets.values()), None, 1)]
    found = language.identify_languages(spark.createDataFrame(mixed, DOCS), language.fit_languages(spark.createDataFrame(rows, DOCS))).first()
    assert found["languages"] == pytest.approx(dict.fromkeys(alphabets, 1 / 6), abs=0.02)


def test_rules_score_without_labels(odd, spark):
    statistics = quality.text_statistics(odd)
    assert statistics.count() == len(ODD)
    rules = quality.fit_rules(statistics.withColumn("label", F.lit(1)))
    assert statistics.select(rules.score().alias("s")).where("s > 0.5").count() == len(ODD)


def test_toxic_words_are_found(spark, odd):
    # Made-up wording: toxic documents hold one of two odd words.
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8))) for _ in range(400)]

    def row(i, bad):
        text = [rng.choice(words) for _ in range(40)]
        return i, " ".join([*text, rng.choice(["grumblox", "vuxapod"])] if bad else text), int(bad)

    model = toxicity.fit_toxicity(spark.createDataFrame([row(i, i % 4 == 0) for i in range(400)], "doc_id long, text string, label int"))
    tests = [row(i, i % 2 == 0) for i in range(100)]
    scored = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string, label int"), model).collect()}
    assert sum(scored[i] == bool(label) for i, _, label in tests) >= 90
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == len(ODD)


def test_url_rules(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("site.net", "/en/", "allow")]
    long = "a" * 100_000
    urls = [None, "no scheme", "http://A.Site.NET/en/x?q", "http://site.net/de", "http://quiet.com/a#b", "http://unsite.net", f"http://{long}.com/", "://", "http://quiet.com/a#b"]
    pages = spark.createDataFrame([(i % 8, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    nothing = spark.createDataFrame([], "page_id long, unwanted boolean")
    rows = url_filter.judge_urls(pages.withColumn("judged", F.lit(1)).withColumn("token", F.lit("x")), rules, nothing).collect()
    assert sorted(((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows), key=lambda r: r[:2]) == [
        (0, "", "", None, "allow"), (0, "quiet.com", "/a", None, "allow"), (1, "", "", None, "allow"), (2, "a.site.net", "/en/x", "site.net/en/", "allow"),
        (3, "site.net", "/de", "net/", "block"), (4, "quiet.com", "/a", None, "allow"), (5, "unsite.net", "", None, "allow"),
        (6, f"{long}.com", "/", None, "allow"), (7, "", "", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules, nothing).count() == 0


def test_urls_on_hosts_that_no_judged_page_has(spark):
    # Made-up site names: two words run together, of which the first kind leads to unwanted pages.
    rng = random.Random(4)
    bad, good, plain = ["jackpot", "slots", "bonus", "poker"], ["garden", "museum", "library", "school"], ["river", "north", "daily", "green", "city", "house"]
    pairs = [(word, other, word in bad) for word in bad + good for other in plain]
    rng.shuffle(pairs)
    text = " ".join(bad + good + plain)
    pages = spark.createDataFrame([(i, f"https://{a}{b}.com/page/{i}", text) for i, (a, b, _) in enumerate(pairs)], "page_id long, url string, html string")
    judged = spark.createDataFrame([(i, unwanted) for i, (_, _, unwanted) in enumerate(pairs) if i % 3], "page_id long, unwanted boolean")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, [], judged).collect()}
    assert found == {i: "block" if unwanted else "allow" for i, (_, _, unwanted) in enumerate(pairs)}


def test_host_words_are_the_likeliest_split(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))): rng.randint(1, 50) for _ in range(60)}
    total = sum(counts.values())
    labels = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 10))) for _ in range(60)]

    def cost(words):
        return sum(math.log(counts[w] / total) if w in counts else -math.log(total + 1.0) * (len(w) + 1) for w in words)

    def splits(label):
        return [[label[:i], *rest] for i in range(1, len(label)) for rest in splits(label[i:])] + [[label]]

    rows = url_filter.segment_labels(spark.createDataFrame([(x,) for x in labels + labels[:5] + [""]], "label string"), spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(r["label"] for r in rows) == sorted(set(labels))
    for r in rows:
        assert "".join(r["words"]) == r["label"] and cost(r["words"]) == pytest.approx(max(map(cost, splits(r["label"]))))
