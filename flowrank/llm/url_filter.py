"""URL filtering: a rule list first, then naive Bayes over segmented host words and path tokens.

Hosts run words together (``freecasinowin``).  A unigram model learned from the
pages' own text splits them by Viterbi search.  The classifier learns which of
those words lead to unwanted pages from pages that were judged by their text, and
then judges any URL by its words alone, also on hosts that no judged page has.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

# The most letters that a label of a host can have; what is longer is no real name and stays one word.
LONGEST_LABEL = 63

# There are at most 18,278 words of so few letters, so every task can hold them all.
SHORT_WORD = 3


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_text(html: str) -> Column:
    """The text of a page without scripts, styles, comments and tags; null stays null."""
    return F.replace(F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " "), F.lit("&amp;"), F.lit("&"))


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """``word, n``: counts of lower-case ASCII words over all rows, but for words too long to stand in a host."""
    words = texts.select(F.explode(F.split(F.lower(page_text(column)), r"[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_LABEL)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(label: str, logs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words that make up ``label``; a part that is no known word costs ``unknown`` a letter and once more."""
    best, back = [0.0], [0]
    for end in range(1, len(label) + 1):
        score, start = max((best[start] + logs.get(label[start:end], unknown * (end - start + 1)), start) for start in range(end))
        best.append(score)
        back.append(start)
    words, end = [], len(label)
    while end:
        words.append(label[back[end]:end])
        end = back[end]
    return words[::-1]


def segment_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """Split each distinct host label into words: ``label, words``.

    Each label meets only the longer words that occur inside it, by a join on its
    substrings, so neither the vocabulary nor the hosts are ever broadcast.  The
    few short words occur in nearly every label and go to all tasks instead.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    unknown = -math.log(total + 1.0)
    short = {r["word"]: math.log(r["n"] / total) for r in counts.where(F.length("word") <= SHORT_WORD).collect()}
    size = F.length("label")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size - SHORT_WORD), lambda i: F.transform(
        F.sequence(F.lit(SHORT_WORD + 1), size - i + 1), lambda n: F.substring(F.col("label"), i, n))))
    distinct = labels.select("label").where("length(label) > 0").distinct()
    searched = F.when(size.between(SHORT_WORD + 1, LONGEST_LABEL), F.array_distinct(parts))
    inside = distinct.select("label", F.explode_outer(searched).alias("word")).join(counts, "word", "left")
    known = inside.groupBy("label").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("n").isNotNull(), F.struct("word", F.log(F.col("n") / F.lit(float(total))))))).alias("logs"))

    def run(batches):
        for batch in batches:
            words = [best_split(label, short | dict(logs), unknown) if len(label) <= LONGEST_LABEL else [label]
                     for label, logs in zip(batch["label"], batch["logs"], strict=True)]
            yield pd.DataFrame({"label": batch["label"], "words": words})

    return known.mapInPandas(run, "label string, words array<string>")


def url_tokens(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``tokens`` to rows of distinct ``host, path``: segmented host words (``h:``) and path tokens (``p:``)."""
    labels = urls.select("host").distinct().select("host", F.explode(F.split("host", r"[^a-z]+")).alias("label"))
    words = labels.join(segment_labels(labels, counts), "label").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    path = F.filter(F.split(F.lower("path"), r"[^a-z]+"), lambda w: F.length(w) > 0)
    host_words = F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("h:"), w))
    tokens = F.concat(host_words, F.transform(path, lambda w: F.concat(F.lit("p:"), w)))
    return urls.join(words, "host", "left").select(*urls.columns, tokens.alias("tokens"))


def score_urls(tokens: DataFrame) -> DataFrame:
    """``host, path, log_odds`` of being unwanted, by multinomial naive Bayes with add-one smoothing.

    Rows hold ``host, path, tokens``, the number of judged pages ``judged`` and how
    many of them are ``unwanted``; rows without judged pages are scored all the same.
    """
    split = tokens.where("judged > 0").select("judged", "unwanted", F.explode("tokens").alias("token"))
    split = split.groupBy("token").agg(F.sum("unwanted").alias("bad"), (F.sum("judged") - F.sum("unwanted")).alias("good"))
    bad_pages, good_pages = tokens.agg(F.coalesce(F.sum("unwanted"), F.lit(0)), F.coalesce(F.sum(F.col("judged") - F.col("unwanted")), F.lit(0))).first()
    kinds, bad, good = split.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    weight = F.log((F.col("bad") + 1) / F.lit(float(bad + kinds + 1))) - F.log((F.col("good") + 1) / F.lit(float(good + kinds + 1)))
    scored = tokens.select("host", "path", F.explode_outer("tokens").alias("token")).join(split.select("token", weight.alias("weight")), "token", "left")
    prior = math.log((bad_pages + 1) / (good_pages + 1))
    return scored.groupBy("host", "path").agg((F.coalesce(F.sum("weight"), F.lit(0.0)) + prior).alias("log_odds"))


def judge_urls(pages: DataFrame, rules: list[Rule], judged: DataFrame, text: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, log_odds`` for every page.

    The longest fitting rule decides; where none fits, ``block`` if the
    classifier's log-odds are above 0, else ``allow``.  It learns from ``judged``,
    rows of ``page_id, unwanted`` (boolean) for some or all pages; a page judged
    more than once is unwanted if any row says so, and null says nothing.  A URL
    that is null or has no ``://`` has an empty host and path, is allowed and
    teaches nothing.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    # Paths are reduced to their words before URLs are told apart, which leaves far fewer to score.
    keyed = urls.withColumn("_words", F.regexp_replace(F.lower("path"), r"[^a-z]+", "/"))
    labels = judged.where("unwanted is not null").groupBy("page_id").agg(F.max(F.col("unwanted").cast("long")).alias("_unwanted"))
    distinct = keyed.where("host != ''").join(labels, "page_id", "left").groupBy("host", F.col("_words").alias("path")).agg(
        F.count("_unwanted").alias("judged"), F.coalesce(F.sum("_unwanted"), F.lit(0)).alias("unwanted"))
    tokens = stored(url_tokens(stored(distinct, "distinct-urls"), stored(word_counts(pages, text), "url-words")), "url-tokens")
    scored = keyed.join(score_urls(tokens).withColumnRenamed("path", "_words"), ["host", "_words"], "left").withColumn("_rule", match_rules(rules))
    method = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", method).alias("verdict"), "log_odds")
