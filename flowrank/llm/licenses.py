"""License scans by ordered signature rules.

A rule is a regular expression over a text's words, joined by single spaces: one
wording around one license name, so a few wordings and names give some hundreds
of rules.  A rule runs only on texts that hold both its keywords.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped, so a name within a longer name does not count again.
Phrases given by the caller are looked for as well and are never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import map_batches

VERSION = r"(?: (?:version|v))? ?"

# License names as they stand in running text: label, keyword, expression.  Longer names come before those inside them.
NAMES = [
    ("agpl-3", "affero", rf"gnu affero general public license{VERSION}3"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("lgpl-3", "lesser", rf"(?:gnu )?lesser general public license{VERSION}3"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{VERSION}2 1"),
    ("lgpl-2", "library general", rf"(?:gnu )?library general public license{VERSION}2"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public"),
    ("gpl-3", "general public", rf"(?:gnu )?general public license{VERSION}3"),
    ("gpl-2", "general public", rf"(?:gnu )?general public license{VERSION}2"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("apache-2", "apache", rf"apache(?: software)?(?: license)?{VERSION}2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{VERSION}1 1"),
    ("apache", "apache", r"apache(?: software)?"),
    ("mit-0", "mit no", r"mit no attribution"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("x11", "x11", r"x11"),
    ("bsd-4", "bsd", r"(?:original|4 clause|four clause) bsd|bsd 4 clause"),
    ("bsd-3", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause"),
    ("bsd-2", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause"),
    ("0bsd", "bsd", r"zero clause bsd|0bsd"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-2", "mozilla", rf"mozilla public license{VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{VERSION}1 1"),
    ("mpl", "mozilla", r"mozilla public"),
    ("epl-2", "eclipse", rf"eclipse public license{VERSION}2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{VERSION}1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "european union", r"european union public"),
    ("cddl", "common development", r"common development and distribution"),
    ("cpl", "common public", r"common public"),
    ("artistic-2", "artistic", rf"artistic license{VERSION}2(?: 0)?"),
    ("artistic", "artistic", r"artistic"),
    ("boost-1", "boost", r"boost software"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("python-2", "python", r"python software foundation"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ruby", "ruby", r"ruby"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "want to public", r"do what the fuck you want to public"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("odbl", "open database", r"open (?:data commons open )?database"),
    ("ofl", "open font", r"(?:sil )?open font"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "nc sa", r"(?:cc|creative commons) by nc sa(?: \d \d)?"),
    ("cc-by-nc-nd", "nc nd", r"(?:cc|creative commons) by nc nd(?: \d \d)?"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc(?: \d \d)?"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa(?: \d \d)?"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd(?: \d \d)?"),
    ("cc-by", " by", r"(?:cc|creative commons) by(?: \d \d)?"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "alike", r"creative commons attribution share ?alike"),
    ("cc-by", "attribution", r"creative commons attribution"),
]

# Wordings around a name: keyword, expression, priority and how sure a match makes the license.
WORDINGS = [
    ("identifier", r"spdx license identifier (?:{0})", 3, 0.99),
    ("under", r"(?:licensed|released|distributed|available|published|provided|redistributed) under (?:the )?(?:terms (?:of|and conditions of) )?(?:the )?(?:{0})(?: licen[cs]e)?", 2, 0.95),
    ("under", r"under (?:the )?(?:terms of )?(?:the )?(?:{0}) licen[cs]e", 2, 0.9),
    ("subject to", r"(?:is|are) subject to (?:the )?(?:terms of )?(?:the )?(?:{0})(?: licen[cs]e)?", 2, 0.9),
    ("governed", r"governed by (?:the )?(?:terms of )?(?:the )?(?:{0})(?: licen[cs]e)?", 2, 0.9),
    ("licen", r"licen[cs]e (?:is )?(?:the )?(?:{0})", 1, 0.7),
    ("licen", r"(?:the )?(?:{0}) licen[cs]e", 1, 0.6),
]

# Signatures that name no license but have a wording of their own: label, keyword, expression, priority, sureness.
PASSAGES = [
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software", 4, 0.97),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee", 4, 0.95),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted", 4, 0.95),
    ("apache-2", "apache org", r"(?:www )?apache org licenses license 2 0", 4, 0.97),
    ("gpl", "gnu org", r"(?:www )?gnu org licenses gpl(?: \d \d)?", 4, 0.9),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 4, 0.97),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain", 1, 0.6),
    ("proprietary", "all rights", r"all rights reserved", 1, 0.4),
]

PHRASE = "phrase"
PHRASE_SURENESS = 0.9

# Letters of any script beyond ASCII, digits and a-z stay; A-Z become a-z and all else a space.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    keywords: tuple[bytes, ...]
    expression: str
    priority: int
    sureness: float


@cache
def compiled(expression: str) -> re.Pattern[bytes]:
    """``expression`` over whole words."""
    return re.compile(rf"(?<= )(?:{expression})(?= )".encode())


def signature_rules() -> list[Rule]:
    """All rules, the ones that win a tie first."""
    passages = [Rule(f"{label} passage", label, (word.encode(),), text, priority, sure) for label, word, text, priority, sure in PASSAGES]
    worded = [Rule(f"{label} {number}.{place}", label, (word.encode(), name_word.encode()), wording.format(name), priority, sure)
              for number, (word, wording, priority, sure) in enumerate(WORDINGS) for place, (label, name_word, name) in enumerate(NAMES)]
    # A name with a version says enough without a wording.
    versions = [Rule(f"{label} version.{place}", label, (word.encode(),), name, 1, 0.6) for place, (label, word, name) in enumerate(NAMES) if VERSION in name]
    return sorted([*passages, *worded, *versions], key=lambda rule: -rule.priority)


def words_of(text: str | None) -> bytes:
    """The words of a text, each after one space, with a space at the end."""
    return b" " + b"".join(word + b" " for word in (text or "").encode().translate(_TO_WORDS).split())


def outermost(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Detections ``(start, end, priority, rule)`` less those inside another of the same or a higher priority.

    Of detections alike in place and priority the first rule's stays.
    """
    kept, reach = [], {}
    for start, end, priority, rule in sorted(found, key=lambda d: (d[0], -d[1], -d[2], d[3])):
        if all(end > far for level, far in reach.items() if level >= priority):
            kept.append((start, end, priority, rule))
        reach[priority] = max(end, reach.get(priority, 0))
    return kept


class Scanner:
    """Rules and phrases, grouped by the keywords that a text must hold."""

    def __init__(self, phrases: Mapping[str, str]) -> None:
        self.rules = signature_rules()
        self.gates: dict[bytes, dict[bytes, list[int]]] = {}
        for number, rule in enumerate(self.rules):
            first, rest = rule.keywords[0], b" ".join(rule.keywords[1:])
            self.gates.setdefault(first, {}).setdefault(rest, []).append(number)
        self.phrases = [(b" ".join(words_of(phrase).split()), label) for phrase, label in phrases.items()]

    def scan(self, words: bytes) -> list[dict]:
        found = []
        for first, others in self.gates.items():
            if first in words:
                for rest, numbers in others.items():
                    if rest in words:
                        for number in numbers:
                            rule = self.rules[number]
                            found += [(m.start(), m.end(), rule.priority, number) for m in compiled(rule.expression).finditer(words)]
        hits = [(start, end, self.rules[n].name, self.rules[n].label, self.rules[n].sureness) for start, end, _, n in outermost(found)]
        for phrase, label in self.phrases:
            # Looking ahead only, so that occurrences may overlap.
            if phrase and phrase in words:
                hits += [(m.start(), m.start() + len(phrase), PHRASE, label, PHRASE_SURENESS) for m in re.finditer(b"(?<= )(?=" + re.escape(phrase) + b" )", words)]
        if not hits:
            return []
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        first = np.searchsorted(spaces, [h[0] for h in hits]).tolist()
        last = np.searchsorted(spaces, [h[1] for h in hits]).tolist()
        return [{"first_word": a - 1, "end_word": b, "rule": rule, "label": label, "sureness": sure}
                for a, b, (_, _, rule, label, sure) in sorted(zip(first, last, hits, strict=True))]


DETECTIONS = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("rule", pa.string()), ("label", pa.string()), ("sureness", pa.float64())]))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """License statements in every document.

    ``phrases`` maps further wordings to their labels.  Words are runs of ASCII
    letters (upper case as lower), digits and characters beyond ASCII.  Returns
    ``doc_id, n_words, detections`` with one row for each input row; a detection
    covers the words ``first_word`` to ``end_word - 1``, and those of a phrase have
    the rule ``phrase``.  Null and empty texts have no words and no detections.
    """
    scanners: list[Scanner] = []

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not scanners:
            scanners.append(Scanner(phrases))
        counts, found = [], []
        for text in batch.column(1):
            words = words_of(text.as_py())
            counts.append(words.count(b" ") - 1)
            found.append(scanners[0].scan(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, DETECTIONS)], names=["doc_id", "n_words", "detections"])

    return map_batches(docs.select("doc_id", "text"), work,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                       "detections array<struct<first_word: long, end_word: long, rule: string, label: string, sureness: double>>")
