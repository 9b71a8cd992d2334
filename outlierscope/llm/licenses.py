"""License notices in documents, also with spelling errors.

Some phrases name a license by themselves and count only word for word. Other short
notices may differ from their wording by a few letters. A notice with at most e edits,
cut into e + 1 pieces, has at least one piece that no edit touches: one pass of an
Aho-Corasick automaton over the text finds all such pieces, and only around them
does the regex library look for the whole notice with at most e edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outlierscope.llm.frames import documents

# Phrases that stand for a license word for word, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Notice(NamedTuple):
    label: str
    words: str
    edits: int  # letters inserted, left out or replaced, at most


# Each bound keeps the wordings of different licenses apart.
NOTICES = [
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("gpl", "gnu general public license", 3),
    Notice("isc", "permission to use copy modify and or distribute this software", 5),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit", "under the mit license", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "free and unencumbered software released into the public domain", 5),
]

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


class Found(NamedTuple):
    """A notice found in a text, from its first to its last word, counted from 0."""

    label: str
    first_word: int
    last_word: int
    edits: int
    likeness: float


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """The notice cut into one piece more than it may have edits, each with its place."""
    cuts = [i * len(notice.words) // (notice.edits + 1) for i in range(notice.edits + 2)]
    return [(a, notice.words[a:b]) for a, b in zip(cuts, cuts[1:])]


_FOUND = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()),
                    ("likeness", pa.float64())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                     ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                     ("notices", pa.list_(_FOUND))])


class NoticeSearch:
    """Finds notices in texts whose words are joined by single spaces."""

    def __init__(self, notices: list[Notice]):
        self.notices = notices
        self.patterns = [regex.compile(f"(?e)(?<![^ ])(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.edits}}}(?![^ ])")
                         for n in notices]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            for at, piece in pieces(notice):
                places.setdefault(piece, []).append((i, at))
        self.seeds = ahocorasick.Automaton()
        for piece, where in places.items():
            self.seeds.add_word(piece, (len(piece), where))
        self.seeds.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """Begin, end, number of the notice and edits of each place, in order of their beginnings."""
        found, done = {}, [0] * len(self.notices)
        for last, (length, where) in self.seeds.iter(text):
            for i, at in where:
                begin = last + 1 - length - at
                if begin + at < done[i]:  # this piece lies in a notice that is found already
                    continue
                notice = self.notices[i]
                match = self.patterns[i].search(text, max(0, begin - notice.edits), begin + len(notice.words) + 2 * notice.edits + 1)
                if match:
                    done[i] = match.end()
                    found[match.start(), match.end(), i] = sum(match.fuzzy_counts)
        return [(*place, edits) for place, edits in sorted(found.items())]

    def search(self, text: str) -> list[Found]:
        result, words, counted = [], 0, 0
        for begin, end, i, edits in self.spans(text):
            words += text.count(" ", counted, begin)
            counted = begin
            notice = self.notices[i]
            result.append(Found(notice.label, words, words + text.count(" ", begin, end), edits, 1 - edits / len(notice.words)))
        return result


def phrase_places(text: bytes, phrases: dict[str, str]) -> tuple[int, int | None, int | None, set[str]]:
    """Number of places where a phrase stands, the first and last of them in words, and the labels found."""
    text = b" " + text + b" "
    starts, labels, count = [], set(), 0
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = first = text.find(wanted)
        if at < 0:
            continue
        while at >= 0:
            count, last = count + 1, at
            at = text.find(wanted, at + 1)
        starts += [first, last]
        labels.add(label)
    if not starts:
        return 0, None, None, labels
    return count, text.count(b" ", 0, min(starts)), text.count(b" ", 0, max(starts)), labels


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands word for word),
    ``first_word`` and ``last_word`` (where the first and the last of them begin, or null),
    ``base_labels`` (of phrases) and ``labels`` (of phrases and notices), both sorted and
    joined by commas, ``score`` (1 for a phrase or notice word for word, less for
    each edit, 0 without any) and ``notices``, each with its label, first and last word, edits and likeness.

    A null text counts as empty; it has no words and no labels. Repeated rows and null
    ids give rows of their own; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())):
                words = (text.as_py() or b"").translate(_PLAIN).split()
                plain = b" ".join(words)
                count, first, last, base = phrase_places(plain, phrases)
                found = search.search(plain.decode("utf-8", "replace"))
                rows.append({
                    "doc_id": doc, "n_words": len(words), "n_base": count, "first_word": first, "last_word": last,
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {f.label for f in found})),
                    "score": 1.0 if base else max((f.likeness for f in found), default=0.0), "notices": [f._asdict() for f in found]})
            yield pa.RecordBatch.from_pylist(rows, _RESULT)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, from_arrow_schema(_RESULT))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document of the documents table."""
    return license_notices(documents(spark, folder))
