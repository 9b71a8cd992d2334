"""Collocations against plain counting."""

import re
from collections import Counter

import numpy as np
import pytest

from outlierscope.llm import phrases


def plain_collocations(rows, max_words, min_count, top):
    """Count every phrase in a dictionary and score the frequent ones."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for k in range(1, max_words + 1):
                counts.update((lang, *found[i:i + k]) for i in range(len(found) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    result = []
    for (lang, *phrase), a in frequent.items():
        score, k = min((1000000 * a * a // (counts[(lang, *phrase[:k])] * counts[(lang, *phrase[k:])]), k)
                       for k in range(1, len(phrase)))
        inside = any(q[0] == lang and 100 * n >= 50 * a and len(q) > len(phrase) + 1
                     and f" {' '.join(phrase)} " in f" {' '.join(q[1:])} " for q, n in frequent.items())
        if not inside:
            result.append((lang, " ".join(phrase), a, counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])], words[lang], score))
    result.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for r in result:
        ranks[r[0]] += 1
        if ranks[r[0]] <= top:
            yield (r[0], ranks[r[0]], *r[1:])


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, repeated and long ones, odd separators, and one very common pair of words."""
    r = np.random.default_rng(3)
    vocabulary = ["the", "THE", "of", "a", "Été", "日本", "x y", "c", "d"] + [f"w{i}" for i in range(40)]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    made = [(None, None), ("en", None), (None, ""), ("en", " \t. ,\n"), ("fr", "the"), ("en", "over and over " * 400)] + [
        (["en", "fr", None][i % 3], "".join(w + s for w, s in zip(
            r.choice(vocabulary, 80, p=weights / weights.sum()), r.choice([" ", "  ", "\t", ". ", ",", "\r\n"], 80, p=[.8, .05, .05, .05, .03, .02]))))
        for i in range(120)]
    return made + made[:40]


@pytest.mark.parametrize("group_suffixes, max_words", [(1_000_000, 3), (300, 3), (40, 4), (300, 2)])
def test_collocations_match_plain_counting(spark, rows, monkeypatch, group_suffixes, max_words):
    """Small groups divide the tree and extend common words."""
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2000)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = phrases.top_collocations(docs, top=60, max_words=max_words, group_suffixes=group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, max_words, 10, 60))


def test_no_texts_have_no_collocations(spark):
    docs = spark.createDataFrame([("en", None), (None, "one two")], "lang string, text string")
    assert phrases.top_collocations(docs).count() == 0
    assert phrases.top_collocations(docs.limit(0)).count() == 0
