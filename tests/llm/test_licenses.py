"""License notices against plain word comparison and plain edit distance."""

import re

import numpy as np
from pyspark.sql import functions as F

from outlierscope.llm import licenses
from outlierscope.llm.licenses import NOTICES, PHRASES, Notice


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_labels(words, notices):
    """Labels of notices that some run of words is near enough to."""
    found = set()
    for notice in notices:
        size = notice.words.count(" ") + 1
        runs = {" ".join(words[i:i + n]) for n in range(max(1, size - 2), size + 3) for i in range(len(words) - n + 1)}
        if any(abs(len(r) - len(notice.words)) <= notice.edits and edit_distance(r, notice.words) <= notice.edits for r in runs):
            found.add(notice.label)
    return found


def test_edited_notices_match_edit_distance():
    """Made-up texts: notices with random edits, near and beyond their bounds, between other words."""
    r = np.random.default_rng(5)
    search = licenses.NoticeSearch(NOTICES)
    some = near = 0
    for _ in range(400):
        notice = NOTICES[r.integers(len(NOTICES))]
        text = list(notice.words)
        for _ in range(r.integers(notice.edits + 3)):
            at = r.integers(len(text))
            text[at:at + r.integers(2)] = r.choice(list("abcdelinsé "), r.integers(2))
        words = " ".join([*r.choice(["the", "license", "public", "by"], 3), "".join(text), *r.choice(["gnu", "a", "mit"], 2)]).split()
        want = plain_labels(words, NOTICES)
        assert {f.label for f in search.search(" ".join(words))} == want, " ".join(words)
        some, near = some + bool(want), near + (not want)
    assert some > 200 and near > 20


def test_spans_name_the_words_of_each_place():
    search = licenses.NoticeSearch([Notice("x", "all rights reserved", 2)])
    found = search.search("é all rights reserved all right reserved all rights deserved by all rights")
    assert [f[:4] for f in found] == [("x", 1, 3, 0), ("x", 4, 6, 1), ("x", 7, 9, 1)]


def test_phrases_match_plain_comparison(spark):
    """Made-up texts: null, empty, repeated and long ones, phrases that touch, and a column named like a result."""
    texts = [None, "", " .,- ", "CC-BY, cc by CC BY-SA", "MIT\nLicense!MIT license", "smit license", "Apache  License x", "apache license é",
             "GNU general\tpublic license apache license", "cc " * 5000 + "by " + "mit license " * 3000, "licensed under the apach licence"]
    rows = [*enumerate(texts), (None, "cc by"), (4, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("labels", F.lit(1)).repartition(3)
    want = []
    for doc, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [p[0] for p in places], ",".join(sorted({p[1] for p in places}))
        want.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    got = licenses.license_notices(docs).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted([tuple(r)[:6] for r in got], key=key) == sorted(want, key=key)
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)
    assert {r["labels"]: round(r["score"], 2) for r in got if r["doc_id"] == 10} == {"apache": 0.94}
    assert licenses.license_notices(docs.limit(0)).count() == 0
