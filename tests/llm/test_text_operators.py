"""The text operators against brute force, exact round trips and held-out labels, on small rows with odd ones among them."""

import base64
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from outlierscope.llm import (components, decontamination, html_text, language, near_duplicates, packing, sharding, token_counts,
                              token_files, toxicity, vector_search)
from outlierscope.session import fresh_dir

ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (4, " \n\t "), (5, "a  b\n c ½ <|endoftext|> don't 日本"), (None, "no id"),
       (6, "word " * 30000), (7, "Ünï çödé 12.5 kg"), (8, "12 34 !!"), (9, "word " * 30000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, repeated, very long, and columns whose names operators add themselves."""
    return (spark.createDataFrame(ODD, "doc_id long, text string").withColumn("shard", F.lit("x"))
            .withColumn("score", F.lit(1)).withColumn("length", F.lit(None).cast("int")).repartition(3))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids + [2]


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0]))


def test_shards_hold_every_row_once_without_gaps(spark, odd):
    for docs in (odd, odd.limit(0)):
        folder = fresh_dir(spark, "test-shards")
        sharding.write_shards(docs, folder, shards=3, bucket_bytes=50_000)
        rows = sharding.with_slots(sharding.read_shards(spark, folder, docs.schema)).collect()
        assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(map(tuple, docs.select("doc_id", "text").collect()))
        for shard in range(3):
            slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert slots == list(range(len(slots)))


def test_a_further_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 20000)
    for n in (1, 7, 16):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert ((old == new) | (new == n)).all()
        assert np.bincount(new).min() > 0.8 * len(keys) / (n + 1)


def brute_force_groups(docs, words, percent):
    sets = {}
    for doc, text in docs:
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_near_duplicates_match_brute_force(spark):
    r = np.random.default_rng(1)
    vocabulary = [f"W{i}" for i in range(300)]
    docs = [(100, None), (101, ""), (102, "w1"), (103, "W1"), (104, "w1 w2")]
    for group in range(6):
        text = list(r.choice(vocabulary, 60 + 40 * group))
        for _ in range(9):
            docs.append((len(docs), " ".join(text)))
            text[r.integers(len(text))] = "changed"
    sets, root = brute_force_groups(docs, 3, 85)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = near_duplicates.near_duplicates(table, words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), root[d]) for d in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("rows", [1, 5])
def test_large_candidate_groups_are_compared_in_blocks(spark, monkeypatch, rows):
    """With one register to a band, groups hold many sets that are not similar."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "SHARED", 2)
    r = np.random.default_rng(10)
    text = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join([*text[:i], f"x{i}", *text[i + 1:]])) for i in range(40)]
    docs += [(100 + i, " ".join([*text[:end], *(f"y{i // 3}-{j}" for j in range(200 - end))]))
             for i, end in enumerate(r.integers(60, 190, 40))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = near_duplicates.near_duplicates(table, rows=rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force_groups(docs, 5, 80)[1]


def test_one_row_of_each_group_stays(spark, odd):
    kept = by_id(near_duplicates.one_of_each_group(odd).collect())
    assert [r["doc_id"] for r in kept] == [None, 1, 2, 3, 4, 5, 6, 7, 8]
    assert near_duplicates.one_of_each_group(odd.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    r = np.random.default_rng(2)
    errors = []
    for n in (2, 40, 500):
        for _ in range(40):
            pool = r.integers(0, 2**63, 2 * n).astype(np.uint64)
            a, b = pool[:n + n // 2], pool[n // 2:]
            true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            errors.append((near_duplicates.super_minhash(a, 100) == near_duplicates.super_minhash(b, 100)).mean() - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_misspelled_terms_match_within_their_edits():
    matcher = toxicity.TermMatcher(["blarg", "grumbly", "snorfwaggle"])
    words = {"blarg": 1, "blorg": 2, "blarrg": 2, "blorgg": 0, "grumbly": 1, "grambly": 2, "grumby": 2, "grumblly": 2, "gramby": 0,
             "snorfwagl": 2, "snarfwagle": 2, "snarfwogl": 0, "": 0, "grumb": 0}
    assert {w: matcher.match(w) for w in words} == words


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_edit_distances_also_when_states_are_made_anew(monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_HELD", 2000)
    r = np.random.default_rng(17)
    terms = ["".join(r.choice(list("abcd"), r.integers(3, 13))) for _ in range(40)]
    matcher, most = toxicity.TermMatcher(terms), 0
    for i in range(1500):
        word = list(terms[r.integers(40)])
        for _ in range(r.integers(0, 4)):
            at = int(r.integers(len(word) + 1))
            word[at:at + int(r.integers(2))] = r.choice(list("abcde"), r.integers(2))
        word = "".join(word)
        want = 1 if word in terms else 2 if any(_edits(word, t) <= toxicity.edits_allowed(t) for t in terms) else 0
        assert matcher.match(word) == want, word
        most = max(most, matcher.held)
    assert 2000 < most < 4000


def test_components_of_a_node_with_very_many_links(spark):
    star = spark.range(1, 3001).selectExpr("id * 2 a", "7L b")
    chain = spark.range(50).selectExpr("10001 + id * 2 a", "10003 + id * 2 b")
    found = components.connected_components(star.union(chain).union(spark.sql("select 5L, 5L")))
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {7: 2, **{i * 2: 2 for i in range(1, 3001)}, **{10001 + i * 2: 10001 for i in range(51)}}
    assert found.count() == len(got)


def test_short_terms_match_misspelled_but_not_as_ordinary_words(spark):
    """The insults and the labels are invented."""
    r = np.random.default_rng(13)
    plain = ["blare", *(f"plain{i}" for i in range(300))]
    docs = []
    for i in range(300):
        words = [*r.choice(plain, 30), "blare"]
        if i % 3 == 0:
            for term in r.choice(["blarg", "zog", "bl4rg", "blarg###"], r.integers(1, 4)):
                words.insert(r.integers(30), str(term))
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(table, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int"))
    assert {"blarg", "zog"} <= set(model["terms"]) and "blare" in model["ordinary"]
    said = [(1, "you bl0rg there"), (2, "you $blarg$$$ &zog% there"), (3, "blare blare and blare"), (4, "")]
    got = toxicity.score_toxicity(spark.createDataFrame(said, table.schema), model).collect()
    assert {r["doc_id"]: r["predicted"] for r in got} == {1: 1, 2: 1, 3: 0, 4: 0}


def test_toxicity_of_held_out_documents(spark, odd):
    """The insults and the labels are invented."""
    r = np.random.default_rng(3)
    plain = [f"plain{i}" for i in range(400)]
    docs, labels = [], []
    for i in range(400):
        words = list(r.choice(plain, 40))
        if i % 3 == 0:
            for term in r.choice(["grumbly", "snorfwaggle", "blarg"], 2):
                words.insert(r.integers(40), str(term))
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(table, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    assert set(model["terms"]) == {"grumbly", "snorfwaggle", "blarg"}
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table, model).collect()}
    assert all(got[i] == y for i, y in labels)
    said = spark.createDataFrame([(1, "they called it «grumbly blarg» once"), (2, "you grumbly blarg once")], table.schema)
    quoted, direct = (r["score"] for r in by_id(toxicity.score_toxicity(said, model).collect()))
    assert quoted < 0.5 < direct
    assert toxicity.score_toxicity(odd, model).where("predicted = 0").count() == len(ODD)
    assert toxicity.without_toxic(odd, model).columns == odd.columns
    assert toxicity.without_toxic(odd.limit(0), model).count() == 0


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p > a {}</style><script>var t = "</p>";</script></head>
    <body class="page-comments"><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, really.</div>
    <div id=wrap><article><h1>A &amp; B</h1><p>First   sentence, with <b>bold</b> words.<br>And more of it.
    <p>Second&nbsp;one &lt;here&gt;, which goes on, and on.<ul><li>point</ul><form>Sign up <input></form></article>
    <div class="comments"><p>A reader, who writes a long comment, with many marks: one, two, three.</p></div></div>
    <aside>Other</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == (
        "A & B\nFirst sentence, with bold words. And more of it.\nSecond one <here>, which goes on, and on.\npoint")
    assert [html_text.main_text(p) for p in (None, "", "<p>", "plain", "<a <b", "<!-- x", "a &lt; b")] == [
        "", "", "", "plain", "<a <b", "", "a < b"]


def test_all_sections_of_an_article_stay():
    long, short = "<p>" + "A long sentence, with commas, that goes on. " * 20, "<p>" + "A shorter one, here. " * 4
    whole = html_text.main_text("".join(["<p>Title", long, short])).splitlines()
    menu = "<div><a href=/>Home</a></div>"
    for page in (f"<article><h2>Title</h2><section>{long}</section><section>{short}</section></article>",
                 f"<article><section><h1>Title</h1>{long}</section><section>{short}</section></article>",
                 f"<main class='has-sidebar'><h1>Title</h1>{long}{short}</main>",
                 f"<article class='comments-open'><h1>Title</h1>{long}{short}</article>",
                 f"<div class='content sidebar'><h1>Title</h1>{long}{short}</div>",
                 f"<div><h2>Title</h2><div>{long}</div><div>{short}</div></div>"):
        assert html_text.main_text(f"<body>{menu}{page}{menu}</body>").splitlines() == whole, page
    for name in ("comment-list", "user-comments", "ad-slot", "cookie-banner", "related_posts"):
        part = f"<div class='{name}'><p>Someone else says this, and it is no part of the article.</div>"
        assert html_text.main_text(f"<article class='entry'><div class='entry-header'><h1>Title</h1></div>{long}{part}{short}</article>").splitlines() == whole
    advert = "<div class=ad>Buy this, it is long. And good.</div>"
    assert html_text.main_text(f"{advert}<article><h1>Title</h1></article>") == "Title"
    assert html_text.main_text("<p>Before <span class=share>Share <span>it</span> now</span> after.") == "Before\nafter."


def test_extracted_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (2, "u", "<p>é", 6)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in by_id(html_text.extract_text(pages).collect())] == [(1, None, "", 0), (2, "u", "é", 1)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    r = np.random.default_rng(4)
    points = r.normal(0, 1, (3000, 16)) + r.normal(0, 2, (20, 16))[r.integers(0, 20, 3000)]
    points[:400] = points[0]  # equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (9006, [])]
    table = vector_search.usable_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    assert table.count() == 3000
    got = {}
    for row in vector_search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        got.setdefault(row["query_id"], {})[row["rank"]] = (row["vec_id"], row["score"])
    found = 0
    for query in range(0, 3000, 50):
        score = np.sqrt(((points - points[query])**2).sum(1))
        score[query] = np.inf
        best = np.lexsort((np.arange(3000), score))[:10]
        assert sorted(got[query]) == list(range(1, 11))
        found += len({v for v, _ in got[query].values()} & set(best.tolist()))
        assert all(s == score[v] for v, s in got[query].values())
    assert found >= 0.9 * 600
    few = table.where("vec_id < 4")
    assert vector_search.nearest_neighbours(few, few).count() == 12
    assert vector_search.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_isolated_vectors_find_as_many_neighbours_as_others(spark):
    """Far points and a far group of copies are centroids of their own, whose lists hold too few vectors."""
    r = np.random.default_rng(11)
    points = r.normal(0, 1, (3000, 8))
    points[:6] = 1000 * np.eye(8)[:6]
    points[6:10] = -1000
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = vector_search.nearest_neighbours(table, table.where("vec_id < 12"), 10).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(12), 10)


def test_recall_with_many_more_lists_than_probes():
    """Vectors without clusters, which are the hardest."""
    points = np.random.default_rng(12).normal(0, 1, (40000, 32))
    centres = vector_search.fit_centroids(points[:10000], 1000, rounds=3)
    nearest = np.concatenate([vector_search._squared(part, centres).argmin(1) for part in np.array_split(points, 40)])
    row, lists, _ = vector_search.lists_to_read(points[:100], centres, np.bincount(nearest, minlength=1000), 10)
    read, stored = np.zeros((100, 1000), bool), np.zeros((40000, 1000), bool)
    read[row, lists] = True
    best = np.argsort(vector_search._squared(points[:100], points), 1)[:, 1:11]
    wanted = np.unique(best)
    row, lists, _ = vector_search._lists_to_store(points[wanted], centres, vector_search.link_centroids(centres))
    stored[wanted[row], lists] = True
    assert (read[:, None] & stored[best]).any(2).mean() >= 0.93 and read.mean() < 0.15


def test_token_files_round_trip(spark, odd, library):
    folder = fresh_dir(spark, "test-tokens")
    token_files.write_token_files(odd, folder, shard_ids=20000)
    got = token_files.read_documents(spark, folder).join(token_files.shard_starts(spark, folder), ["part", "shard"])
    got = sorted(got.collect(), key=lambda r: r["shard_start"] + r["start"])
    want = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc, text) in zip(got, want, strict=True):
        ids = np.array(ids_of(library, text), "<u4")
        assert (row["doc_id"], row["shard_start"] + row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert bytes(row["ids"]) == ids.tobytes() and row["ids_crc32"] == zlib.crc32(ids)
        start += len(ids)
    assert token_files.count_token(spark, folder, 2).agg(F.sum("n")).first()[0] == len(ODD)


def test_wavelet_matrix_supports_access_count_and_select():
    ids = np.random.default_rng(5).integers(0, 50000, 3000).astype(np.uint32)
    ids[::5] = 77
    matrix = token_files.WaveletMatrix.from_ids(ids)
    assert (matrix.ids() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, 3000, 41))
    places = np.flatnonzero(ids == 77)
    assert matrix.count(77) == len(places) and matrix.count(77, 1000) == (ids[:1000] == 77).sum() and matrix.count(70000) == 0
    assert [matrix.select(77, k) for k in (0, 99, len(places) - 1)] == [places[0], places[99], places[-1]]


def test_gradient_of_the_network():
    net = {k: v.astype(np.float64) for k, v in language.new_network(3, hidden=4).items()}
    seq, label = np.random.default_rng(6).integers(0, 9, (5, 7)), np.arange(7) % 3

    def loss():
        return -language.label_bytes(net, seq)[0][:, np.arange(7), label].mean()

    grad = language.gradient(net, seq, label)
    for name, value in net.items():
        place = np.unravel_index(np.abs(grad[name]).argmax(), value.shape)
        value[place] += 1e-3
        above = loss()
        value[place] -= 2e-3
        below = loss()
        value[place] += 1e-3
        assert grad[name][place] == pytest.approx((above - below) / 2e-3, rel=0.05)


def test_language_of_held_out_documents(spark, odd):
    """The languages are invented."""
    r = np.random.default_rng(7)
    sounds = {"aa": ["ka", "lu", "mi", "to"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "ño", "es", "ué"]}
    rows = [(i, " ".join("".join(r.choice(sounds[lang], 3)) for _ in range(20)), lang)
            for i, lang in enumerate(list(sounds) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 120"))
    got = language.predict_languages(table, model).join(table, "doc_id")
    assert got.where("lang_pred = lang").count() >= 0.95 * len(rows)
    none = {r["doc_id"] for r in language.predict_languages(odd, model).where("lang_pred = 'und'").collect()}
    assert none == {1, 2, 4, 8}
    assert language.with_known_language(odd, model).count() == len(ODD) - 4
    assert language.predict_languages(odd, language.fit_languages(table.limit(0))).where("lang_pred = 'und'").count() == len(ODD)


def test_text_in_no_learned_language_is_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    learned = language.fold(F.col("doc_id"), 4) != 2
    model = language.fit_languages(docs.where(learned), others=True)
    held_out = docs.where(~learned & F.col("text").rlike(r"\p{L}"))
    assert language.with_known_language(held_out, model).count() >= 0.98 * held_out.count()
    r = np.random.default_rng(1)
    # made up: one letter, encoded data, shuffled letters, and languages that the model has not seen
    other = ["x" * 3000, base64.b64encode(r.bytes(3000)).decode(), r.bytes(500).hex(), "日本語の文章はこのように書かれています。", "Русский язык",
             " ".join("".join(r.permutation(list("wherever" + w))) for w in "these words may once have been".split()),
             "Suomen kieli on uralilaisten kielten itämerensuomalaiseen ryhmään kuuluva kieli"]
    assert language.with_known_language(spark.createDataFrame([(i, t) for i, t in enumerate(other)], "id int, text string"), model).count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf0001):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").collect()}
    packed = corpus_pipeline.run(spark, sf0001).collect()
    kept = {r["doc_id"] for r in packed}
    texts = [docs[d]["text"] for d in kept]
    assert len(set(texts)) == len(texts) and 0.7 * len({r["text"] for r in docs.values()}) < len(kept) < len(docs)
    assert len(kept & toxic) < 0.5 * len(toxic) + 1
    sizes = Counter()
    for r in packed:
        sizes[r["sequence_id"]] += r["length"]
    assert max(sizes.values()) <= 1024


def test_recounted_tokens_equal_a_full_count(spark, odd, library):
    r = np.random.default_rng(8)
    docs = [(d, t) for d, t in ODD if d not in (None, 3)] + [
        (20 + i, " ".join(r.choice(["it's", "x\n", "", "word", "12", "--", "é"], 400))) for i in range(30)]
    edits = [(d, int(r.integers(0, len(t or "") + 3)), int(r.integers(0, 9)), str(r.choice(["", " ", "'s", "a b", "\n "])))
             for d, t in docs]
    edits += [(d, 0, 0, "first ") for d, s, *_ in edits if s > 0]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = token_counts.recount_tokens(table, token_counts.count_tokens(table),
                                      spark.createDataFrame(edits, "doc_id long, start int, removed int, inserted string"))
    got = {r["doc_id"]: (r["n_before"], r["n_tokens"]) for r in got.collect()}
    for doc, text in docs:
        new = text = text or ""
        for _, start, removed, inserted in sorted((e for e in edits if e[0] == doc), key=lambda e: -e[1]):
            start = min(start, len(text))
            new = new[:start] + inserted + new[start + removed:] if start < len(text) else new + inserted
        assert got[doc] == (len(ids_of(library, text)) - 1, len(ids_of(library, new)) - 1), doc


def test_packing_places_every_piece(spark, odd, library):
    rows = packing.packed_sequences(odd).collect()
    pieces = Counter()
    for doc, text in ODD:
        ids = np.array(ids_of(library, text), "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        pieces.update((doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == pieces
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024 and len(filled) <= -(-sum(filled.values()) // 1024) + 1
    assert packing.packed_sequences(odd.limit(0)).count() == 0


def test_packing_solution_is_near_its_bound():
    lengths = np.clip(np.random.default_rng(9).lognormal(5.5, 1.2, 30000), 1, 1024).astype(int)
    solution = packing.solve_packing(np.bincount(lengths, minlength=1025))
    placed = Counter()
    for pattern, times in solution:
        assert sum(n * k for n, k in pattern.items()) <= 1024
        placed.update({n: k * times for n, k in pattern.items()})
    assert placed == Counter(lengths.tolist())
    assert sum(times for _, times in solution) <= 1.005 * lengths.sum() / 1024


@pytest.mark.parametrize("lengths", [(171, 342, 511), (147, 366, 511)])
def test_packing_finds_patterns_without_free_room(lengths):
    counts = np.zeros(1025, np.int64)
    counts[list(lengths)] = 1000
    assert sum(times for _, times in packing.solve_packing(counts)) <= 1010


def test_packing_fills_the_room_beside_a_very_common_length():
    counts = np.zeros(1025, np.int64)
    counts[101:401], counts[600] = 16, 2400
    solution = packing.solve_packing(counts)
    placed = Counter()
    for pattern, times in solution:
        assert sum(n * k for n, k in pattern.items()) <= 1024
        placed.update({n: k * times for n, k in pattern.items()})
    assert placed == Counter({n: int(c) for n, c in enumerate(counts) if c})
    assert sum(times for _, times in solution) <= 1.05 * (counts * np.arange(1025)).sum() / 1024


def test_benchmark_items_are_found_with_other_values(spark, odd):
    """The questions are invented."""
    item = "Anna has 12 apples and gives 5 kg of them to Ben so how many apples are left when 12 apples rot?"
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    docs = [(1, f"Intro text. {item} More."), (2, item.replace("12", "31").replace("5", "7").replace("Ben", "Tom")),
            (3, item.replace("has 12", "has 8")[:40]), (4, "Something else that has nothing to do with it at all."), (5, None)]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 1), (1, 4), (2, 1), (2, 4)}
    assert decontamination.contaminated(odd, items).count() == 0
    assert decontamination.without_contaminated(odd, items.limit(0)).count() == len(ODD)


def test_changed_numbers_and_names_are_found_wherever_they_stand(spark):
    """The questions are invented."""
    item = "Natalia saves 1,200 dollars for a trip. Natalia then pays 2.5 percent of it to the bank, and how much is left for her?"
    items = spark.createDataFrame([(1, item), (2, "Count the clips"), (3, "left")], "item_id long, text string")
    docs = [(1, item), (2, item.replace("1,200", "900")), (3, item.replace("Natalia", "Julia").replace("2.5", "3")), (4, item.replace("Natalia", "Julia", 1)),
            (5, "Now count the clips."), (6, "Count all the clips"), (7, ""), (8, "Left? Gone.")]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (2, 1), (3, 1), (1, 3), (2, 3), (3, 3), (4, 3)}


def test_values_must_fit_within_each_occurrence(spark):
    """The questions are invented."""
    apples = "Anna has 12 apples and gives 5 kg of them to Ben so how many apples are left when 12 apples rot?"
    weights = "add 12 kg to 15 lb then take 3 oz from 7 mg and say what is left"
    other = weights.replace("12", "21").replace("15", "51").replace("3", "33").replace("7", "77")
    items = spark.createDataFrame([(1, apples), (2, weights), (3, "plain words without any value in them at all")],
                                  "item_id long, text string")
    docs = [(1, apples.replace("when 12", "when 9")), (2, f"{weights}. {other}"), (3, apples.replace("12", "9")),
            (4, apples.replace("left when 12", "just left when 9")), (5, "Here: plain words without any value in them at all"),
            (6, weights.replace("kg", "g"))]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items, coverage=0.6)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(2, 2), (3, 1), (5, 3), (6, 2)}
