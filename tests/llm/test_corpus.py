"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import fingerprints, language, lattice, mixing, phrases, quality, sharding, simhash, tokens, urls, warc
from fleetlens.llm.components import connected_components
from fleetlens.sources.literals import rows_frame

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [None, "", "a", "A b", " Two\twords ", "one two three four", "Été à la plage. Oui.\nNon, merci.", "x " * 3000, "one two three four", "\n\n"]


def docs_frame(spark, texts=TEXTS, extra=()):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    # a repeated row, and columns named like those that operators make
    frame = rows_frame(spark, [*rows, rows[-1]] if rows else [], DOCS)
    return frame.withColumns({"shard": F.lit("x"), "kept": F.lit(1), "word": F.lit("w"), "size": F.lit("s")})


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def groups(labels):
    found = defaultdict(set)
    for k, v in labels.items():
        found[v].add(k)
    return {frozenset(s) for s in found.values()}


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(spark, dims, bits):
    grid = spark.range((1 << bits) ** dims)
    cells = [F.shiftright("id", bits * i).bitwiseAND((1 << bits) - 1).cast("int") for i in range(dims)]
    path = sorted((r[0], r[1:]) for r in grid.select(sharding.hilbert_index(cells, bits), *cells).collect())
    assert [i for i, _ in path] == list(range(len(path)))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for (_, p), (_, q) in zip(path, path[1:]))


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_hilbert_shards_are_even_and_gapless(spark, texts):
    docs = docs_frame(spark, texts)
    rows = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert not rows or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_merkle_roots_and_edits(spark):
    text = "\n".join(f"Line {i}, first part. Second part." for i in range(40))
    edited = text.replace("Line 7,", "Line seven,")
    frame = rows_frame(spark, [(text, edited), (None, ""), ("a b", "a  b"), (text, text)], "a string, b string")
    a, b = fingerprints.merkle_tree(F.col("a")), fingerprints.merkle_tree(F.col("b"))
    x = frame.select(a.alias("a"), b.alias("b")).select(
        (F.col("a.root") == F.col("b.root")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.edits(F.col("a"), F.col("b")).alias("edits"))
    first, empty, spaces, same = x.collect()
    assert (first.same, first.edits) == (False, [(7, 1, 1)]) and 0.9 < first.near < 1
    assert (empty.same, empty.near, empty.edits) == (True, 1.0, [])
    assert not spaces.same and (same.same, same.near) == (True, 1.0)


def test_edits_name_moved_inserted_and_repeated_paragraphs(spark):
    lines = [f"Line {i}." for i in range(60)]
    cases = [
        ([*lines[:20], lines[21], lines[20], *lines[22:]], [(20, 1, 1), (21, 1, 1)]),
        ([*lines[:30], "New.", *lines[30:]], [(30, 0, 1)]),
        ([*lines[:41], *lines[40:]], [(41, 0, 1)]),
        ([*lines[:5], *lines[6:]], [(5, 1, 0)]),
    ]
    texts = [("\n".join(lines), "\n".join(b)) for b, _ in cases]
    rng = np.random.default_rng(7)
    for _ in range(150):
        a = [str(i) for i in rng.integers(0, 12, rng.integers(1, 50))]
        b = list(a)
        for _ in range(rng.integers(0, 4)):
            at = int(rng.integers(0, len(b) + 1))
            b[at : at + int(rng.integers(0, 3))] = [str(i) for i in rng.integers(0, 12, rng.integers(0, 3))]
        texts.append(("\n".join(a), "\n".join(b)))
    a, b = fingerprints.merkle_tree(F.col("a")), fingerprints.merkle_tree(F.col("b"))
    trees = rows_frame(spark, texts, "a string, b string").select("a", "b", a.alias("x"), b.alias("y"))
    got = {(r.a, r.b): [tuple(e) for e in r.edits] for r in trees.select("a", "b", fingerprints.edits(F.col("x"), F.col("y")).alias("edits")).collect()}
    assert [got[t] for t in texts[:4]] == [e for _, e in cases]
    for (old, new), found in got.items():
        # each edit put in its place turns one text into the other
        own, other, made, at = re.split(r"(?<=\n)", old), re.split(r"(?<=\n)", new), [], 0
        for start, gone, put in found:
            made += own[at:start]
            made += other[len(made) : len(made) + put]
            at = start + gone
        assert made + own[at:] == other and (old == new) == (not found)


def test_merkle_leaves_in_text_without_marks(spark):
    rng = np.random.default_rng(8)
    spaced, blob = made_up(rng, "abcdefghij", 1200), made_up(rng, "abcdefghij0123", 1200).replace(" ", "")
    unspaced = "".join(chr(0x4E00 + int(i)) for i in rng.integers(0, 800, 4000))
    rows = [(t, t[: len(t) // 2] + t[: len(t) // 2][::-1]) for t in (spaced, blob, unspaced)]
    # text put in near the start moves no later piece where words choose the places
    rows += [(t, t[:50] + "new" + t[50:]) for t in (spaced, unspaced)]
    rows += [(t, t + "\n") for t in (spaced, unspaced, "x " * 3000)]
    a, b = (fingerprints.merkle_tree(F.col(c)) for c in "ab")
    x = rows_frame(spark, rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    got = x.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), (F.col("a.root") == F.col("b.root")).alias("same")).collect()
    assert all(0.4 < r.near < 0.6 for r in got[:3]) and all(r.near > 0.9 for r in got[3:5]) and not any(r.same for r in got)


def test_warc_round_trip(spark, scratch):
    rows = [(1, "http://a/é", "x" * 5000), (2, None, "x" * 5000), (3, "u", None), (4, "u", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n"),
            (5, "u\r\nv", "é" * 150_000 + "\r\n"), (6, "u", "\r\n\r\n"), (7, "u", "b" * 200_000), (7, "u", "b" * 200_000), (8, "u", "x" * 999), (9, "u", "x" * 999)]
    warc.write_archives(rows_frame(spark, rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)), scratch + "/w")
    got = sorted(tuple(r) for r in warc.read_records(spark, scratch + "/w").collect())
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        want.append((f"<urn:page:{i}>", "revisit" if i == 1 else "response", "<urn:page:2>" if i == 1 else None, len(data), hashlib.sha1(data).hexdigest(), True))
    assert [r for r in got if r[2]] + [r for r in got if not r[2]] == [r for r in want if r[2]] + sorted(r for r in want if not r[2])
    # no chunk is longer than asked for
    assert warc.read_chunks(spark, scratch + "/w").agg(F.max(F.octet_length("data"))).first()[0] <= warc.CHUNK


def test_url_decisions_follow_redirects(spark):
    link = '<link href="{}" rel=canonical>'
    pages = [(1, "http://bad.org/x", None), (2, "https://a.org/1?utm_source=q", link.format("http://b.org/2")), (3, "http://b.org/2", '<meta http-equiv="refresh" content="0; url=//bad.org/x.html">'),
             (4, "http://www.a.org/1/#top", ""), (5, None, ""), (6, "no host", ""), (7, "http://good.org/", link.format("http://bad.org/y")), (8, "http://bad.org", ""), (9, "http://c.org/z", link.format("http://d.org/")), (9, "http://c.org/z", "")]
    rules = rows_frame(spark, [("bad.org", "/", "block"), ("good.org", "/", "allow")], "rule_host string, rule_path string, verdict string")
    frame = rows_frame(spark, pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = sorted((r.page_id, r.rule or "", r.verdict) for r in urls.judge(frame, rules, urls.declared_links(frame)).collect())
    assert got == [(1, "bad.org/", "block"), (2, "", "block"), (3, "", "block"), (4, "", "block"), (5, "", "allow"), (6, "", "allow"), (7, "good.org/", "allow"), (8, "", "allow"), (9, "", "allow"), (9, "", "allow")]
    assert urls.judge(frame.limit(0), rules).count() == 0


def test_relative_links_and_pages_without_host(spark):
    link = '<link rel="canonical" href="{}">'
    wanted = {"page2.html": "http://a.org/x/page2.html", "../z/./q?r=http://b.org/": "http://a.org/z/q?r=http://b.org/", "?p=2": "http://a.org/x/y?p=2",
              "/top": "http://a.org/top", "../../..": "http://a.org/", "//b.org/c": "http://b.org/c", "https://b.org/d": "https://b.org/d", "mailto:me": None}
    pages = [(i, "http://a.org/x/y?k=1", link.format(t)) for i, t in enumerate(wanted)]
    got = {r.target for r in urls.declared_links(rows_frame(spark, pages, "page_id long, url string, html string")).collect()}
    assert got == set(wanted.values()) - {None}
    # pages without a host share no verdict
    pages = [(1, "one", link.format("http://bad.org/")), (2, "two", link.format("http://fine.org/")), (3, "http://fine.org/", ""), (4, "http://c.org/d/e", link.format("f")), (5, "http://c.org/d/f", link.format("http://bad.org/"))]
    frame = rows_frame(spark, pages, "page_id long, url string, html string")
    rules = rows_frame(spark, [("bad.org", "/", "block")], "rule_host string, rule_path string, verdict string")
    links = rows_frame(spark, [("one", "http://bad.org/"), ("two", "http://fine.org/")], "source string, target string")
    got = {r.page_id: r.verdict for r in urls.judge(frame, rules, urls.declared_links(frame).union(links)).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block"}


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 200 + i) for i in range(300)] + [(int(a), int(b)) for a, b in rng.integers(1000, 1200, (80, 2))] + [(5, 5), (None, 3)]
    root = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in root:
        for a, b in edges:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(rows_frame(spark, edges, "u long, v long")).collect()
    assert {r.node: r.component for r in got if r.node != r.component} == {n: c for n, c in root.items() if n != c}


def test_simhash_matches_definition():
    def slow(text):
        w = spaced_words(text)
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        bits = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in bits) > len(bits))

    assert simhash.fingerprint_texts(*tokens.flat(pa.array(TEXTS))).tolist() == [slow(t) for t in TEXTS]


@pytest.mark.parametrize("blocks", [4, 5])
def test_near_fingerprints_match_all_pairs(spark, blocks):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    near = [base]
    for _ in range(5):
        near.append(near[-1] ^ (np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)))
    # one crowded group: all values of eleven bits
    v = np.unique(np.concatenate([*near, base[0] ^ np.arange(2048, dtype=np.uint64)]))
    a, b = np.nonzero(np.bitwise_count(v[:, None] ^ v[None]) <= 3)
    want = groups(dict(enumerate(simhash.star_roots(len(v), a, b).tolist())))
    frame = spark.createDataFrame([(int(x),) for x in v.view(np.int64)], "fingerprint long")
    links = simhash.near_links(frame, 3, blocks).toPandas()
    at = {int(x): i for i, x in enumerate(v.view(np.int64))}
    u, w = (np.array([at[x] for x in links[c]], dtype=int) for c in "uv")
    assert (np.bitwise_count(v[u] ^ v[w]) <= 64).all()
    assert groups(dict(enumerate(simhash.star_roots(len(v), u, w).tolist()))) == want


def test_phrases_and_near_terms(spark):
    items = ["one two three four", "Plage oui NON", None, "", "absent words here", "one two three four"]
    texts = [*TEXTS, "zero one two three, FOUR five one two three four", "non! la plage: oui", "four three two one"]
    index = phrases.build_index(docs_frame(spark, texts))
    frame = rows_frame(spark, [(i % 5, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrases.overlap_report(index, phrases.search(index, frame, size=3)).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for k, item in enumerate(items):
            t = words(item)
            for s in range(max(1, len(t) - 2) if t else 0):
                window = t[s : s + 3]
                for j in range(len(w) - len(window) + 1):
                    if w[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        found.add(str(k % 5))
        assert got[i] == (len(w), len(hit), sorted(found))
    near = {(r["item"], r.start, r.end) for r in phrases.search(index, frame, size=3, reach=3).collect()}
    assert (1, 0, 4) in near and (0, 0, 4) in near
    assert phrases.overlap_report(index, phrases.search(index, frame.limit(0))).agg(F.sum("n_hit")).first()[0] == 0


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, s, int(n)) for i, (s, n) in enumerate(zip(rng.choice(["a", "b", "c", "d", None], 500, p=[0.6, 0.2, 0.1, 0.05, 0.05]), rng.integers(0, 400, 500)))]
    got = mixing.mix(rows_frame(spark, rows, "doc_id long, source string, size long")).toPandas()
    again = mixing.mix(rows_frame(spark, rows[::-1], "doc_id long, source string, size long")).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total, weights = by["size"].sum(), dict(zip(by.index, (5, 2, 1, 5, 2)))
    # targets by repeated sharing
    open_, left, want = set(range(len(by))), float(total), [0.0] * len(by)
    sizes, w = by["size"].tolist(), list(weights.values())
    while over := [i for i in open_ if left * w[i] / sum(w[j] for j in open_) > 3 * sizes[i]]:
        for i in over:
            want[i] = 3.0 * sizes[i]
        open_ -= set(over)
        left = total - sum(want[i] for i in range(len(by)) if i not in open_)
    for i in open_:
        want[i] = left * w[i] / sum(w[j] for j in open_)
    assert np.allclose(by["target"], want) and (abs(by["taken"] - by["target"]) < 20).all()


def test_seats_go_to_highest_quotients(spark):
    sources = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.0), (None, 7.5)]
    got = {r.source: r.quota for r in mixing.apportion(rows_frame(spark, sources, "source string, target double"), 37).collect()}
    want = Counter({s: 0 for s, _ in sources})
    for _ in range(37):
        want[max((s for s in sources if s[1]), key=lambda s: s[1] / (2 * want[s[0]] + 1))[0]] += 1
    assert got == dict(want)


def test_lattice_sums_all_segmentations():
    model = lattice.read_vocabulary()
    scores = dict(zip(model.keys.tolist(), model.scores.tolist(), strict=True))
    words = ["the", "thnderful", "été", "z" * 40, "日本語"]
    data, offsets = tokens.flat(pa.array(words))
    got, expected = lattice.word_scores(model, data, offsets[:-1], offsets[1:], np.ones(len(words)))
    for word, score in zip(words, got, strict=True):
        text = np.frombuffer(b" " + word.encode(), np.uint8)
        ways = [1.0] + [0.0] * len(text)
        for k in range(1, len(text) + 1):
            for i in range(k):
                s = scores.get(int(tokens.hashes(text, np.array([i]), np.array([k]))[0]))
                ways[k] += ways[i] * math.exp(s) if s is not None else 0
        assert math.isclose(math.log(ways[-1]), score, rel_tol=1e-9)
    assert expected.sum() >= len(words)


def test_lattice_counts(spark):
    docs = docs_frame(spark)
    got = {r.doc_id: r for r in lattice.score_texts(docs, F.col("doc_id") % 2 == 1).collect()}
    rows = [r for r in docs.collect()]
    learned = [spaced_words(r.text) for r in rows if r.doc_id % 2]
    counts = Counter(w for t in learned for w in t)
    total, kinds = sum(counts.values()) + len(learned), len(counts) + 1
    for r in rows:
        words = spaced_words(r.text)
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (kinds + 1))) for c in [*(counts[w] for w in words), len(learned)])
        x = got[r.doc_id]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(words) + 1, 1 + sum(w in counts for w in words), total)
        assert math.isclose(x.base_score, base, rel_tol=1e-9) and x.score < 0


def made_up(rng, letters, n):
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    kinds = {"aa": "abcdefg", "bb": "efghijk", "cc": "nopqéèà"}
    rows = [(i, made_up(rng, kinds[k], 30), k, "s", 1) for i, k in enumerate(list(kinds) * 60)] + [(900, None, "aa", "s", 1), (901, "12 !?", "bb", "s", 1)]
    docs = rows_frame(spark, rows, DOCS)
    got = {r.doc_id: r for r in language.identify(docs, language.fit(docs, F.col("doc_id") % 4 != 0)).collect()}
    held = [(got[i].lang_pred, k) for i, _, k, *_ in rows[:180] if i % 4 == 0]
    assert sum(a == b for a, b in held) / len(held) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    none = language.identify(docs, language.fit(docs.limit(0), F.lit(True))).select("lang_pred").distinct().collect()
    assert [r[0] for r in none] == ["und"]


def test_resampling_keeps_text_like_the_target(spark):
    rng = np.random.default_rng(4)
    rows = [(i, made_up(rng, "abcdefgh" if i % 4 else "$%&*#!", 40), "en", "s", 1) for i in range(200)] + [(500, None, "en", "s", 0)]
    labels = rows_frame(spark, [(i, int(i % 4 > 0), 0) for i in range(0, 200, 3)], "doc_id long, quality int, toxic int")
    docs = rows_frame(spark, rows, DOCS)
    got = {r.doc_id: r.kept for r in quality.classify(docs, labels).collect()}
    assert sum(got[i] for i in range(200) if i % 4) >= 145 and sum(got[i] for i in range(0, 200, 4)) <= 5 and not got[500]
    assert quality.classify(docs.limit(0), labels).count() == 0


def test_every_good_document_is_target_text(spark, monkeypatch):
    seen, fit = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda docs, target: seen.append(docs.where(target).count()) or fit(docs, target))
    docs = spark.range(20_600).select(F.col("id").alias("doc_id"), F.concat(F.lit("some good words "), "id").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    assert quality.classify(docs, labels).where("kept").count() >= 0.99 * 20_500 and seen == [20_500]


def test_no_text_is_scored_by_a_model_that_learned_it(spark):
    rng = np.random.default_rng(8)
    docs = rows_frame(spark, [(i, made_up(rng, "abcdefgh", 40), "en", "s", 1) for i in range(40)] + [(99, "$%&* #!$% " * 30, "en", "s", 1)], DOCS)
    ratios = quality.log_ratios(docs, F.lit(True))
    weights = {r.doc_id: r.log_weight for r in quality.importance(docs, ratios, ["doc_id"]).collect()}
    assert weights[99] < 3 * min(w for i, w in weights.items() if i != 99)


def test_a_few_insults_in_a_long_good_text_count(spark):
    rng = np.random.default_rng(6)
    # made-up words stand for insults
    texts = [made_up(rng, "abcdefgh", 300) + (" zqxjvk wyzzqk " if i % 5 == 0 else " ") + made_up(rng, "abcdefgh", 300) for i in range(600)]
    docs = rows_frame(spark, [(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)
    labels = rows_frame(spark, [(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.classify(docs, labels).collect()}
    unlabelled = range(300, 600)
    assert sum(got[i] for i in unlabelled if i % 5) >= 0.97 * 240 and sum(got[i] for i in unlabelled if i % 5 == 0) <= 6


def test_pipeline_stages_on_odd_and_empty_tables(spark, scratch):
    benchmark, labels = rows_frame(spark, [(1, "one two three four")], "item_id long, text string"), rows_frame(spark, [(3, 1, 0), (2, 1, None)], "doc_id long, quality int, toxic int")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for docs in (docs_frame(spark), docs_frame(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch).columns == corpus_pipeline.COLUMNS
            stage(spark, docs, scratch).collect()
        assert corpus_pipeline.cut_shards(spark, docs, scratch).count() == docs.count()
    kept = {r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs_frame(spark), scratch).collect()}
    assert kept == {i for i, t in enumerate(TEXTS) if t != "one two three four"}
    assert corpus_pipeline.drop_near_copies(spark, docs_frame(spark), scratch).where("text = 'one two three four'").count() == 1


def test_pipeline_keeps_rows_without_an_id_and_texts_that_share_one(spark, scratch):
    rows_frame(spark, [(1, "nine out of ten owls agree")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    own = [" ".join(f"{w}{i}" for w in ("river", "stone", "cloud", "meadow", "lantern", "harbour")) for i in range(40)]
    rows = [(None if i % 4 == 0 else i // 2, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(own)]
    leaked = (1, "she said nine out of ten owls agree with it", "en", "s0", 43)
    docs = rows_frame(spark, [*rows, leaked, rows[0], (3, own[0], "en", "s0", len(own[0]))], DOCS)
    # the first text occurs three times; the copy that has an id stays
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([*rows[1:], leaked, (3, own[0], "en", "s0", len(own[0]))])
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, docs.collect())) - Counter([leaked])


def test_pipeline_mix_puts_out_the_words_it_counted(spark, scratch):
    texts = ["\n".join(f"t{i} w{j}" for j in range(i % 9)) for i in range(60)]
    rows = [(None if i % 5 == 0 else i // 2, t, "en", "abc"[i % 7 // 3], len(t)) for i, t in enumerate(texts)]
    docs = rows_frame(spark, [*rows, rows[7], rows[7]], DOCS)
    named = corpus_pipeline.named_rows(docs).select(F.col("row").alias("doc_id"), "source", F.size(F.split("text", r"\s+")).alias("size"), "text")
    named = named.withColumn("size", F.when(F.col("text") == "", 0).otherwise(F.col("size")))
    want = Counter()
    for r in mixing.mix(named).collect():
        want[r.doc_id.id, r.doc_id.content] += r.taken
    got = Counter()
    names = {r.text: (r.doc_id.id, r.doc_id.content) for r in named.collect()}
    first = {t.split()[0]: names[t] for t in texts if t}
    for r in corpus_pipeline.mix_sources(spark, docs, scratch).collect():
        words = r.text.split()
        got[first[next(w for w in words if w[0] == "t")] if any(w[0] == "t" for w in words) else None] += len(words)
        assert r.n_chars == len(r.text)
    assert got.total() == want.total() and got[None] < 8
    assert all(abs(got[k] - n) < 8 for k, n in want.items() if n)
