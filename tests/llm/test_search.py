"""Ranked search, shingle groups and token alignment against plain versions; all texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import alignment, minhash, ranking
from fleetlens.sources.literals import rows_frame
from tests.llm.test_corpus import TEXTS, docs_frame, lowered, spaced_words


def invented_texts(n, seed=1, words=60):
    """Texts of common and rare words, some of them repeated with a few words changed."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        if out and draw.random() < 0.5:
            text = draw.choice(out).split(" ")
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = f"new{draw.randrange(1000)}"
        else:
            text = [f"w{int(draw.paretovariate(0.6)) % 500}" for _ in range(draw.randrange(1, words))]
        out.append(" ".join(text))
    return out


def ranked(docs, items, size):
    """Every document scored for every item."""
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(k, Counter(terms.findall(lowered(t)))) for k, t in docs]
    known, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    often, out = Counter(t for _, c in counts for t in c), {}
    for item, text in items:
        found = []
        for k, c in counts:
            m = 50 + 50 * sum(c.values()) * known // max(total, 1)
            weigh = {t: math.floor(1000 * math.log((2 * known + 2) / (2 * often[t] + 1))) for t in set(terms.findall(lowered(text))) if c[t]}
            if score := sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weigh.items()):
                found.append((-score, k))
        out |= {(item, i): (k, -s) for i, (s, k) in enumerate(sorted(found)[:size], 1)}
    return out


@pytest.mark.parametrize("texts", [invented_texts(300), TEXTS, []])
def test_ranking_equals_scoring_everything(spark, monkeypatch, texts):
    monkeypatch.setattr(ranking, "NODE_TERMS", 20)
    docs = docs_frame(spark, texts).dropDuplicates(["doc_id"]).withColumn("score", F.lit("x"))
    items = [(f"i{i}", t) for i, t in enumerate([*texts[:20], None, "", "W1 w2 w2, w3", "one two", "unheard"])]
    got = ranking.rank_documents(docs, rows_frame(spark, items, "item_id string, text string"), 7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == ranked(list(enumerate(texts)), items, 7)


def test_ranking_keeps_repeated_rows_and_sorts_null_keys_last(spark):
    docs = rows_frame(spark, [(None, "a b"), (2, "a b"), (2, "a b"), (1, "a b"), (3, "c")], "doc_id long, text string")
    items = rows_frame(spark, [("i", "a"), ("i", "a")], "item_id string, text string")
    got = sorted(ranking.rank_documents(docs, items).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.doc_id) for r in got] == [(1, 1), (2, 2), (3, 2), (4, None)]


def shingled(text, width=5):
    w = spaced_words(text)
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def linked_groups(sets, percent=85):
    """The smallest key of each set's group, from all pairs."""
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SETS": 5, "GROUP_SETS": 8}])
@pytest.mark.parametrize("texts", [invented_texts(250, 2, 150), TEXTS, []])
def test_shingle_groups_equal_all_pairs(spark, monkeypatch, texts, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    sets = {i: shingled(t) for i, t in enumerate(texts)}
    root = linked_groups(sets)
    got = minhash.near_duplicates(docs_frame(spark, texts)).collect()
    assert len(got) == len(texts) + bool(texts)
    for r in got:
        assert tuple(r) == (r.doc_id, len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_shingle_groups_of_rows_without_a_key(spark):
    docs = rows_frame(spark, [(None, "a b"), (5, "A b"), (None, "c"), (None, None), (7, "")], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == Counter([(None, 1, 5, False), (5, 1, 5, True), (None, 1, None, True), (None, 0, None, True), (7, 0, 7, True)])


def test_signatures_estimate_likeness_and_need_no_order():
    draw = np.random.default_rng(3)
    a = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    b = np.concatenate([a[:200], draw.integers(0, 1 << 63, 100).astype(np.uint64)])
    s = minhash.signatures([a, b, a[::-1], a[:3]])
    assert abs((s[0] == s[1]).mean() - 0.5) < 0.12
    assert (s[0] == s[2]).all() and (s[3] < s.max() + 1).all() and (s[3] != np.iinfo(np.uint64).max).all()


ODD = ["  lead", "tail  ", "tail\n", "\n\nx\n y\t\tz", " ", "\n", "a  b   c", "　 x 　", "x▁y ", "▁", "near ▁", "<|endoftext|> <s> </s> <0x41>",
       "it's we'll 123456 $$$ ---", "日本語 テキスト", "x 😀😀", "a\x00b", "x" * 3000, " " * 3000 + "y", "a \u0085 b", "a   b"]


def plain_alignment(texts):
    """Whole texts encoded at once and both token lists walked side by side."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}

    def bytes_a(i):
        return bytes(code[c] for c in first.id_to_token(i))

    def bytes_b(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    def ends(ids, of):
        return np.cumsum([len(of(i)) for i in ids]).tolist()

    found, counts = {}, Counter()
    for k, t in enumerate(texts):
        a, b = (first.encode(" " + t, add_special_tokens=False).ids, second.encode(t)) if t else ([], [])
        if t and {b"".join(map(bytes_a, a)), b"".join(map(bytes_b, b))} == {(" " + t).encode()}:
            ea, eb, i, j, groups, links = ends(a, bytes_a), ends(b, bytes_b), 0, 0, [({}, {})], []
            while i < len(a):
                links.append((a[i], b[j]))
                groups[-1][0][i], groups[-1][1][j] = a[i], b[j]
                low = min(ea[i], eb[j])
                if ea[i] == eb[j]:
                    groups.append(({}, {}))
                i, j = i + (ea[i] == low), j + (eb[j] == low)
            found[k] = len(a), len(b), groups[:-1], links
            counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for k in range(len(texts)):
        a, b, groups, links = found.get(k, (0, 0, [], []))
        text = ";".join("|".join(",".join(map(str, side.values())) for side in g) for g in groups)
        yield a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha256(text.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("frequent", [1 << 20, 20, 0])
@pytest.mark.parametrize("texts", [invented_texts(60, 4) + ODD + TEXTS, []])
def test_alignment_equals_walking_both_token_lists(spark, monkeypatch, texts, frequent):
    docs = docs_frame(spark, texts).dropDuplicates(["doc_id"])
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, frequent=frequent).collect()}
    assert got == dict(enumerate(plain_alignment(texts)))


def test_pieces_of_a_merge_are_even_and_change_nothing():
    draw = np.random.default_rng(5)
    for n, m in [(0, 1), (1, 1), (50, 3), (400, 500)]:
        a, b = (np.append(np.sort(draw.choice(np.arange(1, 2000), k - 1, replace=False)), 2000) if k else np.zeros(0, int) for k in (n, m))
        pieces = alignment.merge_pieces(a, b, 16)
        assert all(i2 - i + j2 - j <= 17 for i, i2, j, j2 in pieces)
        whole = alignment.overlaps(a, b)
        assert all((x == y).all() for x, y in zip(whole, alignment.overlaps(a, b, 16), strict=True))
        if n:
            assert len(whole[0]) == len(np.union1d(a, b)) and whole[2].sum() == len(np.intersect1d(a, b))
