"""Long words and unigram models in the subword lattice; words and models are made up for the tests."""

import math
import time

import numpy as np
import pytest
from sentencepiece import sentencepiece_model_pb2 as sp

from fleetlens.llm import lattice


@pytest.fixture(scope="module")
def pieces():
    return lattice.read_vocabulary()


def test_long_words_score_like_short_ones(pieces, monkeypatch):
    draw = np.random.default_rng(1)
    words = [bytes(draw.choice(list(b"etaoinshrdlu-\xc3\xa9"), n)) for n in (1, 7, 300, 900)]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    want = lattice.word_scores(pieces, data, ends - [len(w) for w in words], ends)[0]
    monkeypatch.setattr(lattice, "CELLS", 400)
    find = lattice.finder(pieces)
    got = [lattice.long_word_score(pieces, find, np.frombuffer(w, np.uint8)) for w in words]
    assert np.allclose(got, want, rtol=1e-12)
    monkeypatch.setattr(lattice, "LONG_WORD", 200)
    assert np.allclose(lattice.word_scores(pieces, data, ends - [len(w) for w in words], ends)[0], want, rtol=1e-12)
    expected = lattice.word_scores(pieces, data, ends - [len(w) for w in words], ends, np.ones(4))[1]
    assert expected.sum() > 100 and np.isfinite(expected).all()


def test_a_word_of_a_megabyte_takes_seconds(pieces):
    word = np.random.default_rng(2).integers(97, 123, 1 << 20).astype(np.uint8)
    start = time.process_time()
    score = lattice.word_scores(pieces, word, np.array([0]), np.array([len(word)]))[0][0]
    assert time.process_time() - start < 60 and -12 < score / len(word) < -1


def test_scores_of_a_unigram_model_are_log_probabilities(tmp_path):
    model = sp.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -1.5, 1), ("a", -1.25, 1), ("▁a", -0.75, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = 1
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    pieces = lattice.read_vocabulary(str(path))
    score = lattice.word_scores(pieces, np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1]))[0][0]
    total = math.exp(-1.5) + math.exp(-1.25) + math.exp(-0.75) + 254 * math.exp(-1.5)
    assert math.isclose(score, math.log(math.exp(-0.75) / total + math.exp(-1.5 - 1.25) / total**2), rel_tol=1e-6)
