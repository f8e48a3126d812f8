"""Interpolated model against counts kept in dictionaries, and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stormcast.llm.lm_scoring import InterpolatedModel, _Block, fit_weights, score_texts

DOCS = "doc_id long, text string, score string, block int"


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w] + [None]


def _corpus(n, seed=3):
    """Texts in which every word is followed by one of few others."""
    rng = random.Random(seed)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    def text():
        word, out = rng.randrange(60), []
        for _ in range(rng.randint(1, 60)):
            out.append(f"W{word}" if rng.random() < .1 else f"w{word}")
            word = rng.choice(follow[word])
        return rng.choice([" ", "\n", " \t"]).join(out)
    return [(i, text(), "x", 0) for i in range(n)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counts_and_sum_to_one(spark, order):
    rows = _corpus(150) + [(900, None, "x", 0), (901, "", "x", 0), (902, "never seen\x0bbefore é", "x", 0), (3, "w1 w2", "x", 0),
                           (None, "w5", "x", 0), (903, "w1 w2 w3", "x", 0), (903, "w1 w2 w3", "x", 0)]
    settings = InterpolatedModel(order=order, block_bytes=3000)
    found = score_texts(spark.createDataFrame(rows, DOCS), "doc_id % 7 != 2", settings=settings).collect()
    train = Counter(w for i, text, *_ in rows if i is not None and i % 7 != 2 for w in _words(text))
    total = sum(train.values())
    expected = Counter()
    for i, text, *_ in rows:
        words = _words(text)
        base = sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in words)
        expected[i, i is not None and i % 7 != 2, len(words), sum(train[w] > 0 for w in words), total, round(base, 8)] += 1
    assert Counter((*r[:5], round(r.base_score, 8)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    # One-word texts over all words, known and unknown, and the empty text: first tokens' chances sum to one.
    firsts = [(1000 + i, w, "x", 0) for i, w in enumerate([w for w in train if w] + ["unknownword"])]
    scored = score_texts(spark.createDataFrame(rows + firsts + [(2000, "", "x", 0)], DOCS), "doc_id < 1000 and doc_id % 7 != 2",
                         settings=settings).collect()
    assert len(scored) == len(rows) + len(firsts) + 1
    if order == 1:
        end = next(r.score for r in scored if r.doc_id == 2000)
        chance = sum(10 ** (r.score - end) for r in scored if r.doc_id is not None and 1000 <= r.doc_id < 2000) + 10 ** end
        assert chance == pytest.approx(1)


@pytest.mark.parametrize("learn", [[True] * 5, [False] * 5, [True, False, True, False, True]])
def test_only_texts_to_learn_from_are_counted(learn):
    texts = ["a b a b", "a b c", None, "", "B a"]
    grams, counts = _Block(texts, 2).counted(np.array(learn))
    expected = Counter()
    for text, use in zip(texts, learn):
        words = _words(text)
        for gram in [*words, *zip([None, *words], words)]:
            expected[gram] += use
    assert (np.diff(grams.astype(object)) > 0).all()
    assert sorted(counts.tolist()) == sorted(expected.values())


def test_held_out_texts_are_likelier_under_longer_contexts(spark):
    docs = spark.createDataFrame(_corpus(1500), DOCS)
    held = lambda order: sum(r.score for r in score_texts(
        docs, "doc_id % 7 != 2", settings=InterpolatedModel(order=order, block_bytes=50_000)).collect() if not r.learned)
    one, two = held(1), held(2)
    assert two < 0 and two > 0.5 * one


def test_weights_find_the_mixture_that_made_the_data():
    rng = np.random.default_rng(1)
    source = rng.random((2, 5))
    source /= source.sum(axis=1, keepdims=True)
    times = np.round(1e6 * np.array([.3, .7]) @ source)
    weights = fit_weights(np.full(5, 4), source, times, 3000)
    assert weights[:, 4] == pytest.approx([.3, .7], abs=.02) and weights[:, 0] == pytest.approx([.5, .5])


def test_nothing_to_learn_from_and_long_texts(spark):
    assert score_texts(spark.createDataFrame([], DOCS), "true").collect() == []
    row, = score_texts(spark.createDataFrame([(1, "a b", "x", 0)], DOCS), "false").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    row, = score_texts(spark.createDataFrame([(1, "a b " * 500_000, "x", 0)], DOCS), "true").collect()
    assert row.n_tokens == row.train_tokens == 1_000_001 and 0 > row.score > row.base_score
