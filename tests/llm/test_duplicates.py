"""Duplicate detection against brute force on small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from stormcast.llm import line_dedup
from stormcast.llm.components import connected_components
from stormcast.llm.exact_dedup import exact_duplicates
from stormcast.llm.line_dedup import _LineWords, repeated_lines
from stormcast.llm.near_dedup import NearDuplicates, candidate_families, near_duplicates, sketches
from stormcast.llm.passages import Passages, agreeing_parts, best_chains, repeated_passages
from stormcast.session import ship_code_to_workers


def _words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def _edited(rng, words, share):
    return [f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def _near_copies():
    """Made-up documents: families of edited copies, exact copies and odd rows."""
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = _words(rng, rng.randrange(20, 90))
        texts += [" ".join(_edited(rng, base, share)) for share in (0, 0.01, 0.02, 0.05, 0.2)]
        texts.append("\n".join(base).upper())
    return [*enumerate(texts), (900, None), (901, ""), (902, " \t\n"), (903, "two words"), (904, "Two  Words")]


def _shingles(text, size):
    words = tuple((text or "").lower().split())
    return {words[i:i + size] for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, size, percent):
    sets, label = {i: _shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rows = _near_copies()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for settings in (NearDuplicates(shingle_words=3, percent=85), NearDuplicates(block_shingles=150, block_signatures=2)):
        found = {tuple(row) for row in near_duplicates(docs, settings=settings).collect()}
        assert found == _components(rows, settings.shingle_words, settings.percent)


def test_half_similar_documents_form_no_family(spark):
    """A made-up chain, each text sharing half of its words with the next, and two near copies of its first text."""
    rng = random.Random(4)
    parts = [_words(rng, 100) for _ in range(300)]
    texts = [" ".join(a + b + c) for a, b, c in zip(parts, parts[1:], parts[2:])]
    rows = [*enumerate(texts), (1000, texts[0] + " end"), (1001, "start " + texts[0])]
    settings = NearDuplicates()
    sketched = sketches(spark.createDataFrame(rows, "id long, text string"), settings)
    families = {tuple(row) for row in candidate_families(sketched, settings).collect()}
    assert families == {(0, 0), (1000, 0), (1001, 0)}


def test_repeated_rows_and_a_very_long_text_have_near_duplicates(spark):
    long = " ".join(_words(random.Random(6), 200_000))
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, long), (3, long + " end"), (None, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [
        (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True), (3, 2, False)]


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_needed_matches_never_prune_a_certain_pair():
    settings = NearDuplicates()
    assert all(0 < least <= n for n, least in settings.least_matches().items())


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {tuple(row) for row in connected_components(links, "a", "b").collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_exact_duplicates_up_to_white_space(spark):
    docs = spark.createDataFrame(
        [(5, "a  b"), (3, "a\nb"), (4, "a b "), (1, None), (2, ""), (6, "same start " * 40 + "x"),
         (7, "same start " * 40 + "y"), (8, "A b"), (9, " ")], "doc_id long, text string")
    found = {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in exact_duplicates(docs).collect()}
    assert found == {5: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 1: (1, 2, True), 2: (1, 2, False),
                     6: (6, 1, True), 7: (7, 1, True), 8: (8, 1, True), 9: (9, 1, True)}


def test_repeated_lines_equal_all_pairs(spark):
    rng, docs = random.Random(5), []
    base = [_words(rng, n) for n in (3, 8, 12, 25, 40)]
    for i in range(25):
        docs.append((i, "\n".join(" ".join(_edited(rng, line, rng.choice((0, 0.03, 0.1)))) for line in base)))
    docs += [(50, None), (51, ""), (52, "\n\n")]
    lines = [(i, n, frozenset(line.split())) for i, t in docs for n, line in enumerate((t or "").split("\n"))]
    lines = [line for line in lines if line[2]]
    expected = {(b[0], b[1]) for k, b in enumerate(lines)
                if any(100 * len(a[2] & b[2]) >= 80 * len(a[2] | b[2]) for a in lines[:k])}
    found = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["line"]) for row in found} == expected
    assert len(found) == len(expected)


def _line_classes(lines, percent=80):
    """First line of every line's class, from all pairs of ``(doc, line, words)``."""
    label = {line[:2]: line[:2] for line in lines}
    for a, b in combinations(lines, 2):
        if 100 * len(a[2] & b[2]) >= percent * len(a[2] | b[2]):
            low, high = sorted((label[a[:2]], label[b[:2]]))
            label = {i: low if x == high else x for i, x in label.items()}
    return {i: x for i, x in label.items() if i != x}


@pytest.mark.parametrize("frequent, long", [(line_dedup._FREQUENT, line_dedup._LONG), (2, 20)])
def test_line_classes_have_all_links(spark, monkeypatch, frequent, long):
    """Made-up lines: chains in which a line resembles two earlier ones that differ, and a large family of near copies."""
    monkeypatch.setattr(line_dedup, "_FREQUENT", frequent)
    monkeypatch.setattr(line_dedup, "_LONG", long)
    ship_code_to_workers()  # with these settings
    rng, docs = random.Random(8), []
    for n in (10, 18, 30, 60):
        base, step = _words(rng, 2 * n), max(1, n // 10)
        docs += [" ".join(base[k * step:k * step + n]) for k in (0, 2, 1, 5, 4, 3)]
    family = _words(rng, 25)
    docs += [" ".join(_edited(rng, family, 0.04)) for _ in range(60)] + docs[:3] + ["one", "one two", "two one"]
    lines = [(i, 0, frozenset(text.split())) for i, text in enumerate(docs)]
    found = repeated_lines(spark.createDataFrame(enumerate(docs), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"]): (r["class_id"], r["class_line"]) for r in found} == _line_classes(lines)
    earlier = {b[:2] for a, b in combinations(lines, 2) if 100 * len(a[2] & b[2]) >= 80 * len(a[2] | b[2])}
    assert {(r["doc_id"], r["line"]) for r in found if r["match_id"] is not None} == earlier


def test_lines_of_a_very_long_text_stay_apart():
    line, _, _ = _LineWords(["same\n" * 1_100_000]).by_rarity(np.zeros(1 << 20, np.int64))
    assert np.array_equal(line, np.arange(1_100_000))


def test_repeated_passage_with_changes_is_found(spark):
    rng = random.Random(9)
    passage = _words(rng, 80)
    changed = [*passage[:30], "other", *passage[31:60], *passage[62:]]
    docs = [(1, [*_words(rng, 70), *passage, *_words(rng, 20)]), (2, [*_words(rng, 15), *changed, *_words(rng, 90)]),
            (3, _words(rng, 200)), (4, passage[:30])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs] + [(5, None), (6, "")], "doc_id long, text string")
    (row,) = repeated_passages(table).collect()
    assert (row["doc_id"], row["source_id"]) == (2, 1)
    assert row["start"] <= 16 and row["end"] >= 15 + 70 and row["similarity"] > 0.9


def test_opening_and_closing_passage_are_both_found(spark):
    rng = random.Random(11)
    opening, closing = _words(rng, 60), _words(rng, 60)
    docs = [(i, " ".join([*opening, *_words(rng, 100), *closing])) for i in range(3)]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["start"], row["end"]) for row in found) == [
        (1, 0, 60), (1, 160, 220), (2, 0, 60), (2, 160, 220)]


def test_passage_whose_parts_occur_earlier_is_found(spark):
    rng = random.Random(12)
    half, rest = _words(rng, 30), _words(rng, 30)
    docs = [(1, [*half, *_words(rng, 60)]), (2, [*_words(rng, 60), *rest]), (3, [*_words(rng, 40), *half, *rest]),
            (4, [*_words(rng, 20), *half, *rest, *_words(rng, 20)]), (5, ["same"] * 70), (6, ["same"] * 120)]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")).collect()
    assert [(r["start"], r["end"], r["source_id"], r["source_start"]) for r in found if r["doc_id"] == 4] == [(20, 80, 3, 40)]
    assert {i for r in found if r["doc_id"] == 6 for i in range(r["start"], r["end"])} == set(range(120))
    assert {r["doc_id"] for r in found} == {4, 6}


def test_parts_cover_every_passage_of_a_chain():
    """Stretches of 45 equal words; 18 other words between two of them are few enough, over all three too many."""
    stretches = [[0, 45, 0, 45, 0], [63, 108, 63, 108, 0], [130, 175, 130, 175, 0]]
    assert agreeing_parts(stretches, Passages()) == [(0, 108, 0, 108, 90), (63, 175, 63, 175, 90)]
    assert agreeing_parts(stretches, Passages(percent=75)) == [(0, 175, 0, 175, 135)]


def test_chains_ascend_on_both_sides():
    chains = best_chains([0, 10, 20, 30, 40], [100, 110, 5, 130, 140], Passages())
    assert chains[0] == [0, 1, 3, 4] and chains[1] == [2]
