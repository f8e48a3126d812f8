from collections import Counter

import pytest

from stormcast.operators import joins


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, 1, None), (1, 2, "y"), (3, 1, "z"), (None, 1, "n")],
                                  "k int, seq int, v string")
    return left, right


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lookup_left_right_wins_even_with_null(sides):
    left, right = sides
    out = joins.lookup_join(left, right, ["k"], how="left")
    assert out.columns == ["k", "v", "seq"]
    assert rows(out) == Counter({(1, None, 1): 2, (2, "c", None): 1, (None, "n", 1): 1})


def test_lookup_inner(sides):
    left, right = sides
    assert rows(joins.lookup_join(left, right, ["k"], how="inner")) == Counter({(1, None, 1): 2, (None, "n", 1): 1})


def test_pairs(sides):
    left, right = sides
    out = joins.pair_join(left, right, ["k"])
    assert rows(out) == Counter({(1, None, 1): 2, (1, "y", 2): 2, (None, "n", 1): 1})


def test_sql_null_semantics(sides):
    left, right = sides
    out = joins.pair_join(left, right, ["k"], null_safe=False)
    assert rows(out) == Counter({(1, None, 1): 2, (1, "y", 2): 2})


def test_unmatched_and_cogroup(sides):
    left, right = sides
    assert rows(joins.unmatched_rows(left, right, ["k"])) == Counter({(2, "c"): 1})
    groups = {r.k: (r.part, len(r.left), len(r.right)) for r in joins.cogroup(left, right, ["k"]).collect()}
    assert groups == {1: (0, 2, 2), 2: (0, 1, 0), 3: (0, 0, 1), None: (0, 1, 1)}


def test_cogroup_lists_of_large_keys_can_be_rebuilt(spark):
    left = spark.createDataFrame([(k, v) for k, n in ((1, 37), (None, 25), (2, 4)) for v in [*range(n), 0, 0]], "k int, v int")
    right = spark.createDataFrame([(1, "a")] * 15 + [(2, "b"), (3, "c")], "k int, w string")
    lists = {}
    for row in sorted(joins.cogroup(left, right, ["k"], part_rows=10).collect(), key=lambda r: r.part):
        lists.setdefault(row.k, []).append((row.part, [r.v for r in row.left], [r.w for r in row.right]))
    for key, parts in lists.items():
        assert [p for p, _, _ in parts] == list(range(len(parts)))
        assert all(len(a) + len(b) == 10 for _, a, b in parts[:-1]) and len(parts[-1][1]) + len(parts[-1][2]) <= 10
        assert Counter((key, v) for _, values, _ in parts for v in values) == Counter(
            {r: n for r, n in rows(left).items() if r[0] == key})
    assert {k: len(v) for k, v in lists.items()} == {1: 6, None: 3, 2: 1, 3: 1}
    assert sum(len(b) for _, _, b in lists[1]) == 15


def test_bad_arguments(sides):
    left, right = sides
    with pytest.raises(ValueError):
        joins.pair_join(left, right, ["k"], how="sideways")
    with pytest.raises(ValueError):
        joins.lookup_join(left, right, [], [])


def test_shuffle_path_matches_broadcast_path(spark, sides, monkeypatch):
    left, right = sides
    expected = {how: rows(joins.lookup_join(left, right, ["k"], how=how)) for how in ("left", "inner")}
    pairs = rows(joins.pair_join(left, right, ["k"]))
    monkeypatch.setattr(joins, "fits_broadcast", lambda df, *a, **k: False)
    for how in ("left", "inner"):
        assert rows(joins.lookup_join(left, right, ["k"], how=how)) == expected[how]
    assert rows(joins.pair_join(left, right, ["k"])) == pairs
