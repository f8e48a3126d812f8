"""Filter interactions against applying the filters one after another."""

import itertools
import re

from stormcast.llm.filter_audit import audit_filters, filter_interactions

DOCS = "doc_id long, text string, lang string, good string, part int"
MARKS = {"good": "quality = 1", "toxic": "toxic = 1"}


def _fails(row, rows) -> set[str]:
    text = row[1] or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any((r[1] or "") == text and r[0] is not None and (row[0] is None or r[0] < row[0]) for r in rows)}
    return {name for name, failed in tests.items() if failed}


def _expected(rows, labels) -> dict:
    out, fails = {}, [_fails(r, rows) for r in rows]
    marks = [{"good": any(d == r[0] and q == 1 for d, q, _ in labels),
              "toxic": any(d == r[0] and t == 1 for d, _, t in labels)} for r in rows]
    for part in {r[2] or "" for r in rows}:
        mine, shapley = [i for i, r in enumerate(rows) if (r[2] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = list(mine)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in mine) - len(gone),
                    sum(fails[i] == {name} for i in mine), sum(marks[i]["good"] for i in gone),
                    sum(marks[i]["toxic"] for i in gone)]
        for key, counts in out.items():
            if key[0] == part:
                counts.append(shapley[key[1][key[2] - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " | x", "A B C", None, "", long.upper(), "same " * 150, long + " é\x0b#", "ß" * 9 + "A"]
    rows = [(i, text, ["en", None, "", "de"][i % 4], "x", 0) for i, text in enumerate(texts * 2)]
    rows += [(3, "A B C", "de", "x", 0), (None, long, "en", "x", 0), (None, "only here", "fr", "x", 0)]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, None), (10, None, 1), (99, 1, 1), (13, 1, 0)]
    found = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                          MARKS).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == _expected(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_audit_of_no_documents_is_empty(spark):
    empty = spark.createDataFrame([], DOCS)
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"), MARKS).collect() == []


def test_very_long_text_and_other_filter_counts(spark):
    docs = spark.createDataFrame([(1, "word " * 400_000, None, "", 0)], DOCS)
    rows = audit_filters(docs, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"), MARKS).collect()
    assert {r.removed for r in rows if r.filter_order[r.step - 1] == "B"} == {1}
    masks = spark.createDataFrame([("", 3, 5), ("", 0, 2)], "part string, mask int, documents long")
    assert sorted(tuple(r) for r in filter_interactions(masks, "xy").collect()) == [
        ("", "xy", 1, 2, 5, 0, 0, 5), ("", "xy", 2, 2, 0, 5, 0, 5), ("", "yx", 1, 2, 5, 0, 0, 5), ("", "yx", 2, 2, 0, 5, 0, 5)]
