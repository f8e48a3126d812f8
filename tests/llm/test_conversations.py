"""Conversation repair against trying all edits. All chat turns here are made up for the test."""

import hashlib
import itertools
import random
import re

from stormcast.llm.conversations import repair_conversations
from stormcast.llm.edit_audit import CODES, EditPrefixes, INITIALS, cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, codes int"


def _all_edits(codes: str) -> tuple[int, str]:
    """Cheapest edits by trying every string of them, up to two insertions at a place."""
    best = None
    for choice in itertools.product("DKR", repeat=len(codes)):
        for inserts in itertools.product(range(3), repeat=len(codes) + 1):
            cost, roles, letters = 3 * sum(inserts), "", ""
            due = lambda: "a" if roles.endswith("u") else "u"
            for at in range(len(codes) + 1):
                for _ in range(inserts[at]):
                    roles, letters = roles + due(), letters + "I"
                if at == len(codes):
                    break
                initial, fault = divmod(CODES.index(codes[at]), 4)
                letters += choice[at]
                cost += {"D": 4, "K": 0, "R": 3}[choice[at]]
                if choice[at] != "D":
                    cost += 3 * (fault == 1) + 1000 * (fault > 1)
                    roles += INITIALS[initial] if choice[at] == "K" else due()
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for codes in ["", *CODES, *("".join(rng.choices(CODES, k=rng.choice([2, 3, 3, 4]))) for _ in range(60)), "eeee", "iiii"]:
        assert cheapest_edits(codes) == _all_edits(codes), codes


def test_dropping_dead_prefixes_changes_nothing():
    codes = "".join(random.Random(6).choices("aeeeiiiifjm", k=3000))
    assert cheapest_edits(codes, tidy_every=50) == cheapest_edits(codes)
    assert len(cheapest_edits("e" * 20_000)[1]) >= 20_000


def test_prefixes_compare_as_strings_despite_equal_hashes():
    rng = random.Random(7)
    for modulus in (3, (1 << 61) - 1):
        edits, texts = EditPrefixes(modulus), [""]
        for _ in range(300):
            node, letter = rng.randrange(max(0, len(texts) - 9), len(texts)), rng.choice("DK")
            assert edits.add(node, ord(letter)) == len(texts)
            texts.append(texts[node] + letter)
        for a, b in itertools.product(range(0, 300, 7), repeat=2):
            assert edits.less(a, b) == (texts[a] < texts[b])


def _expected(rows) -> dict:
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0), r[2] or " ", r[3] or (" " if r[3] is None else "")) for r in rows if r[0] == conv)
        seen, codes = set(), ""
        for _, role, text in turns:
            end = re.sub(r"[\x20\x09-\x0D]+$", "", text)
            fault = 3 if not end else 2 if (role, text) in seen else int(end[-1] not in ".!?")
            seen.add((role, text))
            codes += CODES[4 * (INITIALS.find(role[:1]) if role and role[0] in "sua" else 3) + fault]
        cost, edits = _all_edits(codes)
        initials, numbers = "".join(t[1][:1] or "-" for t in turns), {r[1] for r in rows if r[0] == conv} - {None}
        lines, left = [], list(turns)
        for edit in edits:
            due = "assistant" if lines and lines[-1][0] == "u" else "user"
            _, role, text = left.pop(0) if edit != "I" else (0, due, "")
            if edit != "D":
                lines.append(f"{due if edit == 'R' else role}:{text}")
        count = lambda fault: sum(CODES.index(c) % 4 == fault for c in codes)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count(3), count(2), count(1),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_repair_equals_brute_force_on_odd_turns(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!\n", "", None, " \t", "cut off", "Why?", "é", "x" * 70 + "a.", "x" * 70 + "b."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    rows = [(conv, rng.choice([None, 0, 1, 2, 5, 9000]), rng.choice(roles), rng.choice(texts), 1)
            for conv in [None, *range(40)] for _ in range(rng.randint(1, 4))]
    rows += [(99, 1, "user", "Hi.", 1)] * 3
    found = repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.conv_id: tuple(r[1:]) for r in found} == _expected(rows)
    assert len(found) == len({r[0] for r in rows})


def test_conversations_without_turns_and_very_long_ones(spark):
    empty, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(7,), (7,)], "conv_id long")
    assert repair_conversations(empty).collect() == []
    row, = repair_conversations(empty, expected=ids).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    long = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat(id, repeat(' word', 20), '.') as text")
    row, = repair_conversations(long).collect()
    assert row.cost == 0 and row.audit == "K" * 20_000
    lines = [f"{'assistant' if i % 2 else 'user'}:{i}{' word' * 20}." for i in range(20_000)]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
