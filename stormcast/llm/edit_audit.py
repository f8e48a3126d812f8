"""Cheapest edits that give a conversation's turns a proper order, and how they are written down.

A proper conversation has the role initials ``(s?(ua)+)?``. A turn can be kept
(K), given the role that is due (R) or deleted (D), and empty turns inserted (I).
A dynamic program over the turns keeps, for each role that can come last, the
cheapest edits so far; of equally cheap ones, those whose letters come first.
"""

from __future__ import annotations

from array import array

# A turn is one letter: its role's initial (s, u, a or another) and its first fault.
INITIALS, FAULTS = "suax", ("", "truncated", "duplicate", "blank")
CODES = "abcdefghijklmnop"  # letter 4 * initial + fault
_PAIRS = {"su", "ua", "au"}
_REROLE, _INSERT, _DELETE, _TRUNCATED = 3, 3, 4, 3


class EditPrefixes:
    """Strings of edits as nodes that share their prefixes.

    A node holds its last letter, a hash of its string, its parent and one
    farther ancestor. The distances to these ancestors depend on the depth
    alone and grow in powers of two, so two strings' longest common prefix is
    found in logarithmically many steps. Equal hashes of different nodes are
    checked letter by letter.
    """

    def __init__(self, modulus: int = (1 << 61) - 1) -> None:
        self.modulus = modulus
        self.parent, self.far, self.depth, self.value = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0])
        self.letter = bytearray(1)

    def add(self, node: int, letter: int) -> int:
        """Node of ``node``'s string with one more letter."""
        far, depth = self.far[node], self.depth
        farther = self.far[far]
        self.far.append(farther if depth[node] - depth[far] == depth[far] - depth[farther] else node)
        self.parent.append(node)
        depth.append(depth[node] + 1)
        self.value.append((self.value[node] * 1_000_003 + letter) % self.modulus)
        self.letter.append(letter)
        return len(self.letter) - 1

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth have the same string."""
        if self.value[a] != self.value[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def _at(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether ``a``'s string comes before ``b``'s."""
        shared = min(self.depth[a], self.depth[b])
        x, y = self._at(a, shared), self._at(b, shared)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        while not self.same(self.parent[x], self.parent[y]):
            x, y = ((self.parent[x], self.parent[y]) if self.same(self.far[x], self.far[y])
                    else (self.far[x], self.far[y]))
        return self.letter[x] < self.letter[y]

    def keep(self, nodes: list[int]) -> list[int]:
        """Drop all nodes but these and their ancestors; returns the new numbers of ``nodes``."""
        live = {0}
        for node in nodes:
            while node not in live:
                live.add(node)
                node = self.parent[node]
        order = sorted(live)
        number = {node: i for i, node in enumerate(order)}
        self.parent = array("q", [number[self.parent[n]] for n in order])
        self.far = array("q", [number[self.far[n]] for n in order])
        self.depth, self.value = array("q", [self.depth[n] for n in order]), array("q", [self.value[n] for n in order])
        self.letter = bytearray(self.letter[n] for n in order)
        return [number[n] for n in nodes]

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1].decode()


# Places in a conversation, by the role that came last: none, system, user, assistant.
_AFTER_USER, _AFTER_ASSISTANT = 2, 3
_DUE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest_edits(codes: str, tidy_every: int = 1 << 16) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given by their letters in ``CODES``.

    Memory follows the strings of edits that can still win, at most four.
    """
    edits, best, tidy_at = EditPrefixes(), [(0, 0), None, None, None], tidy_every

    def offer(table: list, place: int, cost: int, node: int, letter: str) -> None:
        rival = table[place]
        if rival is None or cost < rival[0]:
            table[place] = (cost, edits.add(node, ord(letter)))
        elif cost == rival[0]:
            new = edits.add(node, ord(letter))
            if edits.less(new, rival[1]):
                table[place] = (cost, new)

    def insert() -> None:
        for place in (0, 1, _AFTER_ASSISTANT, _AFTER_USER):
            if best[place]:
                offer(best, _DUE[place], best[place][0] + _INSERT, best[place][1], "I")

    for code in codes:
        initial, fault = divmod(CODES.index(code), 4)
        insert()
        after = [None] * 4
        for place, found in enumerate(best):
            if not found:
                continue
            cost, node = found
            offer(after, place, cost + _DELETE, node, "D")
            if fault < 2:
                left = cost + _TRUNCATED * fault
                kept = _KEPT.get((place, INITIALS[initial]))
                if kept:
                    offer(after, kept, left, node, "K")
                offer(after, _DUE[place], left + _REROLE, node, "R")
        best = after
        if len(edits.letter) > tidy_at:
            places = [p for p in range(4) if best[p]]
            for place, node in zip(places, edits.keep([best[p][1] for p in places])):
                best[place] = (best[place][0], node)
            tidy_at = 2 * len(edits.letter) + tidy_every
    insert()
    ends = [best[p] for p in (0, _AFTER_ASSISTANT) if best[p]]
    cost = min(end[0] for end in ends)
    first, *others = [node for c, node in ends if c == cost]
    return cost, edits.text(others[0] if others and edits.less(others[0], first) else first)


def audit(codes: str) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate and truncated turns, neighbours whose roles don't follow each other, cost and edits."""
    places = [CODES.index(code) for code in codes]
    initials = "".join(INITIALS[p // 4] for p in places)
    faults = [sum(p % 4 == fault for p in places) for fault in (3, 2, 1)]
    return *faults, sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:])), *cheapest_edits(codes)


class Repair:
    """Applies a string of edits to a conversation's turns as they pass, and hashes the result."""

    def __init__(self, edits: str, digest) -> None:
        self.edits, self.at, self.last, self.digest, self.first = edits, 0, "", digest, True

    def _due(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def _put(self, role: str, text: str) -> None:
        self.digest.update(("" if self.first else "\n").encode() + f"{role}:{text}".encode())
        self.first, self.last = False, role[:1]

    def _insert(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self._put(self._due(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            self._put(role if edit == "K" else self._due(), text)

    def end(self) -> str:
        self._insert()
        return self.digest.hexdigest()
