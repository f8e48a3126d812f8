"""Adaptive context-mixing range coder for blocks of token ids.

Every id is coded in one step of a range coder. Its probability mixes three
predictions learned from the block so far: how often each id has occurred
(order 0), the id that last followed the previous id (order 1), and the id that
last followed the previous two (order 2). How much weight the latter two get
depends on how often predictions of the same standing came true.

A block is coded as many lanes side by side, each a consecutive stretch of the
ids with a range coder of its own; all lanes share one model, updated after
every step. So a block needs a few array operations per step instead of a
Python loop per id. Nothing is carried over from one block to another.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_DIGIT = 31                      # bits of an output digit; a coder's window is two digits
_DIGIT_MASK = (1 << _DIGIT) - 1
_TOTAL_BITS, _ORDER0_BITS = 24, 21
_TOTAL = 1 << _TOTAL_BITS
_MOST_PREDICTED = _TOTAL - (1 << _ORDER0_BITS)  # order 0 keeps at least this much for every id
_PAIR_BITS = 18
_HEADER = "<4I"                  # ids, size of the vocabulary, lanes, CRC-32 of the ids


class _Model:
    """Predictions shared by a block's lanes; coder and decoder update it alike."""

    def __init__(self, vocabulary: int) -> None:
        self.counts = np.ones(vocabulary, np.int64)
        # The id that followed last, times 4, plus how far to trust it (0 to 3).
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int64)
        self.tried = np.full(32, 8.0)
        self.hits = np.full((2, 32), 0.5)
        self.step, self.recent = 0, []
        self._refresh()
        self._weigh()

    def _refresh(self) -> None:
        """Order-0 cumulative frequencies, scaled to a fixed total with at least one for each id."""
        total, room = int(self.counts.sum()), (1 << _ORDER0_BITS) - len(self.counts)
        self.below = np.zeros(len(self.counts) + 1, np.int64)
        np.cumsum(self.counts * room // total + 1, out=self.below[1:])
        self.below[-1] = 1 << _ORDER0_BITS

    def _weigh(self) -> None:
        share = self.hits / self.tried
        share *= np.minimum(1.0, _MOST_PREDICTED / _TOTAL / np.maximum(share.sum(axis=0), 1e-9))
        self.weights = (share * _TOTAL).astype(np.int64)

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        self.last = last
        self.pair = ((before * 40503 + last * 60493) ^ (last >> 3)) & ((1 << _PAIR_BITS) - 1)
        self.entry_one, self.entry_two = self.after_one[last], self.after_two[self.pair]
        self.one, self.two = self.entry_one >> 2, self.entry_two >> 2
        self.state = (self.entry_two & 3) * 8 + (self.entry_one & 3) * 2 + (self.one == self.two)
        self.weight_two, self.weight_one = self.weights[0][self.state], self.weights[1][self.state]
        self.weight_zero = _TOTAL - self.weight_two - self.weight_one

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id among ``_TOTAL``."""
        low = (self.below[ids] * self.weight_zero) >> _ORDER0_BITS
        width = ((self.below[ids + 1] * self.weight_zero) >> _ORDER0_BITS) - low
        low += self.weight_two * (self.two < ids) + self.weight_one * (self.one < ids)
        width += self.weight_two * (self.two == ids) + self.weight_one * (self.one == ids)
        return low, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """Id whose interval holds each lane's place ``at``."""
        two_low, two_width = self.interval(self.two)
        one_low, one_width = self.interval(self.one)
        rest = at - self.weight_two * (at >= two_low + two_width) - self.weight_one * (at >= one_low + one_width)
        target = (((rest + 1) << _ORDER0_BITS) - 1) // self.weight_zero
        ids = np.searchsorted(self.below, target, "right") - 1
        ids = np.where((at >= two_low) & (at < two_low + two_width), self.two, ids)
        return np.where((at >= one_low) & (at < one_low + one_width), self.one, ids)

    def learn(self, ids: np.ndarray) -> None:
        hit_two, hit_one = ids == self.two, ids == self.one
        # Outcomes: neither came true, order 1 alone did, order 2 did.
        outcome = np.bincount(self.state + 32 * np.where(hit_two, 2, hit_one), minlength=96).reshape(3, 32)
        self.tried += outcome.sum(axis=0)
        self.hits += outcome[:0:-1]
        for table, place, hit, entry in ((self.after_one, self.last, hit_one, self.entry_one),
                                         (self.after_two, self.pair, hit_two, self.entry_two)):
            sure = entry & 3
            table[place] = np.where(hit, entry + (sure < 3), np.where(sure > 0, entry - 1, ids << 2))
        self.recent.append(ids)
        self.step += 1
        if self.step % 16 == 0 or self.step & (self.step - 1) == 0:
            self.counts += 32 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            self._refresh()
            self._weigh()


def _layout(n: int) -> tuple[int, int]:
    """Lanes and steps for ``n`` ids; the last lane may be shorter."""
    steps = -(-n // min(max(n // 512, 1), 2048))
    return -(-n // steps), steps


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids (each below ``vocabulary``) as one self-contained block."""
    ids = np.asarray(ids, np.int64)
    check = zlib.crc32(ids.astype("<u4").tobytes())
    if not len(ids):
        return struct.pack(_HEADER, 0, vocabulary, 0, check)
    lanes, steps = _layout(len(ids))
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    short = len(ids) - (lanes - 1) * steps  # ids of the last lane
    model, low, span = _Model(vocabulary), np.zeros(lanes, np.int64), np.full(lanes, 1 << 62, np.int64)
    before = last = np.zeros(lanes, np.int64)
    lane_parts, digit_parts = [], []

    def put(at: np.ndarray) -> None:
        lane_parts.append(at)
        digit_parts.append(low[at] >> _DIGIT)
        low[at] = (low[at] & _DIGIT_MASK) << _DIGIT

    for step in range(steps):
        live = lanes - (step >= short)
        now = table[step, :live]
        model.predict(before[:live], last[:live])
        start, width = model.interval(now)
        unit = span[:live] >> _TOTAL_BITS
        low[:live] += unit * start
        span[:live] = unit * width
        small = np.flatnonzero(span[:live] < 1 << _DIGIT)
        put(small)
        span[small] <<= _DIGIT
        model.learn(now)
        before, last = last[:live], now
    put(np.arange(lanes))
    put(np.arange(lanes))
    lane, digit = np.concatenate(lane_parts), np.concatenate(digit_parts)
    order, sizes = np.argsort(lane, kind="stable"), np.bincount(lane, minlength=lanes)
    # Digits may have overflowed by a carry that belongs to the digit before.
    places = np.arange(len(lane)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    digits = np.zeros((sizes.max(), lanes), np.int64)
    digits[places, lane[order]] = digit[order]
    for place in range(len(digits) - 1, 0, -1):
        digits[place - 1] += digits[place] >> _DIGIT
        digits[place] &= _DIGIT_MASK
    return (struct.pack(_HEADER, len(ids), vocabulary, lanes, check) + sizes.astype("<u4").tobytes()
            + digits[places, lane[order]].astype("<u4").tobytes())


def decode_block(block: bytes) -> np.ndarray:
    """Ids of a block; raises ``ValueError`` if they do not match its checksum."""
    n, vocabulary, lanes, check = struct.unpack_from(_HEADER, block)
    ids = np.zeros(0, np.int64)
    if n:
        sizes = np.frombuffer(block, "<u4", lanes, struct.calcsize(_HEADER)).astype(np.int64)
        digits = np.frombuffer(block, "<u4", offset=struct.calcsize(_HEADER) + 4 * lanes).astype(np.int64)
        digits = np.append(digits, 0)
        steps = _layout(n)[1]
        short = n - (lanes - 1) * steps
        next_digit = np.cumsum(sizes) - sizes
        value = (digits[next_digit] << _DIGIT) | digits[next_digit + 1]
        next_digit += 2
        model, span = _Model(vocabulary), np.full(lanes, 1 << 62, np.int64)
        before = last = np.zeros(lanes, np.int64)
        table = np.zeros((steps, lanes), np.int64)
        for step in range(steps):
            live = lanes - (step >= short)
            model.predict(before[:live], last[:live])
            unit = span[:live] >> _TOTAL_BITS
            now = model.find(np.minimum(value[:live] // np.maximum(unit, 1), _TOTAL - 1))
            start, width = model.interval(now)
            value[:live] -= unit * start
            span[:live] = unit * width
            small = np.flatnonzero(span[:live] < 1 << _DIGIT)
            value[small] = (value[small] << _DIGIT) | digits[np.minimum(next_digit[small], len(digits) - 1)]
            next_digit[small] += 1
            span[small] <<= _DIGIT
            model.learn(now)
            before, last = last[:live], now
            table[step, :live] = now
        ids = table.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("token block does not match its checksum")
    return ids
