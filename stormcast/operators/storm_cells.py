"""Separate lightning cells of an event and their tracks from frame to frame.

An event has at most 49 frames of 48 x 48 grid cells, so its flashes reduced to
grid cells fit one task however many there are. Cells are sorted by frame and
place; neighbours are found by search instead of scanning the grid.
"""

from __future__ import annotations

import numpy as np

_ROW = 64            # cells from one grid row to the next; wider than the grid, so that rows don't touch
_FRAME = _ROW * 64   # and from one frame to the next
_AROUND = [dy * _ROW + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _pairs(keys: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` in sorted ``keys`` with ``keys[j] == keys[i] + offset``."""
    at = np.minimum(np.searchsorted(keys, keys + offset), len(keys) - 1)
    found = np.flatnonzero(keys[at] == keys + offset)
    return found, at[found]


def label_cells(frame: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each grid cell the first one that it is connected to in its frame, through sides or corners.

    Cells are distinct and sorted by frame, ``y`` and ``x``.
    """
    keys, label = frame * _FRAME + (y + 1) * _ROW + x, np.arange(len(frame))
    links = [_pairs(keys, offset) for offset in _AROUND if offset > 0]
    a, b = (np.concatenate(side) for side in zip(*links))
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _strongest(own: np.ndarray, other: np.ndarray, bond: np.ndarray, flashes: np.ndarray) -> np.ndarray:
    """Whether each bond is its ``own`` cluster's strongest; then more flashes win, then the lower cell."""
    order = np.lexsort((other, -flashes[other], -bond, own))
    first = np.ones(len(order), bool)
    first[1:] = own[order][1:] != own[order][:-1]
    best = np.zeros(len(order), bool)
    best[order[first]] = True
    return best


def track_clusters(frame: np.ndarray, y: np.ndarray, x: np.ndarray, flashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clusters of touching cells and their tracks.

    Returns ``(firsts, member, track)``: the position of each cluster's lowest
    cell, each cell's cluster, and for each cluster the first one of its
    track. Two clusters of successive frames are linked when each is the
    other's strongest bond, by the number of pairs of cells that coincide or
    touch.
    """
    firsts, member = np.unique(label_cells(frame, y, x), return_inverse=True)
    total, track = np.bincount(member, flashes).astype(np.int64), np.arange(len(firsts))
    keys = frame * _FRAME + (y + 1) * _ROW + x
    links = [_pairs(keys, _FRAME + offset) for offset in _AROUND]
    now, then = (member[np.concatenate(side)] for side in zip(*links))
    if len(now):
        pairs, bond = np.unique(np.stack([now, then]), axis=1, return_counts=True)
        linked = _strongest(pairs[0], pairs[1], bond, total) & _strongest(pairs[1], pairs[0], bond, total)
        before, after = pairs[:, linked]
        track[after] = before
        while (track[track] != track).any():
            track = track[track]
    return firsts, member, track
