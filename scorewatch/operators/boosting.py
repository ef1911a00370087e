"""Gradient-boosted trees on log-loss, grown level by level from histograms.

Each input is cut into at most 32 ranges, so a row takes one byte per input.  For every level of a tree each partition
counts rows and adds up residuals by node, label and range; only these sums reach the driver, which picks the splits.
Only the smaller child of a split is summed: the other one has the rest of its parent.  Residuals are added as whole
numbers, so the sums, and with them the trees, don't depend on the order or the partitions of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ranges per input, the whole number that stands for a residual of 1, and the trees after which margins are computed afresh.
RANGES, UNIT, FRESH = 32, 1 << 24, 20

#: Inputs are counted together while their ranges have at most this many combinations.
COMBINATIONS = 512

#: In place of a split: all rows go left.
UNSPLIT = 255


@dataclass
class Tree:
    """A complete binary tree: for each node, level by level, the input that splits it and the last range that goes left."""

    columns: np.ndarray
    last: np.ndarray
    values: np.ndarray

    def nodes(self, codes: np.ndarray, level: int) -> np.ndarray:
        """The node of `level` that each row reaches."""
        node = np.zeros(codes.shape[1], np.uint8)
        for depth in range(level):
            right = np.zeros(len(node), bool)
            first = (1 << depth) - 1
            for i in range(1 << depth):
                if self.last[first + i] != UNSPLIT:
                    right |= (codes[self.columns[first + i]] > self.last[first + i]) & (node == i)
            node = 2 * node + right
        return node


def _margins(codes: np.ndarray, margins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """Half the log-odds after more `trees`."""
    for tree in trees:
        margins = margins + tree.values[tree.nodes(codes, len(tree.values).bit_length() - 1)]
    return margins


def _codes(cuts: Sequence[np.ndarray], values: Iterable[np.ndarray]) -> np.ndarray:
    """The range of each value; a missing one is in the last range."""
    return np.stack([np.searchsorted(c, v) for c, v in zip(cuts, values)]).astype(np.uint8)


@dataclass
class BoostedTrees:
    """Fitted trees with the upper ends of each input's ranges."""

    cuts: list[np.ndarray]
    trees: list[Tree]

    def probability(self, cols: Sequence[str]) -> Column:
        cuts, trees = self.cuts, self.trees

        def score(*columns: pd.Series) -> pd.Series:
            codes = _codes(cuts, (c.to_numpy(np.float32, na_value=np.nan) for c in columns))
            margins = _margins(codes, np.zeros(codes.shape[1], np.float32), trees)
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * margins.astype(float))))

        return F.pandas_udf(score, "double")(*[F.col(c).cast("double") for c in cols])

    def to_dict(self) -> dict:
        trees = [[t.columns.tolist(), t.last.tolist(), t.values.tolist()] for t in self.trees]
        return {"cuts": [c.tolist() for c in self.cuts], "trees": trees}

    @classmethod
    def from_dict(cls, saved: dict) -> "BoostedTrees":
        kinds = (np.uint8, np.uint8, np.float32)
        trees = [Tree(*[np.array(v, kind) for v, kind in zip(t, kinds)]) for t in saved["trees"]]
        return cls([np.array(c, np.float32) for c in saved["cuts"]], trees)


def _value_counts(blocks: Iterator[np.ndarray]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Per input, the values rounded to 10 significant bits, with their numbers of rows."""
    found: list[dict[float, int]] = []
    for block in blocks:
        rounded = ((block[:-1].view(np.uint32) + np.uint32(1 << 13)) & np.uint32(0xFFFFC000)).view(np.float32)
        found = found or [{} for _ in rounded]
        for known, line in zip(found, rounded):
            values, counts = np.unique(line[np.isfinite(line)] + np.float32(0), return_counts=True)
            for v, n in zip(values.tolist(), counts.tolist()):
                known[v] = known.get(v, 0) + n
    if found:
        yield [(np.array(list(k), np.float32), np.array(list(k.values()), np.int64)) for k in found]


def find_cuts(blocks: RDD) -> list[np.ndarray]:
    """Cuts between all values of an input, or into ranges with about as many rows each if there are more than 32 values."""
    cuts = []
    for found in zip(*blocks.mapPartitions(_value_counts).collect()):
        values, place = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
        counts = np.zeros(len(values), np.int64)
        np.add.at(counts, place, np.concatenate([n for _, n in found]))
        ends = np.arange(len(values))
        if len(values) > RANGES:
            ends = np.unique(np.searchsorted(counts.cumsum(), counts.sum() * np.arange(1, RANGES) / RANGES))
        ends = ends[ends < len(values) - 1]
        cuts.append((values[ends] + values[ends + 1]) / np.float32(2))
    return cuts


def _together(widths: Sequence[int]) -> list[list[int]]:
    """Inputs that are counted together: those with few ranges."""
    groups: list[list[int]] = []
    size = COMBINATIONS + 1
    for c in sorted(range(len(widths)), key=lambda c: widths[c]):
        if size * widths[c] > COMBINATIONS:
            groups.append([])
            size = 1
        groups[-1].append(c)
        size *= widths[c]
    return groups


def _level_sums(blocks: Iterator[tuple], tree: Tree, level: int, places: np.ndarray, widths: Sequence[int]) -> Iterator[np.ndarray]:
    """Rows and residuals by place, label and range of each input, for rows in nodes that have a place."""
    groups, n = _together(widths), int(places.max()) + 1
    shapes = [(n, 2, *[widths[c] for c in group]) for group in groups]
    totals = [np.zeros((2, np.prod(shape)), np.int64) for shape in shapes]
    for codes, fraud, margins in blocks:
        place = places[tree.nodes(codes, level)]
        if places.min() < 0:
            rows = np.flatnonzero(place >= 0)
            codes, fraud, margins, place = codes[:, rows], fraud[rows], margins[rows], place[rows]
        residuals = np.rint(4.0 * UNIT * (fraud - 1.0 / (1.0 + np.exp(-2.0 * margins))))
        start = 2 * place + fraud
        for group, shape, total in zip(groups, shapes, totals):
            code = codes[group[0]].astype(np.uint16)
            for c in group[1:]:
                code = code * np.uint16(widths[c]) + codes[c]
            key = start * int(np.prod(shape[2:])) + code
            total[0] += np.bincount(key, minlength=total.shape[1])
            total[1] += np.bincount(key, residuals, total.shape[1]).astype(np.int64)
    sums: list[np.ndarray] = [np.empty(0)] * len(widths)
    for group, shape, total in zip(groups, shapes, totals):
        for i, c in enumerate(group):
            sums[c] = total.reshape(2, *shape).sum(axis=tuple(3 + k for k in range(len(group)) if k != i))
    yield np.concatenate(sums, axis=3)


def _best_splits(sums: np.ndarray, widths: Sequence[int], positive_weight: float, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Per node, the input and the last left range that lower the weighted variance of the residuals most.

    Also the rows, weight and residuals of the left and of the right child.
    """
    nodes = np.arange(sums.shape[1])

    def measures(part: np.ndarray) -> np.ndarray:
        rows, residuals = part
        return np.stack([rows.sum(1), rows[:, 0] + positive_weight * rows[:, 1], (residuals[:, 0] + positive_weight * residuals[:, 1]) / UNIT])

    whole = measures(sums[..., : widths[0]].sum(-1, keepdims=True))
    best = 1e-12 * whole[1, :, 0]
    columns, last = np.zeros(len(nodes), np.uint8), np.full(len(nodes), UNSPLIT, np.uint8)
    left = whole[..., 0].copy()
    at = 0
    for c, width in enumerate(widths):
        below = measures(sums[..., at : at + width].cumsum(-1))[..., :-1]
        at += width
        if width == 1:
            continue
        above = whole - below
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = below[2] ** 2 / below[1] + above[2] ** 2 / above[1] - whole[2] ** 2 / whole[1]
        gain = np.where((below[0] >= min_leaf_rows) & (above[0] >= min_leaf_rows), gain, 0.0)
        k = gain.argmax(1)
        better = gain[nodes, k] > best
        best = np.where(better, gain[nodes, k], best)
        columns[better], last[better] = c, k[better]
        left[:, better] = below[:, nodes, k][:, better]
    return columns, last, left, whole[..., 0] - left


def _grow(blocks: RDD, widths: Sequence[int], depth: int, positive_weight: float, min_leaf_rows: int) -> Tree:
    """The next tree, whose leaves hold mean residuals."""
    tree = Tree(np.zeros((1 << depth) - 1, np.uint8), np.full((1 << depth) - 1, UNSPLIT, np.uint8), np.zeros(1 << depth, np.float32))
    places, sums = np.zeros(1, np.int64), None
    for level in range(depth):
        found = 0
        if places.max() >= 0:
            found = sum(blocks.mapPartitions(lambda b, level=level, places=places: _level_sums(b, tree, level, places, widths)).collect())
        if level == 0:
            sums = found
        else:
            parents, sums = sums, np.zeros((2, 1 << level, *sums.shape[2:]), np.int64)
            wanted = np.flatnonzero(places >= 0)
            sums[:, ::2] = parents
            if len(wanted):
                sums[:, wanted ^ 1] = parents[:, wanted // 2] - found[:, places[wanted]]
                sums[:, wanted] = found[:, places[wanted]]
        columns, last, left, right = _best_splits(sums, widths, positive_weight, min_leaf_rows)
        first = (1 << level) - 1
        tree.columns[first : 2 * first + 1], tree.last[first : 2 * first + 1] = columns, last
        split = np.flatnonzero(last != UNSPLIT)
        places = np.full(2 << level, -1)
        places[2 * split + (right[0] < left[0])[split]] = np.arange(len(split))
    weight, residuals = np.stack([left, right], axis=2).reshape(3, -1)[1:]
    tree.values = np.where(weight > 0, residuals / np.maximum(weight, 1e-300), 0.0).astype(np.float32)
    return tree


def fit_boosted_trees(
    blocks: RDD, rounds: int = 200, depth: int = 5, step: float = 0.1, positive_weight: float = 45.0, min_leaf_rows: int = 10
) -> BoostedTrees:
    """Boosted trees for blocks of rows (see `row_blocks`); the first tree counts whole, later ones by `step`.

    `min_leaf_rows` stands in for XGBoost's regularisation (a minimum hessian per leaf and an L2 penalty on leaf
    values): without it a depth-5 tree isolates single positives weighted 45 and the model generalises poorly.
    """
    cuts = find_cuts(blocks)
    widths = [len(c) + 1 for c in cuts]
    kept = StorageLevel.MEMORY_AND_DISK
    coded = blocks.map(lambda b: (_codes(cuts, b[:-1]), b[-1].astype(np.uint8), np.zeros(b.shape[1], np.float32))).persist(kept)
    current, trees = coded, []
    for done in range(rounds):
        if done:
            # A short lineage: now and then the margins are those of all trees, from the rows as they were first kept.
            before, new = (coded, list(trees)) if done % FRESH == 0 else (current, trees[-1:])
            older, current = current, before.map(lambda b, new=new: (b[0], b[1], _margins(b[0], b[2], new))).persist(kept)
        tree = _grow(current, widths, depth, positive_weight, min_leaf_rows)
        # The first tree stands for the labels -1 and 1, which are half the residuals of a margin of 0.
        tree.values *= np.float32(step if done else 0.5)
        trees.append(tree)
        if done and older is not coded:
            older.unpersist()
    current.unpersist()
    coded.unpersist()
    return BoostedTrees(cuts, trees)
