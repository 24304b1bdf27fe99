"""Trees of one model grown inside a task, and trees applied to batches of rows.

``trees`` calls these where every model's training rows fit a task: a bag holds all targets and as many
others, so hundreds of models are then fitted by one shuffle.  Splits, gains and leaf values follow the same
rules as in the jobs that grow larger models level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

TREE_ROWS = 2_000_000  #: rows of several trees that grow together


class Rows(NamedTuple):
    """Binned inputs with gradient, Hessian and weight, and the tree that each row belongs to."""

    bins: np.ndarray
    g: np.ndarray
    h: np.ndarray
    c: np.ndarray
    tree: np.ndarray


class Growth(NamedTuple):
    """Split nodes of the trees (tree, node, feature, bin, gain) and the leaf that each row reached."""

    splits: list[tuple[np.ndarray, ...]]
    node: np.ndarray


def grow(rows: Rows, trees: int, depth: int, min_leaf: float, lam: float, subset: int | None = None, rng: np.random.Generator | None = None) -> Growth:
    """Grow ``trees`` trees by the histogram split of largest gain, ties to the first feature and lowest bin.

    With ``subset`` each node chooses among that many random features.
    """
    width, bins = rows.bins.shape[1], int(rows.bins.max(initial=0)) + 1
    node, splits = np.zeros(len(rows.g), np.int64), []
    active = np.arange(len(rows.g))
    for level in range(depth):
        first, cells = (1 << level) - 1, trees << level
        cell = (rows.tree[active] << level) + node[active] - first
        at = cell * bins
        left = np.empty((3, cells, width, bins))
        for f in range(width):
            where = at + rows.bins[active, f]
            for k, values in enumerate((rows.g, rows.h, rows.c)):
                left[k, :, f] = np.bincount(where, values[active], cells * bins).reshape(cells, bins)
        left = left.cumsum(-1)
        total = left[..., -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] ** 2 / (left[1] + lam) + right[0] ** 2 / (right[1] + lam) - total[0] ** 2 / (total[1] + lam)
        allowed = (left[2] >= min_leaf) & (right[2] >= min_leaf) & (left[1] > 0) & (right[1] > 1e-12 * total[1])
        if subset is not None and subset < width:
            allowed &= (rng.random((cells, width)).argsort(1).argsort(1) < subset)[..., None]
        gain = np.round(gain, 9)  # equal splits differ by the order of their sums
        gain = np.where(allowed & (gain > 1e-12), gain, -np.inf).reshape(cells, -1)
        best = gain.argmax(1)
        good = np.flatnonzero(gain[np.arange(cells), best] > 0)
        if not len(good):
            break
        feature, cut = np.divmod(best, bins)
        splits.append((good >> level, (good & ((1 << level) - 1)) + first, feature[good], cut[good], gain[good, best[good]]))
        split = np.zeros(cells, bool)
        split[good] = True
        active, cell = active[split[cell]], cell[split[cell]]
        node[active] = 2 * node[active] + 1 + (rows.bins[active, feature[cell]] > cut[cell])
    return Growth(splits, node)


def _nodes(growth: Growth, rows: Rows, first_tree: int, value) -> tuple[np.ndarray, ...]:
    """The grown trees as columns tree, node, f, b, value; leaves have a feature of -1, splits their gain for a value."""
    leaf, at = np.unique(rows.tree << 32 | growth.node, return_inverse=True)
    values = value(np.bincount(at, rows.g), np.bincount(at, rows.h))
    none = np.full(len(leaf), -1)
    parts = [*growth.splits, (leaf >> 32, leaf & 0xFFFFFFFF, none, none, values)]
    tree, *rest = (np.concatenate(x) for x in zip(*parts))
    return tree + first_tree, *rest


def _table(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(["tree", "node", "f", "b", "value"], map(np.concatenate, zip(*parts)))))


def _seeded(seed: int, key: tuple) -> np.random.Generator:
    return np.random.default_rng([seed, *(int(k) & 0xFFFFFFFF for k in key)])


def forest_nodes(rows: pd.DataFrame, key: tuple, trees: int, depth: int, min_leaf: float, subset: int, seed: int) -> pd.DataFrame:
    """A forest on bootstrap samples; leaves hold the weighted share of positives."""
    rng = _seeded(seed, key)
    bins = np.stack(rows["_bins"].to_numpy()).astype(np.int64)
    y, w = rows["_y"].to_numpy(float), rows["_w"].to_numpy(float)
    out, together = [], max(1, TREE_ROWS // len(rows))
    for first in range(0, trees, together):
        count = min(together, trees - first)
        drawn = rng.poisson(1.0, (count, len(rows))) * w
        tree, row = np.nonzero(drawn)
        weight = drawn[tree, row]
        own = Rows(bins[row], weight * y[row], weight, weight, tree)
        out.append(_nodes(grow(own, count, depth, min_leaf, 0.0, subset, rng), own, first, lambda g, h: g / h))
    return _table(out)


def boosting_nodes(rows: pd.DataFrame, rounds: int, depth: int, step: float, min_leaf: float, lam: float) -> pd.DataFrame:
    """Boosted trees under log loss with Newton leaves; the prior's log odds are the value of tree -1."""
    bins = np.stack(rows["_bins"].to_numpy()).astype(np.int64)
    y, w = rows["_y"].to_numpy(float), rows["_w"].to_numpy(float)
    prior = np.log(max(1e-12, (w * y).sum()) / max(1e-12, (w * (1 - y)).sum()))
    margin, one = np.full(len(y), prior), np.zeros(len(y), np.int64)
    out = [tuple(np.array([x]) for x in (-1, 0, -1, -1, prior))]
    for number in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        own = Rows(bins, w * (y - p), w * p * (1 - p), w, one)
        growth = grow(own, 1, depth, min_leaf, lam)
        out.append(_nodes(growth, own, number, lambda g, h: step * g / (h + lam)))
        values = np.zeros(2 << depth)
        values[out[-1][1]] = out[-1][4]  # splits have no rows
        margin += values[growth.node]
    return _table(out)


class Trees(NamedTuple):
    """Trees of several models as arrays over (tree, node); a feature of -1 ends a branch."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    starts: np.ndarray  #: each model's first tree
    priors: np.ndarray | None  #: of boosted models


def arrays(splits: pd.DataFrame, leaves: pd.DataFrame, priors: pd.DataFrame | None, keys: list[str], depth: int) -> Trees:
    """Tables of split nodes, leaf values and, for boosting, priors ``_f0`` as arrays; ``keys`` name a model."""
    models = leaves[[*keys, "tree"]].drop_duplicates().sort_values([*keys, "tree"]).reset_index(drop=True)
    models["place"] = models.index
    shape = (len(models), 2 << depth)
    feature, cut, value = np.full(shape, -1, np.int16), np.zeros(shape, np.int16), np.zeros(shape)
    own = splits.merge(models, on=[*keys, "tree"])
    feature[own.place, own.node], cut[own.place, own.node] = own.f, own.b
    own = leaves.merge(models, on=[*keys, "tree"])
    value[own.place, own.node] = own.value
    first = models.drop_duplicates(keys)
    ordered = None if priors is None else first.merge(priors, on=keys, how="left")._f0.to_numpy()
    return Trees(feature, cut, value, first.place.to_numpy(), ordered)


def mean_score(trees: Trees, bins: np.ndarray, depth: int) -> np.ndarray:
    """Mean over the models: a forest's mean leaf, a boosted model's probability."""
    out, every = np.empty(len(bins)), np.arange(len(trees.feature))
    for start in range(0, len(bins), max(1, (1 << 21) // len(every))):
        part = bins[start : start + max(1, (1 << 21) // len(every))]
        node, row = np.zeros((len(part), len(every)), np.int64), np.arange(len(part))[:, None]
        for _ in range(depth):
            feature = trees.feature[every, node]
            node = np.where(feature < 0, node, 2 * node + 1 + (part[row, feature] > trees.cut[every, node]))
        value = trees.value[every, node]
        if trees.priors is None:
            out[start : start + len(part)] = value.mean(1)
        else:
            out[start : start + len(part)] = (1 / (1 + np.exp(-np.add.reduceat(value, trees.starts, 1) - trees.priors))).mean(1)
    return out
