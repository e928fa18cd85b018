"""A small gradient-boosted regression-tree learner for one SKU's daily series.

It runs inside Spark tasks on the daily series of some SKUs at a time, so a
catalogue's models are fitted in parallel across the cluster. Each series holds
one row per day of the SKU's history, a few hundred rows.

The method is squared-error gradient boosting (Friedman 2001) with
second-order leaf weights and histogram split search (Chen and Guestrin
2016): features are bucketed once at their distinct values, each tree grows level by level to
``max_depth`` using one ``bincount`` per level, and every tree sees a random
``subsample`` of rows and ``colsample`` of features drawn from a generator
seeded anew for each SKU, so partitioning cannot change a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostParams:
    n_trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.08
    subsample: float = 0.9
    colsample: float = 0.9
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42


class BoostedTrees:
    """Fitted trees stored as (tree, node) arrays of a complete binary tree."""

    def __init__(self, params: BoostParams = BoostParams()):
        self.params = params

    def fit(self, X: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        vars(self).update(vars(fit_together([(X, y)], self.params)[0]))
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.atleast_2d(np.asarray(X, dtype=np.float64))
        T = self.params.n_trees
        trees = np.arange(T)[:, None]
        node = np.zeros((T, len(X)), dtype=np.int64)
        cols = np.arange(len(X))[None, :]
        for _ in range(self.params.max_depth):
            inner = ~self.is_leaf[trees, node]
            x = X[cols, self.feature[trees, node]]
            child = np.where(x < self.threshold[trees, node], 2 * node + 1, 2 * node + 2)
            node = np.where(inner, child, node)
        return self.base + self.value[trees, node].sum(axis=0)


def _draws(n: int, n_feat: int, p: BoostParams):
    """For each tree, which of ``n`` rows it is fitted on and which features it may split."""
    rng = np.random.default_rng(p.seed)
    n_cols = max(1, int(p.colsample * n_feat))
    for _ in range(p.n_trees):
        rows, chosen = rng.random(n) < p.subsample, np.zeros(n_feat, dtype=bool)
        chosen[rng.choice(n_feat, size=n_cols, replace=False)] = True
        yield rows, chosen


def fit_together(data: list[tuple[np.ndarray, np.ndarray]], params: BoostParams = BoostParams()) -> list[BoostedTrees]:
    """One model for each ``(X, y)``, as if fitted alone; all have the same features.

    The models grow in step: one array operation serves the same level of all
    their trees, which for a few hundred rows each costs little more than for one.
    """
    p, lam, mcw = params, params.reg_lambda, params.min_child_weight
    data = [(np.asarray(X, dtype=np.float64), np.asarray(y, dtype=np.float64)) for X, y in data]
    K, T, n_feat = len(data), p.n_trees, data[0][0].shape[1]
    lengths = [len(y) for _, y in data]
    model = np.repeat(np.arange(K), lengths)
    found = [[np.unique(X[:, j], return_inverse=True) for j in range(n_feat)] for X, _ in data]
    bins = np.array([np.concatenate([f[j][1] for f in found]) for j in range(n_feat)])
    n_bins = np.array([max(1, *(len(f[j][0]) for f in found)) for j in range(n_feat)])
    begin = np.r_[0, np.cumsum(n_bins)]
    cuts = np.zeros((K, begin[-1]))
    for k, f in enumerate(found):
        for j in range(n_feat):
            cuts[k, begin[j] : begin[j] + len(f[j][0])] = f[j][0]

    n_nodes = 2 ** (p.max_depth + 1) - 1
    feature, threshold = np.zeros((K, T, n_nodes), dtype=np.int64), np.zeros((K, T, n_nodes))
    is_leaf, value = np.ones((K, T, n_nodes), dtype=bool), np.zeros((K, T, n_nodes))
    base = np.array([y.mean() if len(y) else 0.0 for _, y in data])
    y, pred, all_rows = np.concatenate([y for _, y in data]), base[model], np.arange(len(model))
    # Large arrays are made once, as fresh memory costs more than the sums in it.
    widest = begin[-1] * K * 2 ** max(0, p.max_depth - 1)
    buffers, masks = np.empty((4, widest)), np.empty((2, widest), dtype=bool)
    draws = {n: _draws(n, n_feat, p) for n in set(lengths)}
    for t in range(T):
        drawn = {n: next(d) for n, d in draws.items()}
        in_sample = np.concatenate([drawn[n][0] for n in lengths])
        chosen = np.array([drawn[n][1] for n in lengths])
        grad = pred - y
        # Every row is routed through its tree as it grows, so the new tree's
        # predictions are known without a separate pass; only sampled rows
        # feed the histograms and leaf weights.
        node, fitted = np.zeros(len(model), dtype=np.int64), np.flatnonzero(in_sample)
        fitted_bins = bins.take(fitted, axis=1)
        for depth in range(p.max_depth):
            first, width = 2**depth - 1, 2**depth
            live = node >= first
            growing = live[fitted]
            if not growing.all():
                fitted, fitted_bins = fitted[growing], fitted_bins[:, growing]
            if not len(fitted):
                break
            # A group is one node of one model; feature j has n_bins[j] bins in each.
            groups = K * width
            group = model * width + node - first
            size = begin[-1] * groups
            idx = group[fitted] * n_bins[:, None]
            idx += (begin[:-1] * groups)[:, None]
            idx += fitted_bins
            idx = idx.ravel()
            G, H, score, h_right = buffers[:, :size]
            few, few_right = masks[:, :size]
            each = [slice(begin[j] * groups, begin[j + 1] * groups) for j in range(n_feat)]
            gradients, counts = np.bincount(idx, np.tile(grad[fitted], n_feat), size), np.bincount(idx, minlength=size)
            for part in each:
                np.cumsum(gradients[part].reshape(groups, -1), axis=1, out=G[part].reshape(groups, -1))
                np.cumsum(counts[part].reshape(groups, -1), axis=1, out=counts[part].reshape(groups, -1))
            H[:] = counts
            may, every = np.repeat(chosen, width, axis=0), np.arange(groups)
            g_tot = np.array([G[part].reshape(groups, -1)[:, -1] for part in each])[may.argmax(axis=1), every]
            h_tot = H[each[0]].reshape(groups, -1)[:, -1].copy()
            for part in each:
                np.subtract(g_tot[:, None], G[part].reshape(groups, -1), out=score[part].reshape(groups, -1))
                np.subtract(h_tot[:, None], H[part].reshape(groups, -1), out=h_right[part].reshape(groups, -1))
            np.less(H, mcw, out=few)
            few |= np.less(h_right, mcw, out=few_right)
            # Children's score, G^2 / (H + lam) on both sides; the parent's term is the same for every split of a node.
            for side, size_of_side in ((G, H), (score, h_right)):
                side *= side
                size_of_side += lam
                side /= size_of_side
            score += G
            np.copyto(score, -np.inf, where=few)
            best, best_feature, best_cut = np.full(groups, -np.inf), np.zeros(groups, np.int64), np.zeros(groups, np.int64)
            for j, part in enumerate(each):
                scores = score[part].reshape(groups, -1)
                cut = scores.argmax(axis=1)
                top = scores[every, cut]
                better = may[:, j] & (top > best)
                best[better], best_feature[better], best_cut[better] = top[better], j, cut[better]
            split = best - g_tot * g_tot / (h_tot + lam) > 1e-6
            k, inner = np.divmod(np.flatnonzero(split), width)
            inner += first
            feature[k, t, inner] = best_feature[split]
            threshold[k, t, inner] = cuts[k, begin[best_feature[split]] + best_cut[split] + 1]
            is_leaf[k, t, inner] = False
            moving = all_rows[live]
            moving = moving[split[group[moving]]]
            at = group[moving]
            right = bins[best_feature[at], moving] > best_cut[at]
            node[moving] = 2 * node[moving] + 1 + right
        leaf = model * n_nodes + node
        total = np.bincount(leaf[in_sample], weights=grad[in_sample], minlength=K * n_nodes)
        count = np.bincount(leaf[in_sample], minlength=K * n_nodes).astype(np.float64)
        weight = -p.learning_rate * total / (count + lam)
        value[:, t] = weight.reshape(K, n_nodes)
        pred += weight[leaf]

    models = []
    for k in range(K):
        one = BoostedTrees(p)
        one.feature, one.threshold, one.is_leaf, one.value, one.base = feature[k], threshold[k], is_leaf[k], value[k], float(base[k])
        models.append(one)
    return models


def predict_each(models: list[BoostedTrees], X: np.ndarray) -> np.ndarray:
    """Each model's prediction for its own row of ``X``."""
    feature, threshold, is_leaf, value = (np.array([getattr(m, name) for m in models]) for name in ("feature", "threshold", "is_leaf", "value"))
    own, trees = np.arange(len(models))[:, None], np.arange(feature.shape[1])[None, :]
    node = np.zeros(feature.shape[:2], dtype=np.int64)
    for _ in range(models[0].params.max_depth):
        child = 2 * node + 1 + (X[own, feature[own, trees, node]] >= threshold[own, trees, node])
        node = np.where(is_leaf[own, trees, node], node, child)
    return np.array([m.base for m in models]) + value[own, trees, node].sum(axis=1)
