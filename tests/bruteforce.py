"""Plain numpy versions of the portable k-means and both detectors, for comparison.

Row by row and deliberately naive: no Spark, no vectorised tricks beyond
numpy arrays, so that they can be read against the definitions.
"""

from __future__ import annotations

import hashlib

import numpy as np


def h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def scale(x: np.ndarray) -> np.ndarray:
    lo, hi = x.min(axis=0), x.max(axis=0)
    out = np.empty_like(x)
    for j in range(x.shape[1]):
        out[:, j] = 0.5 if hi[j] == lo[j] else (x[:, j] - lo[j]) / (hi[j] - lo[j])
    return out


def sqdist(p: np.ndarray, c: np.ndarray) -> float:
    total = 0.0
    for a, b in zip(p, c):
        total += (a - b) * (a - b)
    return total


def nearest(p, centers, exclude=None):
    best = None
    for i, c in enumerate(centers):
        if i == exclude:
            continue
        cand = (sqdist(p, c), i)
        if best is None or cand < best:
            best = cand
    return best


def fit(ids, x, k, seed=1, rounds=5):
    order = sorted(range(len(ids)), key=lambda i: (h(f"{seed}:{ids[i]}"), ids[i], tuple(x[i])))
    centers, seen = [], set()
    for i in order:
        if ids[i] in seen:
            continue
        seen.add(ids[i])
        centers.append(list(x[i]))
        if len(centers) == k:
            break
    for _ in range(rounds):
        labels = [nearest(p, centers)[1] for p in x]
        new = []
        for c in range(len(centers)):
            members = [x[i] for i in range(len(x)) if labels[i] == c]
            if not members:
                new.append(centers[c])
                continue
            sums = [sum(int(np.floor(m[j] * 1e9)) for m in members) for j in range(x.shape[1])]
            new.append([float(s) / len(members) / 1e9 for s in sums])
        centers = new
    return centers


def _stats(scores, groups):
    mean, std = {}, {}
    for g in set(groups):
        vals = [s for s, gg in zip(scores, groups) if gg == g and s is not None]
        mean[g] = float(np.mean(vals)) if vals else None
        std[g] = float(np.std(vals, ddof=1)) if len(vals) > 1 else None
    return mean, std


def centroid_detector(ids, x, k, factor=5.0, rule="sigma", seed=1, rounds=5):
    xs = scale(x)
    centers = fit(ids, xs, k, seed, rounds)
    best = [nearest(p, centers) for p in xs]
    labels = [b[1] for b in best]
    scores = [b[0] for b in best]
    mean, std = _stats(scores, labels)
    flags = []
    for s, c in zip(scores, labels):
        if rule == "sigma":
            flags.append(std[c] is not None and s > mean[c] + factor * std[c])
        else:
            flags.append(mean[c] is not None and s > factor * mean[c])
    return labels, scores, [mean[c] for c in labels], [std[c] for c in labels], flags


def knn_detector(ids, x, k=70, factor=6.2, divisor=4, target=30, neighbors=4, seed=1,
                 rounds=5, within=False, centroid_score=False):
    xs = scale(x)
    centers = fit(ids, xs, k, seed, rounds)
    labels = [nearest(p, centers)[1] for p in xs]
    sizes = {}
    for c in labels:
        sizes[c] = sizes.get(c, 0) + 1
    cut = len(xs) // (divisor * k)
    final = []
    for p, c in zip(xs, labels):
        if sizes[c] < cut and len(centers) > 1:
            final.append(nearest(p, centers, exclude=c)[1])
        else:
            final.append(c)
    rates = {c: (1.0 if sizes.get(c, 0) == 0 else min(1.0, target / sizes[c]))
             for c in range(len(centers))}
    sampled = [h(f"sample:{seed}:{i}") / 2 ** 32 < rates[f] for i, f in zip(ids, final)]
    scores = []
    for p, f in zip(xs, final):
        if centroid_score:
            scores.append(sqdist(p, centers[f]))
            continue
        ds = sorted(sqdist(p, xs[j]) for j in range(len(xs))
                    if sampled[j] and (not within or final[j] == f))
        picked = ds[1:1 + neighbors]
        scores.append(sum(picked) / len(picked) if picked else None)
    mean, std = _stats(scores, final)
    flags = [s is not None and mean[f] is not None and s > factor * mean[f]
             for s, f in zip(scores, final)]
    return labels, final, sampled, scores, flags
