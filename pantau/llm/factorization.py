"""A factorization machine over hashed terms for a yes/no label, trained with numpy on a bounded sample.

score = sigmoid(bias + sum of w[i] + sum over pairs of <v[i], v[j]>), for the
distinct terms i, j of a text. The factors v let a pair of terms count for
more, or less, than the two terms on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FactorizationMachine:
    bias: float
    terms: np.ndarray  # hashes of the terms that count, ascending
    weights: np.ndarray  # one for each term
    factors: np.ndarray  # terms x factors

    def scores(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities of label 1. ``hashes`` holds the terms of all texts in a row,
        ``starts`` where each text starts (one entry more than texts)."""
        if not len(self.terms):
            return np.full(len(starts) - 1, sigmoid(np.float64(self.bias)))
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[place] == hashes
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known]
        keys = np.unique(rows * len(self.terms) + place[known])  # each term once in a text
        starts = np.searchsorted(keys, np.arange(len(starts)) * len(self.terms))
        terms = keys % len(self.terms)
        return sigmoid(self.bias + row_sums(self.weights[terms], starts) + self.pairs(terms, starts)[0])

    def pairs(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text what its pairs add; the factors of its terms, and their sums."""
        own = self.factors[terms]
        summed = row_sums(own, starts)
        return 0.5 * ((summed ** 2).sum(1) - row_sums((own ** 2).sum(1), starts)), own, summed


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; 0 for empty rows."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


def train(hashes: np.ndarray, starts: np.ndarray, labels: np.ndarray, factors: int = 4, epochs: int = 20,
          rate: float = 0.2, decay: float = 1e-5, departure: float = 3.0, batch: int = 256,
          seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss; the terms of a text must be distinct.

    Terms whose texts have label 1 about as often as all texts are left out:
    ``departure`` is the least distance from the expected count, in standard
    deviations with a margin for rare terms. Else rare words learn the sample by heart.
    """
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    known, terms = np.unique(hashes, return_inverse=True)
    rows = np.bincount(terms, minlength=len(known))
    ones = np.bincount(terms, np.repeat(labels, np.diff(starts)), minlength=len(known))
    telling = np.abs(ones - rows * share) >= departure * np.sqrt(rows * share * (1 - share) + 4)
    keep = telling[terms]
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    terms = (np.cumsum(telling) - 1)[terms[keep]]
    known = known[telling]
    n = len(known)
    model = FactorizationMachine(float(np.log(share / (1 - share))), known, np.zeros(n),
                                 rng.normal(0, 0.01, (n, factors)))
    seen_w, seen_v = np.full(n, 1e-7), np.full((n, factors), 1e-7)
    for _ in range(epochs if n else 0):
        order = rng.permutation(len(labels))
        for picked in (order[i:i + batch] for i in range(0, len(order), batch)):
            size = starts[picked + 1] - starts[picked]
            cut = np.concatenate([[0], np.cumsum(size)])
            own = terms[np.repeat(starts[picked] - cut[:-1], size) + np.arange(cut[-1])]
            pairs, v, summed = model.pairs(own, cut)
            error = sigmoid(model.bias + row_sums(model.weights[own], cut) + pairs) - labels[picked]
            each = np.repeat(error, size)
            pull = each[:, None] * (np.repeat(summed, size, axis=0) - v)
            grad_w = np.bincount(own, each, n) / len(picked) + decay * model.weights
            grad_v = np.stack([np.bincount(own, pull[:, f], n) for f in range(factors)], 1) / len(picked)
            grad_v += decay * model.factors
            seen_w += grad_w ** 2
            seen_v += grad_v ** 2
            model.weights -= rate * grad_w / np.sqrt(seen_w)
            model.factors -= 0.3 * rate * grad_v / np.sqrt(seen_v)
            model.bias -= rate * error.mean()
    return model
