"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each item in a chain is a list of feature names. The score of a label sequence is the sum of the feature weights of
items labelled 1, plus a weight for each label transition. Chains have implicit start and end items with label 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tagtide.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tagtide.llm.optimize import minimize

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF model with feature ``weights`` and a transition matrix indexed as ``transitions[from_label][to_label]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Unknown features have zero weight."""
        (t00, t01), (t10, t11) = self.transitions
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features in chain:
            emission = sum(filter(None, map(self.weights.get, features)))
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        label, labels = score_1 + t10 > score_0 + t00, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], l2_penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional likelihood under a Gaussian prior with precision ``l2_penalty``."""
    feature_names = sorted(
        {name for chain in chains for features in chain for name in features}
    )
    likelihood = _CRFLikelihood(
        chains, labels, {name: index for index, name in enumerate(feature_names)}
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = likelihood.loss(params[:-4], params[-4:].reshape(2, 2))
        return nll + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    fitted = minimize(
        objective, np.zeros(len(feature_names) + 4), max_steps=150, tolerance=1e-5
    )
    return LinearChainCRF(
        dict(zip(feature_names, fitted[:-4].tolist())),
        fitted[-4:].reshape(2, 2).tolist(),
    )


class _CRFLikelihood:
    """CRF likelihood vectorized across concatenated chains, each padded at both ends with an item fixed at label 0."""

    def __init__(
        self,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        feature_index: dict[str, int],
    ):
        items = [features for chain in chains for features in ((), *chain, ())]
        self._rows = offsets_to_parent_indices(
            lengths_to_offsets([len(features) for features in items])
        )
        self._columns = np.array(
            [feature_index[name] for features in items for name in features], np.int64
        )
        self._labels = np.array(
            [label for chain in labels for label in (0, *chain, 0)], np.int64
        )
        lengths = np.array([len(chain) + 2 for chain in chains], np.int64)
        offsets = lengths_to_offsets(lengths)
        self._chains = offsets_to_parent_indices(offsets)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._steps = [
            self._firsts[lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]
        self._inner = np.setdiff1d(np.arange(len(items)), self._firsts)

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using the forward-backward algorithm."""
        scores = np.zeros((len(self._labels), 2))
        scores[:, 1] = np.bincount(self._rows, weights[self._columns], len(scores))
        scores[self._firsts, 1] = scores[self._lasts, 1] = -np.inf
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for idx in self._steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(self._steps):
            backward[idx - 1] = np.logaddexp.reduce(
                transitions + (scores[idx] + backward[idx])[:, None, :], axis=2
            )

        idx, log_z = self._inner, forward[self._lasts, 0]
        item_log_z = log_z[self._chains]
        edge_scores = (
            forward[idx - 1, :, None]
            + transitions
            + (scores[idx] + backward[idx])[:, None, :]
        )
        expected = np.exp(edge_scores - item_log_z[idx, None, None]).sum(axis=0).ravel()
        observed = np.bincount(
            2 * self._labels[idx - 1] + self._labels[idx], minlength=4
        )
        errors = np.exp(forward[:, 1] + backward[:, 1] - item_log_z) - self._labels
        nll = (
            log_z.sum()
            - scores[self._labels == 1, 1].sum()
            - observed @ transitions.ravel()
        )
        return nll, np.append(
            np.bincount(self._columns, errors[self._rows], len(weights)),
            expected - observed,
        )
