"""A generative label model for weak supervision (based on Ratner et al., 2016).

Models the votes of labelling functions (LFs) given a latent label. LFs that share words are
correlated, and treating them as independent would count the same evidence many times. Each LF
therefore also depends on one other LF, given the label. These dependencies form the tree with
maximum mutual information (Chow and Liu, 1968). The tree and the probabilities are estimated by
expectation-maximisation from the counts of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5
_MIN_ANCHORS = 300
# Probability of label 1 before fitting, indexed by the number of positive votes.
_INITIAL_PROBABILITIES = np.array([0.0, 0.3, 0.9, 0.97, 0.99])
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """A label model where ``joint[label, i, j, a, b]`` is P(label, LF i votes a, LF j votes b)."""

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit to patterns of 0/1 votes (rows), their counts, and their labels (NaN if unknown).

        Known labels anchor the meaning of the latent label. If there are too few, they are
        supplemented with pseudo-labels based on the number of positive votes.
        """
        has_label = ~np.isnan(labels)
        pseudo_labels = _INITIAL_PROBABILITIES.take(votes.sum(axis=1), mode="clip")
        n_labelled = counts[has_label].sum()
        n_unlabelled = max(counts[~has_label].sum(), 1)
        pseudo_counts = (
            ~has_label * counts * max(_MIN_ANCHORS - n_labelled, 0) / n_unlabelled
        )
        # With enough labels, downweight unlabelled documents so they cannot dominate the fit.
        if n_labelled >= _MIN_ANCHORS:
            counts = np.where(
                has_label, counts, counts * min(1.0, n_labelled / n_unlabelled)
            )
        votes = np.vstack([votes, votes])
        counts = np.append(counts, pseudo_counts)
        labels = np.append(labels, pseudo_labels)
        has_label = ~np.isnan(labels)

        probs = np.where(has_label, labels, np.tile(pseudo_labels, 2))
        for _ in range(_MAX_ITERATIONS):
            model = cls._from_beliefs(votes, counts, probs)
            prev_probs = probs
            probs = np.where(has_label, labels, model.posterior(votes))
            if np.abs(probs - prev_probs) @ counts <= _TOLERANCE * counts.sum():
                return model
        raise RuntimeError(
            f"The label model is unsettled after {_MAX_ITERATIONS} rounds"
        )

    @classmethod
    def _from_beliefs(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        n_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_lfs)
        weights = np.stack([1 - probs, probs]) * counts
        cooccurrences = np.stack([one_hot.T * weight @ one_hot for weight in weights])
        # The prior assumes that an LF is more likely to vote 1 when the label is 1.
        prior_rates = np.array([[0.99, 0.01], [0.7, 0.3]])
        prior = (
            _SMOOTHING
            * np.einsum("la,lb->lab", prior_rates, prior_rates)[:, None, None]
        )
        joint = (
            cooccurrences.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
            + prior
        )
        joint /= joint[:, :1, :1].sum()
        return cls(joint, _build_chow_liu_tree(joint))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        probs = self.joint[:, 0, 0].sum(axis=2)[:, votes[:, 0]]
        for child, parent in enumerate(self.parents[1:], 1):
            pair = self.joint[:, parent, child]
            probs *= (pair / pair.sum(axis=2, keepdims=True))[
                :, votes[:, parent], votes[:, child]
            ]
            probs /= probs.sum(axis=0)
        return probs[1] / probs.sum(axis=0)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 when it votes 1."""
        positive_vote_probs = self.joint[:, :, 0, 1].sum(axis=2)
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation between the votes of each pair of distinct LFs, given each label."""
        conditional = self.joint / self.joint.sum(axis=(3, 4), keepdims=True)
        p_i = conditional[..., 1, :].sum(axis=-1)
        p_j = conditional[..., 1].sum(axis=-1)
        std_product = np.sqrt(p_i * (1 - p_i) * p_j * (1 - p_j))
        return (conditional[..., 1, 1] - p_i * p_j) / std_product


def _build_chow_liu_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum mutual information spanning tree, rooted at LF 0."""
    p_label, p_i, p_j = (joint.sum(axis=axes, keepdims=True) for axes in ((3, 4), 4, 3))
    mutual_info = (joint * np.log(joint * p_label / (p_i * p_j))).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
