"""Generative label model that infers the true class from noisy votes without ground truth (Ratner et al., 2016).

Each labeling function (LF) fires with its own probability given the latent class. Similar LFs make correlated errors,
so each also depends on one parent in the tree of strongest dependencies (Chow and Liu, 1968). This prevents a group of
near-duplicate LFs from outvoting the rest. Expectation-maximization fits both the probabilities and the tree from the
frequency of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 500
TOLERANCE = 1e-6
# Strength of the prior that each pair of labeling functions is independent, as a pseudocount of rows.
PRIOR_ROWS = 10


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm). The root is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Class priors and the class-conditional marginal and pairwise vote probabilities of the labeling functions.

    Arrays are indexed as ``priors[class]``, ``singles[class, lf, vote]`` and
    ``pairs[class, lf, other_lf, vote, other_vote]``.
    """

    priors: np.ndarray
    singles: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def estimated(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Estimate the most likely model given that each pattern in ``votes`` occurs ``counts[class, pattern]`` times."""
        one_hot_votes = np.eye(2)[votes]
        class_counts = counts.sum(axis=1)
        marginals = (np.einsum("cp,pia->cia", counts, one_hot_votes) + 0.5) / (
            class_counts + 1
        )[:, None, None]
        independent_joint = np.einsum("cia,cjb->cijab", marginals, marginals)
        joint = (
            np.einsum(
                "cp,pia,pjb->cijab", counts, one_hot_votes, one_hot_votes, optimize=True
            )
            + PRIOR_ROWS * independent_joint
        )
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        priors = (class_counts + 0.5) / (class_counts.sum() + 1)
        mutual_information = np.einsum(
            "c,cijab->ij", priors, joint * np.log(joint / independent_joint)
        )
        return cls(priors, marginals, joint, _maximum_spanning_tree(mutual_information))

    @property
    def accuracies(self) -> np.ndarray:
        """Accuracy of each labeling function on class 0 (first row) and class 1 (second row)."""
        return np.stack([self.singles[0, :, 0], self.singles[1, :, 1]])

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between labeling functions, conditional on the class."""
        positive_rates = self.singles[:, :, 1]
        covariances = np.einsum(
            "c,cij->ij",
            self.priors,
            self.pairs[..., 1, 1]
            - positive_rates[:, :, None] * positive_rates[:, None, :],
        )
        std_devs = np.sqrt(self.priors @ (positive_rates * (1 - positive_rates)))
        return covariances / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        log_probs = np.log(self.priors)[:, None] + np.zeros(len(votes))
        for lf_index, parent in enumerate(self.parents):
            if lf_index == parent:
                log_probs += np.log(self.singles[:, lf_index, votes[:, lf_index]])
            else:
                joint = self.pairs[:, lf_index, parent]
                log_probs += np.log(joint / joint.sum(axis=1, keepdims=True))[
                    :, votes[:, lf_index], votes[:, parent]
                ]
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labelled_counts: np.ndarray
) -> LabelModel:
    """Fit a label model to vote patterns (rows of 0 and 1) that occur ``counts`` times in the corpus.

    ``labelled_counts[class, pattern]`` counts the rows with a known class, if any. They are scaled to the same total
    weight as the corpus to keep the latent class aligned with the labels. Without labels, small pseudocounts preserve
    the initial assumption that more positive votes indicate class 1; a model with only two labeling functions would
    otherwise be unidentifiable.
    """
    positive_votes = votes.sum(axis=1)
    posterior = np.sqrt(positive_votes / positive_votes.max(initial=1))
    if labelled_counts.any():
        prior_counts = labelled_counts * counts.sum() / labelled_counts.sum()
    else:
        prior_counts = (
            np.stack([1 - posterior, posterior])
            * PRIOR_ROWS
            * votes.shape[1]
            / max(len(votes), 1)
        )
    for _ in range(MAX_ITERATIONS):
        model = LabelModel.estimated(
            votes, prior_counts + counts * np.stack([1 - posterior, posterior])
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous_posterior).max(initial=0) < TOLERANCE:
            break
    return model
