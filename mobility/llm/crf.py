"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are processed in batches. They are packed in time-major order, longest first, so that
one vectorized operation advances every active sequence without padding.
"""

from dataclasses import dataclass

import numpy as np

from mobility.llm.batches import run_start_mask, ranges
from mobility.llm.fitting import minimise

BATCH_TOKENS = 2**17


class SequenceLayout:
    """The packed layout of concatenated sequences, built from a mask of sequence starts.

    ``order`` holds the token indices in time-major order. For each time step after the first,
    ``steps`` holds its slice of ``order`` and the slice of the same sequences at the previous step.
    """

    def __init__(self, is_start: np.ndarray):
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        seq_indices = ranges(np.zeros_like(batch_sizes), batch_sizes)
        sorted_starts = starts[np.argsort(-lengths, kind="stable")]
        self.order = sorted_starts[seq_indices] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self.firsts = slice(0, len(starts))
        offsets = [0, *np.cumsum(batch_sizes).tolist()]
        self.steps = [
            (slice(start, end), slice(prev_start, prev_start + end - start))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, tag) and transition weights per (tag, next tag)."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Run ``viterbi`` on any number of sequences, in batches to bound memory usage."""
        starts = np.flatnonzero(is_start)
        split_indices = starts[run_start_mask(starts // BATCH_TOKENS)][1:]
        batches = zip(
            np.split(features, split_indices, axis=1), np.split(is_start, split_indices)
        )
        return np.concatenate(
            [self.viterbi(batch, SequenceLayout(mask)) for batch, mask in batches]
        )

    def viterbi(self, features: np.ndarray, layout: SequenceLayout) -> np.ndarray:
        """Return the most likely tag path for each sequence. ``features`` has a column per token."""
        scores = np.ascontiguousarray(self._scores(features[:, layout.order]).T)
        transitions = self.transition[:, :, None]
        for curr, prev in layout.steps:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)

        scores = np.ascontiguousarray(scores.T)
        incoming_transitions = self.transition.T.copy()
        path = scores.argmax(axis=1)
        for curr, prev in reversed(layout.steps):
            path[prev] = (scores[prev] + incoming_transitions[path[curr]]).argmax(
                axis=1
            )
        tags = np.empty_like(path)
        tags[layout.order] = path
        return tags

    def expectations(
        self, packed_features: np.ndarray, layout: SequenceLayout
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm.

        Returns the log partition function, per-token tag marginals and expected transition counts.
        """
        scores = self._scores(packed_features)
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores)
        transitions = np.exp(self.transition)
        scale = emissions.sum(axis=1, keepdims=True)
        forward = emissions / scale
        for curr, prev in layout.steps:
            unnormalized = forward[prev] @ transitions * emissions[curr]
            scale[curr] = unnormalized.sum(axis=1, keepdims=True)
            forward[curr] = unnormalized / scale[curr]

        backward = np.ones_like(emissions)
        pair_weights = np.zeros_like(transitions)
        for curr, prev in reversed(layout.steps):
            backward_message = emissions[curr] * backward[curr] / scale[curr]
            backward[prev] = backward_message @ transitions.T
            pair_weights += forward[prev].T @ backward_message
        return (
            np.log(scale).sum() + max_scores.sum(),
            forward * backward,
            pair_weights * transitions,
        )

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emission.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emission.take(template, axis=0)
        return scores


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    layout: SequenceLayout,
    shape: tuple[int, int],
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``tags`` with an L2 penalty.

    ``shape`` is ``(num_features, num_tags)``. Unseen features get zero weight.
    """
    num_tags = shape[1]
    feature_ids, packed_features = np.unique(
        features[:, layout.order], return_inverse=True
    )
    packed_features, tags = packed_features.reshape(features.shape), tags[layout.order]
    flat_indices = (
        packed_features[:, :, None] * num_tags + np.arange(num_tags)
    ).reshape(len(features), -1)

    def count_features(
        marginals: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        emission_counts = sum(
            np.bincount(row, marginals.ravel(), len(feature_ids) * num_tags)
            for row in flat_indices
        )
        return np.concatenate([emission_counts, transition_counts.ravel()])

    one_hot_tags = np.eye(num_tags)[tags]
    observed_transitions = sum(
        (one_hot_tags[prev].T @ one_hot_tags[curr] for curr, prev in layout.steps),
        np.zeros((num_tags, num_tags)),
    )
    observed = count_features(one_hot_tags, observed_transitions)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(-1, num_tags)
        model = LinearChainCRF(weights[:-num_tags], weights[-num_tags:])
        log_partition, marginals, transition_counts = model.expectations(
            packed_features, layout
        )
        loss = log_partition - observed @ params + l2_penalty * (params @ params) / 2
        return (
            loss,
            count_features(marginals, transition_counts)
            - observed
            + l2_penalty * params,
        )

    with np.errstate(all="ignore"):
        best_params = minimise(objective, np.zeros(len(observed)), tolerance=0.002)
    weights = best_params.reshape(-1, num_tags).astype(np.float32)
    emission = np.zeros(shape, np.float32)
    emission[feature_ids] = weights[:-num_tags]
    return LinearChainCRF(emission, weights[-num_tags:])
