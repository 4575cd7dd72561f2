"""Inference algorithms for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

``scores[last, length - 1, label]`` is the score of the segment of ``length`` tokens ending at
token ``last``, or negative infinity if there is no such candidate. Label 0 marks tokens outside
any entity and also serves as the start and end state. ``transitions[a, b]`` is added whenever
a segment labelled ``b`` follows one labelled ``a``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

OUTSIDE = 0

Segment = tuple[int, int, int]


def viterbi_decode(
    scores: Iterable[np.ndarray], transitions: np.ndarray
) -> list[Segment]:
    """Return the best segmentation as ``(start, end, label)`` tuples, streaming scores by token."""
    entry_scores = transitions[[OUTSIDE]]
    length_backptrs = []
    label_backptrs = []
    for token_scores in scores:
        entry_scores = entry_scores[: len(token_scores)]
        path_scores = entry_scores + token_scores[: len(entry_scores)]
        next_scores = path_scores.max(axis=0)[:, None] + transitions
        length_backptrs.append(bytes(path_scores.argmax(axis=0).astype(np.uint8)))
        label_backptrs.append(bytes(next_scores.argmax(axis=0).astype(np.uint8)))
        entry_scores = np.concatenate(
            [next_scores.max(axis=0, keepdims=True), entry_scores]
        )
    segments = []
    end = len(length_backptrs)
    label = OUTSIDE
    while end:
        label = label_backptrs[end - 1][label]
        start = end - 1 - length_backptrs[end - 1][label]
        segments.append((start, end, label))
        end = start
    return segments[::-1]


def compute_expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts using forward-backward."""
    num_tokens, max_length, num_labels = scores.shape
    logsumexp = np.logaddexp.reduce
    # Row `max_length - 1 + n` corresponds to segments starting at token n. Earlier rows pad the
    # sliding windows.
    alpha = np.full((num_tokens + max_length, num_labels), -np.inf)
    alpha[max_length - 1] = transitions[OUTSIDE]
    log_marginals = np.empty_like(scores)
    alpha_end = np.empty((num_tokens, num_labels))
    for last in range(num_tokens):
        log_marginals[last] = alpha[last : last + max_length][::-1] + scores[last]
        alpha_end[last] = logsumexp(log_marginals[last])
        alpha[last + max_length] = logsumexp(alpha_end[last][:, None] + transitions)

    beta = np.full_like(alpha, -np.inf)
    beta[-1, OUTSIDE] = -alpha[-1, OUTSIDE]
    for last in reversed(range(num_tokens)):
        beta_end = logsumexp(transitions + beta[last + max_length], axis=1)
        log_marginals[last] += beta_end
        window = beta[last : last + max_length][::-1]
        np.logaddexp(window, scores[last] + beta_end, out=window)
    transition_counts = np.exp(
        alpha_end[:, :, None] + transitions + beta[max_length:, None, :]
    ).sum(axis=0)
    transition_counts[OUTSIDE] += np.exp(alpha[max_length - 1] + beta[max_length - 1])
    return np.exp(log_marginals), transition_counts
