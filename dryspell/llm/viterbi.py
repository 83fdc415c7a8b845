"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from dryspell.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)


def viterbi_decode(
    scores: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the best-path label for each symbol. ``offsets`` splits ``symbols`` into sequences.

    A path's score starts at ``priors[label]``, adds ``scores[symbol, label]`` at every step and
    subtracts ``penalty`` per label switch. Ties prefer the current label, then the lowest index.
    Sequences advance in lockstep, longest first, so each step is vectorized over all active ones.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = (-lengths[longest_first]).searchsorted(
        -np.arange(lengths.max(initial=0))
    )
    positions = offsets[longest_first][
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + counts_to_parent_indices(n_active)
    steps = list(zip(counts_to_offsets(n_active).tolist(), n_active.tolist()))
    symbols_by_step = symbols[positions]

    # Path scores are relative to the best path, from which a label switch always originates.
    path_scores = np.tile(priors - priors.max(), (len(lengths), 1)).astype(scores.dtype)
    best_labels = np.empty(len(symbols), np.int16)
    is_switch = np.zeros((len(symbols), len(priors)), bool)
    sequence_indices = np.arange(len(lengths))
    for start, count in steps:
        step = slice(start, start + count)
        current = path_scores[:count]
        if start:
            np.less(current, -penalty, out=is_switch[step])
            np.maximum(current, -penalty, out=current)
        current += scores.take(symbols_by_step[step], axis=0)
        best_labels[step] = best = current.argmax(axis=1)
        current -= current[sequence_indices[:count], best][:, np.newaxis]

    labels = np.empty(len(symbols), np.int16)
    current = np.zeros(len(lengths), np.intp)
    use_best_label = np.ones(len(lengths), bool)
    for start, count in reversed(steps):
        step = slice(start, start + count)
        step_labels = current[:count]
        np.copyto(step_labels, best_labels[step], where=use_best_label[:count])
        labels[positions[step]] = step_labels
        use_best_label[:count] = is_switch[step][sequence_indices[:count], step_labels]
    return labels
