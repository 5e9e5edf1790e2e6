"""N-grams stored as a matrix of word ids: one row per word position, with the predicted word last."""

import numpy as np

from talkmart.llm.arrays import find_run_offsets

_KEY_BITS = 63


def stack_ngrams(*word_ids: np.ndarray) -> np.ndarray:
    """Stack arrays of word ids, using int32 if all ids fit and int64 otherwise."""
    return np.stack(
        word_ids,
        dtype=np.int32 if max(map(_max_bit_length, word_ids)) < 32 else np.int64,
    )


def find_ngram_run_offsets(ngrams: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal n-grams."""
    is_boundary = np.ones(ngrams.shape[1] + 1, bool)
    is_boundary[1:-1] = (ngrams[:, 1:] != ngrams[:, :-1]).any(axis=0)
    return np.flatnonzero(is_boundary)


def argsort_and_group_ngrams(
    ngrams: np.ndarray, kind: str = "quicksort"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams, and the run offsets of equal n-grams once sorted."""
    keys = ngrams[0].astype(np.int64)
    for word_ids in ngrams[1:]:
        # Dense ranks preserve the sort order, and their bit width is bounded by the n-gram count.
        if _max_bit_length(keys) + _max_bit_length(word_ids) > _KEY_BITS:
            keys = np.unique(keys, return_inverse=True)[1]
        if _max_bit_length(keys) + _max_bit_length(word_ids) > _KEY_BITS:
            word_ids = np.unique(word_ids, return_inverse=True)[1]
        keys <<= _max_bit_length(word_ids)
        keys |= word_ids
    order = np.argsort(keys, kind=kind)
    return order, find_run_offsets(keys.take(order))


def count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams and their counts."""
    order, run_offsets = argsort_and_group_ngrams(ngrams)
    return ngrams.take(order.take(run_offsets[:-1]), axis=1), np.diff(run_offsets)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
