"""Smoothed n-gram probabilities in an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams use the layout in :mod:`talkmart.llm.ngram_arrays`. Level ``d`` of the trie has a node for
each distinct prefix of ``d`` words and is stored as two monotone sequences:

* ``pointers`` holds the offset of each parent's first child.
* ``words`` holds the children's word ids, shifted to start where the previous parent's range ended.
  Finding a child therefore takes one successor search, relative to its context.

Probabilities are quantized to one-byte costs: ``-log10`` in steps of ``1 / COSTS_PER_DECADE``.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from talkmart.llm import elias_fano
from talkmart.llm.arrays import sizes_to_offsets, find_run_offsets
from talkmart.llm.elias_fano import EliasFano
from talkmart.llm.ngram_arrays import find_ngram_run_offsets

COSTS_PER_DECADE = 16

# Absolute discount, subtracted from each count and redistributed to the lower-order model.
DISCOUNT = 0.75


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantize probabilities to costs. The log10 error is at most 1/32 for values down to 1e-16."""
    return (
        np.rint(-COSTS_PER_DECADE * np.log10(probabilities))
        .clip(0, 255)
        .astype(np.uint8)
    )


def build(
    ngrams: np.ndarray, counts: np.ndarray, lower_order_costs: np.ndarray
) -> bytes:
    """Build a serialized trie from sorted, distinct n-grams.

    Discounted counts are interpolated with ``lower_order_costs``, the cost of each n-gram's last
    word given a context that is one word shorter.
    """
    context_offsets = find_ngram_run_offsets(ngrams[:-1])
    num_successors = np.diff(context_offsets)
    totals = np.add.reduceat(counts, context_offsets[:-1])
    backoffs = DISCOUNT * num_successors / totals
    probabilities = (counts - DISCOUNT) / np.repeat(totals, num_successors)
    probabilities += np.repeat(backoffs, num_successors) * 10.0 ** (
        lower_order_costs / -COSTS_PER_DECADE
    )

    sections = [
        quantize_probabilities(probabilities).tobytes(),
        quantize_probabilities(backoffs).tobytes(),
    ]
    for depth, word_ids in enumerate(ngrams):
        parents = find_ngram_run_offsets(ngrams[:depth])
        nodes = find_ngram_run_offsets(ngrams[: depth + 1])
        pointers = np.searchsorted(nodes, parents)
        words = word_ids[nodes[:-1]].astype(np.int64)
        words += np.repeat(
            sizes_to_offsets(words[pointers[1:] - 1] + 1)[:-1], np.diff(pointers)
        )
        sections += [elias_fano.encode(pointers), elias_fano.encode(words)]
    header = np.array([len(sections), *map(len, sections)], "<i8")
    return b"".join([header.tobytes(), *sections])


@dataclass(frozen=True)
class _TrieLevel:
    pointers: EliasFano
    words: EliasFano

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word id) pair, or -1 if there is none."""
        run_offsets = find_run_offsets(parents)
        starts = self.pointers[parents[run_offsets[:-1]]]
        ends = self.pointers[parents[run_offsets[:-1]] + 1]
        bases = np.where(starts > 0, self.words[np.maximum(starts - 1, 0)] + 1, 0)
        targets = word_ids + np.repeat(bases, np.diff(run_offsets))
        positions = np.minimum(
            self.words.successor(targets), np.repeat(ends - 1, np.diff(run_offsets))
        )
        return np.where(self.words[positions] == targets, positions, -1)


class NgramTrie:
    """Reads the output of :func:`build` in place from a buffer such as a memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        data = np.frombuffer(buffer, np.uint8)
        header_size = 8 * (1 + int(data[:8].view("<i8")[0]))
        offsets = header_size + sizes_to_offsets(data[8:header_size].view("<i8"))
        self._costs, self._backoffs, *encoded = (
            data[start:end] for start, end in pairwise(offsets)
        )
        self._levels = [
            _TrieLevel(EliasFano(pointers), EliasFano(words))
            for pointers, words in zip(encoded[::2], encoded[1::2], strict=True)
        ]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's cost and whether it is missing. Sorted input shares prefix lookups.

        A missing n-gram gets the backoff cost of its context, or 0 if the context is also missing.
        """
        num_ngrams = ngrams.shape[1]
        costs = np.zeros(num_ngrams, np.int64)
        is_missing = np.ones(num_ngrams, bool)
        matched = np.arange(num_ngrams if len(self._costs) else 0)
        nodes = np.zeros_like(matched)
        for depth, level in enumerate(self._levels, 1):
            if depth == len(self._levels):
                costs[matched] = self._backoffs[nodes]
            prefixes = ngrams[:depth].take(matched, axis=1)
            run_offsets = find_ngram_run_offsets(prefixes)
            children = level.children(
                nodes[run_offsets[:-1]], prefixes[-1].take(run_offsets[:-1])
            )
            nodes = np.repeat(children, np.diff(run_offsets))
            matched = matched[nodes >= 0]
            nodes = nodes[nodes >= 0]
        costs[matched], is_missing[matched] = self._costs[nodes], False
        return costs, is_missing
