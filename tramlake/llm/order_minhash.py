"""Order MinHash sketches of word sequences, and exact similarity checks to verify candidate pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tramlake.llm.alignment import within_edit_distance
from tramlake.llm.arrays import change_mask, run_starts
from tramlake.llm.words import hash_rows, mix64, windows

_MAX_MATRIX_ELEMENTS = 1 << 22
# Prevents floating-point error from rejecting a ratio that equals the threshold.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch a text by its ``picks`` smallest ``k``-word k-mers under each of ``signatures`` random permutations.

    Two texts share a signature if the same k-mers are selected and occur in the same text order. For texts that
    differ by scattered edits, the collision probability is about ``similarity ** picks``, so the default false
    negative rate at the threshold is three in a million. Reordering passages lowers the collision probability,
    just as it lowers edit similarity.
    """

    k: int = 5
    picks: int = 4
    signatures: int = 24
    threshold: float = 0.8

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return k-mer hashes in text order, made unique by their occurrence index.

        A text with fewer than ``k`` words is treated as a single k-mer.
        """
        hashes = hash_rows(
            windows(words, self.k) if len(words) >= self.k else words[None]
        )
        order = np.argsort(hashes, kind="stable")
        occurrence = np.empty(len(hashes), np.uint64)
        occurrence[order] = np.arange(len(hashes)) - run_starts(
            change_mask(hashes[order])
        )
        return mix64(hashes + occurrence)

    def sketch(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the signature matrix, with one row per text."""
        seeds = mix64(np.arange(1, self.signatures + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        selected = np.zeros((len(texts), self.signatures, self.picks + 1), np.uint64)
        selected[:, :, -1] = seeds
        for rows, words in zip(selected, texts):
            kmers = self.kmers(words)
            num_picks = min(self.picks, len(kmers))
            chunk_size = max(1, _MAX_MATRIX_ELEMENTS // len(kmers))
            for start in range(0, self.signatures, chunk_size):
                ranks = multipliers[start : start + chunk_size] * kmers.astype(
                    np.uint32
                )
                min_indices = np.argpartition(ranks, num_picks - 1, axis=1)[
                    :, :num_picks
                ]
                rows[start : start + chunk_size, :num_picks] = kmers[
                    np.sort(min_indices, axis=1)
                ]
        return (
            hash_rows(selected.reshape(-1, self.picks + 1))
            .view(np.int64)
            .reshape(len(texts), self.signatures)
        )

    def overlap_suffices(
        self, num_shared: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether Jaccard similarity meets the threshold. ``total_size`` sums both texts' k-mer counts."""
        return num_shared >= (self.threshold - ROUNDING_TOLERANCE) * (
            total_size - num_shared
        )

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether word-level edit similarity, ``1 - distance / max_length``, meets the threshold."""
        return within_edit_distance(
            left,
            right,
            int((1 - self.threshold + ROUNDING_TOLERANCE) * max(len(left), len(right))),
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        kmers = np.sort(np.concatenate([self.kmers(left), self.kmers(right)]))
        return self.overlap_suffices(
            np.count_nonzero(kmers[1:] == kmers[:-1]), len(kmers)
        ) and self.aligns(left, right)

    def overlapping(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs that meet the Jaccard threshold. The number of texts must be bounded."""
        kmers = [self.kmers(words) for words in texts]
        sizes = np.array([len(text_kmers) for text_kmers in kmers])
        all_kmers = np.concatenate(kmers)
        order = np.argsort(all_kmers)
        is_first = change_mask(all_kmers[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        text_ids = np.repeat(np.arange(len(texts)), sizes)[order[is_shared]]
        kmer_ids = np.cumsum(is_first[is_shared])

        num_shared = np.zeros((len(texts), len(texts)))
        chunk_size = max(1, _MAX_MATRIX_ELEMENTS // len(texts))
        boundaries = np.flatnonzero(change_mask(kmer_ids // chunk_size))[1:]
        for rows, columns in zip(
            np.split(text_ids, boundaries), np.split(kmer_ids % chunk_size, boundaries)
        ):
            incidence = np.zeros((len(texts), columns.max(initial=0) + 1), np.float32)
            incidence[rows, columns] = 1
            num_shared += incidence @ incidence.T
        return self.overlap_suffices(num_shared, sizes[:, None] + sizes)
