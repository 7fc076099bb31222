"""Relative Lempel-Ziv parsing of a word sequence against reference blocks."""

from collections import defaultdict
from collections.abc import Iterable, Iterator


class ReferenceIndex:
    """Reference blocks indexed by n-grams of ``min_length`` words. Matches never cross block boundaries."""

    def __init__(self, blocks: Iterable[list[bytes]], min_length: int):
        self.min_length = min_length
        self.words: list[bytes | None] = []
        self.starts = defaultdict(list)
        for block in blocks:
            for start, ngram in enumerate(
                zip(*[block[offset:] for offset in range(min_length)]), len(self.words)
            ):
                self.starts[ngram].append(start)
            self.words += [*block, None]

    def _longest_match(self, words: list[bytes], start: int) -> int:
        """Return the end of the longest match at ``start``, or ``start`` if no match reaches ``min_length``."""
        best_end = start
        for ref_start in self.starts.get(
            tuple(words[start : start + self.min_length]), ()
        ):
            end = start + self.min_length
            while (
                end < len(words) and words[end] == self.words[ref_start + end - start]
            ):
                end += 1
            best_end = max(best_end, end)
            if best_end == len(words):
                break
        return best_end

    def long_factors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the spans of greedy factors with at least ``min_length`` words. All other words are literals.

        A standard greedy parse resumes at the end of a factor, so it misses matches that start inside the factor
        and extend only slightly past it. This parser instead resumes at the first n-gram crossing the boundary,
        so the factors cover exactly the words of all n-grams found in the reference.
        """
        start = 0
        while start + self.min_length <= len(words):
            end = self._longest_match(words, start)
            if end > start:
                yield start, end
                start = end - self.min_length
            start += 1
