"""Sentence segmentation and word stem features for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramlake.llm.arrays import change_mask, distinct_pairs, ranges
from tramlake.llm.words import ALPHANUMERIC, split_words, text_bytes

STEM_LENGTHS = range(4, 11)
# Non-ASCII punctuation to trim from either end of a word.
_QUOTES_AND_DASHES = "“”„‘’‚«»‹›¿¡…–—"


def _stems(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Return word indices and stems, sorted by word index. A stem is a prefix, or the full word plus a space."""
    normalised = pc.utf8_lower(pc.utf8_trim(words, _QUOTES_AND_DASHES))
    lengths = pc.utf8_length(normalised).to_numpy()
    index_chunks = [np.arange(len(words))]
    stems = [pc.binary_join_element_wise(normalised, "", " ")]
    for length in STEM_LENGTHS:
        index_chunks.append(np.flatnonzero(lengths >= length))
        stems.append(
            pc.utf8_slice_codeunits(normalised.take(index_chunks[-1]), 0, length)
        )
    word_indices = np.concatenate(index_chunks)
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], pa.concat_arrays(stems).take(order)


class Sentences:
    """Split texts into sentences of at least one word, at newlines or at ``.``, ``!`` or ``?`` before a space."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts, ALPHANUMERIC)
        encoded = self._words.values.dictionary_encode()
        self._spelling = encoded.indices.to_numpy()
        self._spellings = len(encoded.dictionary)
        self._stem_owner, self._stems = _stems(encoded.dictionary)

        data, self._offsets = text_bytes(texts)
        self._bytes = np.frombuffer(data, np.uint8)
        is_end = self._bytes == ord("\n")
        is_end[:-1] |= np.isin(self._bytes[:-1], list(b".!?")) & (
            self._bytes[1:] == ord(" ")
        )
        is_start = np.zeros(len(self._spelling) + 1, bool)
        is_start[np.searchsorted(self._words.byte_starts, np.flatnonzero(is_end))] = (
            is_start[self._words.first]
        ) = True
        self._sentence = np.cumsum(is_start[:-1]) - 1
        self._first_word = np.flatnonzero(is_start)

        self.row = self._words.rows()[self._first_word[:-1]]
        self.per_text = np.bincount(self.row, minlength=len(texts))

    def _stems_in(
        self, group_ids: np.ndarray, stem_ids: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return group and stem IDs for each distinct word per group, sorted by group. Null stem IDs are skipped."""
        stem_word_ids = self._stem_owner[stem_ids.is_valid().to_numpy(False)]
        counts = np.bincount(stem_word_ids, minlength=self._spellings)
        has_stems = counts[self._spelling] > 0
        group_ids, word_ids = distinct_pairs(
            group_ids[has_stems], self._spelling[has_stems]
        )
        pair_indices, stem_indices = ranges(
            (np.cumsum(counts) - counts)[word_ids], counts[word_ids]
        )
        return group_ids[pair_indices], stem_ids.drop_null().to_numpy()[stem_indices]

    def stems_by_text(self) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Return the stem vocabulary and the distinct (text index, stem ID) pairs as parallel arrays."""
        encoded = self._stems.dictionary_encode()
        return encoded.dictionary, *distinct_pairs(
            *self._stems_in(self._words.rows(), encoded.indices)
        )

    def with_cues(
        self, cues: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the sentences that contain any stem in ``cues``.

        Return their IDs and, for each match, its index into those IDs and its index into ``cues``.
        """
        sentence_ids, cue_ids = self._stems_in(
            self._sentence, pc.index_in(self._stems, cues)
        )
        is_first = change_mask(sentence_ids)
        return sentence_ids[is_first], np.cumsum(is_first) - 1, cue_ids

    def spans(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Return each sentence's start and end code point offsets within its text, from first word to last."""
        continuations = np.flatnonzero(self._bytes >> 6 == 0b10)
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset)
            for offset in (
                self._offsets[self.row[sentence_ids]],
                self._words.byte_starts[self._first_word[sentence_ids]],
                self._words.byte_ends[self._first_word[sentence_ids + 1] - 1],
            )
        )
        return [start - text_start, end - text_start]
