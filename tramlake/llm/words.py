"""Split batches of texts into words, and hash words and word n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_SEPARATOR = 0xFF  # This byte never occurs in valid UTF-8.


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    byte_map = bytes(range(256)).lower() if fold_case else bytes(range(256))
    return bytes(
        _SEPARATOR if byte in separators else mapped
        for byte, mapped in enumerate(byte_map)
    )


# Words are delimited by ASCII whitespace and left unchanged.
WHITESPACE_DELIMITED = _build_translation_table(
    string.whitespace.encode(), fold_case=False
)
# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``t`` are ``values[first[t]:first[t + 1]]``."""

    values: pa.StringArray
    first: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return distinct_hashes[encoded.indices.to_numpy()]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    data, offsets = text_bytes(texts)
    translated = np.frombuffer(data.translate(translation_table), np.uint8)
    in_word = translated != _SEPARATOR
    continues_word = np.zeros(len(translated) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    values = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(translated[in_word])
    )
    return Words(values, np.searchsorted(starts, offsets), starts, ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each row of unsigned integers."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes *= 0x9E3779B97F4A7C15
        hashes += column
    return mix64(hashes)


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view with ``size`` values per row, or no rows if the input is too short."""
    if len(values) < size:
        return np.empty((0, size), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, size)
