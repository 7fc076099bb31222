"""A byte-level BPE tokenizer file, read into what the streaming encoder and decoder need."""

import json
import re
import sys
from array import array
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, pre_tokenizers

from tramlake.llm.merge_list import MergeList

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class PreTokenizer(NamedTuple):
    """``piece`` splits text into independently merged pieces; ``run`` matches the rest of an incomplete piece."""

    piece: re.Pattern
    run: re.Pattern


def _unicode_class_ranges() -> list[list[tuple[int, int]]]:
    """Return the code point ranges for letters, numbers and whitespace.

    The ranges come from the Unicode tables of the ``tokenizers`` library, which defines the file format. Python
    uses a different Unicode version and would split recently added scripts differently.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")[
        : 4 << 16
    ]  # Higher planes contain none of these classes.
    code_points[0xD800:0xE000] = 0
    text = code_points.tobytes().decode("utf-32-le")
    splitters = (
        pre_tokenizers.Split(Regex(f"[^{name}]+"), "removed")
        for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    return [
        [span for _, span in splitter.pre_tokenize_str(text)] for splitter in splitters
    ]


def _build_pre_tokenizer(
    class_ranges: list[list[tuple[int, int]]], limit: int
) -> PreTokenizer:
    letter, number, space = (
        "".join(
            rf"\U{start:08x}-\U{min(end, limit) - 1:08x}"
            for start, end in spans
            if start < limit
        )
        for spans in class_ranges
    )
    runs = [f"[{letter}]+", f"[{number}]+", f"[^{letter}{number}{space}]+"]
    spaces = [f"[{space}]+(?![^{space}])", f"[{space}]+"]
    piece_pattern = "|".join(
        ["'(?:[stmd]|re|ve|ll)", *(f" ?{run}" for run in runs), *spaces]
    )
    return PreTokenizer(re.compile(piece_pattern), re.compile("|".join(runs + spaces)))


def _unicode_to_bytes() -> dict[int, int]:
    """Map escaped code points back to byte values.

    The tokenizer file stores printable Latin-1 bytes as themselves, and the rest in order starting at U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(escaped_bytes, 256))


class _PieceCache(dict):
    """Bounded cache of packed token ids by piece. Only short pieces are cached."""

    def __init__(self, merges: MergeList):
        self.merges = merges

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self.merges.all_tokens(piece.encode())).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest half.
                for _ in range(_MAX_CACHED_PIECES // 2):
                    self.popitem()
            self[piece] = packed_ids
        return packed_ids


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """BPE vocabulary parsed from ``tokenizers`` JSON. Truncation, padding and post-processing settings are ignored."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        byte_decoder = _unicode_to_bytes()
        raw_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in config["model"]["vocab"]
        }
        ids = {
            raw_bytes[token]: token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = MergeList(
            ids, [(raw_bytes[left], raw_bytes[right]) for left, right in pairs]
        )
        self.piece_ids = _PieceCache(self.merges)

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.longest_special = max(map(len, self.special_ids), default=1)

        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.token_bytes = np.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], object
        )

        ranges = _unicode_class_ranges()
        self._basic = _build_pre_tokenizer(ranges, 1 << 16)
        self._full = _build_pre_tokenizer(ranges, sys.maxunicode + 1)

    def splitter(self, text: str) -> PreTokenizer:
        """Return the pre-tokenizer to use for ``text``.

        Both variants split identically, but Python matches a character class several times faster when it is
        limited to the Basic Multilingual Plane.
        """
        return self._full if _NON_BMP_PATTERN.search(text) else self._basic
