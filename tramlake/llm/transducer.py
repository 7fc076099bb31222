"""Streaming BPE encoder and decoder that consume input in chunks and emit output as soon as it is final."""

import codecs
from array import array

import numpy as np

from tramlake.llm.vocabulary import Vocabulary

# A piece of up to three characters may still be a contraction. A longer piece is a run of one character class.
_MIN_RUN_LENGTH = 4


class Encoder:
    """Incremental encoder whose output is independent of chunk boundaries. Uses constant memory for any word length.

    Two buffers carry over between chunks: ``held``, a few characters whose piece or special token is still
    ambiguous, and ``unstable``, the bytes of an incomplete piece that are within the merge list's lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.held, self.unstable = "", b""

    def feed(self, chunk: str, last: bool = False) -> np.ndarray:
        """Return the token ids finalized by ``chunk``. If ``last`` is set, flush and reset for the next text."""
        ids = array("i")
        text = self.held + chunk
        consumed = 0
        safe_end = (
            len(text) if last else len(text) - self._vocabulary.longest_special + 1
        )
        for special_match in self._vocabulary.special.finditer(text):
            if special_match.start() < safe_end:
                self._read(text[consumed : special_match.start()], ids, complete=True)
                ids.append(self._vocabulary.special_ids[special_match[0]])
                consumed = special_match.end()
        end = max(consumed, safe_end)
        self.held = self._read(text[consumed:end], ids, complete=last) + text[end:]
        return np.frombuffer(ids, np.int32)

    def _read(self, text: str, ids: array, complete: bool) -> str:
        """Encode text that has no special tokens into ``ids``, and return the suffix that must be reprocessed."""
        pre_tokenizer = self._vocabulary.splitter(text)
        start = 0
        if self.unstable:
            start = pre_tokenizer.run.match(text).end()
            if start == len(text) and not complete:
                return self._continue_run(text, ids)
            ids.extend(
                self._vocabulary.merges.all_tokens(
                    self.unstable + text[:start].encode()
                )
            )
            self.unstable = b""

        pieces = pre_tokenizer.piece.findall(text, start)
        pending = pieces.pop() if pieces and not complete else ""
        if len(pending) == 1 and pieces[-1:] == ["'"]:
            pending = pieces.pop() + pending
        ids.frombytes(b"".join(map(self._vocabulary.piece_ids.__getitem__, pieces)))
        return (
            self._continue_run(pending, ids)
            if len(pending) >= _MIN_RUN_LENGTH
            else pending
        )

    def _continue_run(self, run: str, ids: array) -> str:
        """Append the stable tokens of an incomplete run, and return its last two characters for buffering.

        One identifies the run's character class, and a trailing space may belong to the next word.
        """
        stable_ids, self.unstable = self._vocabulary.merges.stable_tokens(
            self.unstable + run[:-2].encode()
        )
        ids.extend(stable_ids)
        return run[-2:]


class Decoder:
    """Incremental token id decoder. ``unfinished`` buffers up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = vocabulary.token_bytes
        self.unfinished = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Return the characters completed by ``ids``. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        data = self.unfinished + b"".join(self._token_bytes[valid_ids].tolist())
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self.unfinished = data[consumed:]
        return text
