"""The merge list of a byte-level BPE vocabulary, and how far ahead it can make a difference."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import repeat

_NO_MERGE = 1 << 29


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token to guarantee that further input cannot change it.

    When merges are applied in order to a partial input, instability propagates left only if a merge could join
    the last stable token to an unstable one. ``depth`` tracks how far from the end an unstable token can start,
    so a single pass finds the longest such chain. Each merge must come after the merges that produce its
    operands, which is the order BPE training emits.
    """
    depth: dict[bytes, int] = defaultdict(int)
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The merge that makes {left + right!r} comes after one that uses it"
            )
        used_tokens |= {left, right}
        depth[left] = max(depth[left], len(left) + depth[right])
        depth[left + right] = max(depth[left + right], depth[left])
    return max(depth.values(), default=1)


class MergeList:
    """Encodes bytes as token ids, buffering at most twice the lookahead."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._lengths = {token_id: len(token) for token, token_id in ids.items()}
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._results = [ids[left + right] for left, right in merges]
        self.buffer_size = self.lookahead + max(self.lookahead, *self._lengths.values())

    def merge(self, data: bytes) -> list[int]:
        """Encode a short, complete input, applying the lowest-rank merge first and breaking ties left to right."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[byte] for byte in data]
        tokens.append(-1)
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(rank)
            del tokens[i], ranks[i]
            tokens[i] = merged = self._results[rank]
            ranks[i - 1] = get_rank((tokens[i - 1], merged), _NO_MERGE)
            ranks[i] = get_rank((merged, tokens[i + 1]), _NO_MERGE)
        return tokens[:-1]

    def stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the tokens of a partial input that further data cannot change, and the remaining bytes."""
        stable, offset = [], 0
        while True:
            end = min(len(data), offset + self.buffer_size)
            for token in (
                self.merge(data[offset:end]) if end - offset > self.lookahead else ()
            ):
                if offset + self._lengths[token] > end - self.lookahead:
                    break
                stable.append(token)
                offset += self._lengths[token]
            if end == len(data):
                return stable, data[offset:]

    def all_tokens(self, data: bytes) -> list[int]:
        """Encode a complete input of any length."""
        stable, remainder = self.stable_tokens(data)
        return stable + self.merge(remainder)
