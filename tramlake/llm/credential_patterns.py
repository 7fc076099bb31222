"""Pattern-based detection of candidate credentials in a single document."""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from tramlake.llm.arrays import merge_spans, overlaps

BASE_KINDS = ("assign", "access", "hex")

# The "value" group captures the secret. Matches of these three patterns are always reported.
_BASE_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    "access": r"(?P<value>AKIA[A-Z0-9]{16,})",
    "hex": r"(?P<value>[0-9a-f]{24,})",
}
# Looser patterns, reported only if corpus-wide counts show the value is not a widely copied example.
_LOOSE_PATTERNS = {
    "provider": r"\b(?P<value>(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    "url_password": r"://[^\s:/@]+:(?P<value>[^\s/@]+)@",
    "random": r"(?P<value>[A-Za-z0-9+_-]{24,})",
}
_MIN_VALUE_LENGTH = 6
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx", re.IGNORECASE
)

_COMPILED = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in (_BASE_PATTERNS | _LOOSE_PATTERNS).items()
}

# Prefilter that matches any text containing a candidate. Compatible with Arrow's linear-time regex engine (RE2).
ANY_CANDIDATE_PATTERN = "|".join(
    pattern.pattern.replace("?P<value>", "?:") for pattern in _COMPILED.values()
)


class Candidate(NamedTuple):
    """A match with code point offsets. The secret spans ``value_start`` to ``value_end``; only its hash is stored."""

    start: int
    end: int
    kind: str
    value_start: int
    value_end: int
    value_hash: str
    looks_live: bool


def _shannon_entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)


def _looks_generated(value: str) -> bool:
    """Detect generated keys, which unlike words and identifiers switch often between digits, upper and lower case."""
    runs = re.findall(r"[0-9]+|[A-Z]+|[a-z]+", value)
    has_all_classes = all(
        any(map(has_class, runs))
        for has_class in (str.isdigit, str.isupper, str.islower)
    )
    return (
        has_all_classes
        and len(runs) >= 0.45 * len(value)
        and _shannon_entropy(value) >= 3.8
    )


def _build_candidate(kind: str, match: re.Match, span: tuple[int, int]) -> Candidate:
    value = match["value"]
    looks_live = _shannon_entropy(value) >= 2 and not _PLACEHOLDER.search(value)
    return Candidate(
        *span,
        kind,
        *match.span("value"),
        hashlib.sha256(value.encode()).hexdigest(),
        looks_live
    )


def _find_matches(kind: str, text: str) -> list[re.Match]:
    return [
        match
        for match in _COMPILED[kind].finditer(text)
        if len(match["value"]) >= _MIN_VALUE_LENGTH
    ]


def find_candidates(text: str) -> list[Candidate]:
    """Return all base matches and any non-overlapping loose matches, sorted by start offset, then pattern order."""
    candidates = [
        _build_candidate(kind, match, match.span())
        for kind in BASE_KINDS
        for match in _find_matches(kind, text)
    ]
    for kind in _LOOSE_PATTERNS:
        covered = merge_spans(
            (candidate.start, candidate.end) for candidate in candidates
        )
        for match in _find_matches(kind, text):
            if not overlaps(covered, *match.span("value")) and (
                kind != "random" or _looks_generated(match["value"])
            ):
                candidates.append(_build_candidate(kind, match, match.span("value")))
    return sorted(candidates, key=lambda candidate: candidate.start)
