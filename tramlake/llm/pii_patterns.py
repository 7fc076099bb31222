"""Regex patterns for PII in standard formats, and validation of spans in obfuscated or non-standard formats."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_TYPES = ("email", "ip", "card", "phone")
PII_SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"

# (*SKIP) skips a run that failed to match, since no later start in it can match. This keeps long runs linear-time.
_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
    "card": r"[0-9]+(?:[ -][0-9]+)*",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_COMPILED = {kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()}
# Prefilter for Arrow's linear-time regex engine, which quickly rules out texts with no match.
_COMBINED_PATTERN = "|".join(_PATTERNS.values()).replace("(*SKIP)", "")

_OBFUSCATED_AT = regex.compile(r" ?[\[(]at[\])] ?| at | @ ", regex.IGNORECASE)
_OBFUSCATED_DOT = regex.compile(r" ?[\[(](?:dot|\.)[\])] ?| dot ", regex.IGNORECASE)
_GROUPED_CARD = regex.compile(r"[0-9]{4}(?:[ .-]{0,3}[0-9])+")
_GROUPED_PHONE = regex.compile(
    r"(?![0-9]{4}-[0-9]{2}-[0-9]{2} )[(+]{0,2}[0-9]+(?:[ ()./-]{1,2}[0-9]+)+"
)


class Span(NamedTuple):
    """A PII span in code point offsets. ``end`` is exclusive."""

    start: int
    end: int
    kind: str


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = regex.sub(r"[^0-9]+", "", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def standard_spans(text: str) -> list[Span]:
    """Return each PII type's leftmost matches that pass validation, sorted by start, then ``PII_TYPES`` order."""
    matches = (
        (kind, match) for kind in PII_TYPES for match in _COMPILED[kind].finditer(text)
    )
    spans = [
        Span(*match.span(), kind)
        for kind, match in matches
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_standard_spans_batch(texts: pa.Array) -> list[list[Span]]:
    match_mask = pc.match_substring_regex(texts, _COMBINED_PATTERN).to_pylist()
    return [
        standard_spans(text.as_py()) if has_match else []
        for text, has_match in zip(texts, match_mask)
    ]


def is_valid_span(text: str, span: Span) -> bool:
    """Check that a span does not split a word and that its normalised value is valid for its PII type."""
    if any(
        0 < pos < len(text) and text[pos - 1 : pos + 1].isalnum()
        for pos in (span.start, span.end)
    ):
        return False
    normalised = _OBFUSCATED_DOT.sub(
        ".", _OBFUSCATED_AT.sub("@", text[span.start : span.end])
    )
    pattern = {"card": _GROUPED_CARD, "phone": _GROUPED_PHONE}.get(
        span.kind, _COMPILED[span.kind]
    )
    looks_like_ip = span.kind == "phone" and _COMPILED["ip"].fullmatch(normalised)
    return (
        bool(pattern.fullmatch(normalised))
        and not looks_like_ip
        and _is_valid(span.kind, normalised)
    )
