"""Finding personal data with a character-level BiLSTM-CRF, on top of the standard patterns."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, transform

from tramlake.llm.arrays import merge_spans, overlaps, ranges
from tramlake.llm.frames import add_columns, share, text_or_empty
from tramlake.llm.pii_patterns import (
    PII_SPANS_SCHEMA,
    PII_TYPES,
    Span,
    find_standard_spans_batch,
    is_valid_span,
)
from tramlake.llm.pii_training import PADDING, to_symbols
from tramlake.llm.redaction import redact
from tramlake.llm.sequence_tagger import Tagger
from tramlake.llm.words import text_bytes

WINDOW = 256
OVERLAP = 32
_WINDOW_BATCH_SIZE = 1024


def _decode_window_spans(
    tagger: Tagger, texts: pa.Array
) -> Iterator[tuple[int, Span, float]]:
    """Decode each text in sliding windows and yield ``(row, span, score)``, scored relative to the outside tag."""
    symbols = np.append(
        to_symbols(text_bytes(texts)[0]), np.full(WINDOW, PADDING, np.uint8)
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    stride = WINDOW - OVERLAP
    rows, window_indices = ranges(
        np.zeros_like(lengths),
        np.maximum(-((OVERLAP - lengths) // stride), lengths > 0),
    )
    offsets = window_indices * stride
    window_starts = (np.cumsum(lengths) - lengths)[rows] + offsets
    remaining_chars = lengths[rows] - offsets

    for batch in np.array_split(
        np.arange(len(rows)), len(rows) // _WINDOW_BATCH_SIZE + 1
    ):
        windows = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)[
            window_starts[batch]
        ]
        padding_mask = np.arange(WINDOW) >= remaining_chars[batch, None]
        windows[padding_mask] = PADDING
        emissions = tagger.emissions(np.ascontiguousarray(windows.T))
        tags = np.where(padding_mask, 0, tagger.decode(emissions).T)
        for i in np.flatnonzero(tags.any(axis=1)):
            boundaries = np.flatnonzero(np.diff(tags[i], prepend=0, append=0)).tolist()
            offset = int(offsets[batch[i]])
            for start, end in zip(boundaries, boundaries[1:]):
                if tag := tags[i, start]:
                    score = (
                        emissions[start:end, tag, i] - emissions[start:end, 0, i]
                    ).sum()
                    yield int(rows[batch[i]]), Span(
                        offset + start, offset + end, PII_TYPES[tag - 1]
                    ), float(score)


def _merge_window_spans(scores: Mapping[Span, float]) -> dict[Span, float]:
    """Merge overlapping spans of the same PII type across windows, summing their scores."""
    merged: list[tuple[Span, float]] = []
    for span in sorted(scores, key=lambda span: (span.kind, span.start)):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            previous, score = merged.pop()
            merged.append(
                (
                    previous._replace(end=max(previous.end, span.end)),
                    score + scores[span],
                )
            )
        else:
            merged.append((span, scores[span]))
    return dict(merged)


def select_disjoint_spans(scores: Mapping[Span, float]) -> list[Span]:
    """Select the non-overlapping spans with the highest total score, using weighted interval scheduling."""
    spans = sorted(scores, key=lambda span: (span.end, span))
    ends = [span.end for span in spans]
    best_scores = [0.0]
    for span in spans:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start)] + scores[span],
            )
        )
    selected, count = [], len(spans)
    while count:
        if best_scores[count] > best_scores[count - 1]:
            selected.append(spans[count - 1])
            count = bisect_right(ends, selected[-1].start)
        else:
            count -= 1
    return selected[::-1]


def _reconcile_spans(
    text: str, regex_spans: list[Span], scores: dict[Span, float]
) -> list[Span]:
    """Combine valid, non-overlapping predictions from all windows with the regex spans, which are always kept."""
    covered = merge_spans((span.start, span.end) for span in regex_spans)
    candidates = (scores | _merge_window_spans(scores)).items()
    valid = {
        span: score
        for span, score in candidates
        if not overlaps(covered, *span[:2]) and is_valid_span(text, span)
    }
    return sorted(
        regex_spans + select_disjoint_spans(valid), key=lambda span: span.start
    )


def tag_texts(
    tagger: Tagger, texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans and the combined regex and tagger spans for each text."""
    regex_spans = find_standard_spans_batch(texts)
    scores_by_row: dict[int, dict[Span, float]] = defaultdict(dict)
    for row, span, score in _decode_window_spans(tagger, texts):
        scores_by_row[row][span] = max(score, scores_by_row[row].get(span, score))
    all_spans = list(regex_spans)
    for row, scores in scores_by_row.items():
        all_spans[row] = _reconcile_spans(texts[row].as_py(), regex_spans[row], scores)
    return regex_spans, all_spans


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``standard_spans`` and ``personal_spans``, as code point offsets in text order, without a shuffle.

    ``standard_spans`` holds the email addresses, IP addresses, card numbers and phone numbers matched by the
    standard patterns. ``personal_spans`` also includes PII that only the tagger detects, such as
    ``name [at] host [dot] com`` or a phone number without a country code. The tagger scans the full text in
    overlapping windows. Null and empty texts have no spans.
    """
    shared_tagger = share(docs.sparkSession, tagger)
    schema = f"standard_spans {PII_SPANS_SCHEMA}, personal_spans {PII_SPANS_SCHEMA}"
    return add_columns(
        docs,
        text_or_empty(),
        lambda texts: tag_texts(shared_tagger.value, texts),
        schema,
    )


def redact_personal_data(tagged_df: DataFrame, marker: str = "[PERSONAL]") -> DataFrame:
    """Replace the ``personal_spans`` in ``text`` with ``marker``."""
    return redact(
        tagged_df,
        transform("personal_spans", lambda span: struct(span.start, span.end)),
        marker,
    )
