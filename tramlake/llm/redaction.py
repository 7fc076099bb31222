"""Span-based text redaction."""

from pyspark.sql import Column, DataFrame

from tramlake.llm.arrays import SPANS_TYPE, gap_slices, merge_spans
from tramlake.llm.frames import add_columns, map_rows, valid_utf8_text


def redact(docs: DataFrame, spans: Column, marker: str) -> DataFrame:
    """Merge ``spans`` (code point offsets) and replace each range in ``text`` with ``marker``. Nulls are preserved."""

    def redact_row(text: str | None, row_spans: list[dict] | None) -> tuple:
        if not text or not row_spans:
            return (text,)
        merged = merge_spans((span["start"], span["end"]) for span in row_spans)
        return (marker.join(text[gap] for gap in gap_slices(merged, len(text))),)

    return add_columns(
        docs,
        valid_utf8_text(),
        map_rows(redact_row),
        "text string",
        spans.cast(SPANS_TYPE),
    )
