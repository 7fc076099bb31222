"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A document's reference consists of all blocks of all documents with a smaller id. A corpus-wide index selects
candidate blocks that share a long factor with the document, which is then parsed against those blocks' words.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, inline, struct

from tramlake.llm.arrays import SPANS_TYPE, gap_slices, merge_spans
from tramlake.llm.block_index import BUCKET_BYTES, reference_links
from tramlake.llm.frames import (
    add_columns,
    map_rows,
    left_join_results,
    unique_column_name,
    text_or_empty,
)
from tramlake.llm.lempel_ziv import ReferenceIndex
from tramlake.llm.storage import keep

WINDOW_WORDS = 13
BLOCK_WORDS = 128


def _reference_blocks(
    docs: DataFrame, links_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Collect the (block index, source block words) pairs for each document that has links."""

    def extract_blocks(text: str, blocks: list[int] | None) -> tuple:
        starts = {block: block * block_words for block in blocks or ()}
        words = text.encode().split() if starts else []
        return (
            [
                (block, b" ".join(words[pos : pos + block_words + window - 1]))
                for block, pos in starts.items()
            ],
        )

    # Keep all rows and columns of docs, as the final join does, so that both joins reuse one shuffle of the corpus.
    blocks_col = unique_column_name(docs, "wanted")
    sources_df = left_join_results(
        docs,
        "doc_id",
        links_df.groupBy("source_id").agg(
            collect_set("source_block").alias(blocks_col)
        ),
    )
    schema = f"{blocks_col} array<struct<source_block:bigint,words:binary>>"
    extracted_df = add_columns(
        sources_df, text_or_empty(), map_rows(extract_blocks), schema, col(blocks_col)
    )
    blocks_df = extracted_df.select(
        col("doc_id").alias("source_id"), inline(blocks_col)
    )
    joined_df = links_df.join(blocks_df, ["source_id", "source_block"])
    return joined_df.groupBy("doc_id").agg(collect_list(struct("block", "words")))


def _remove_repeated_passages(
    text: str, references: list[dict] | None, window: int, block_words: int
) -> tuple:
    words = text.encode().split()
    sources_by_offset = defaultdict(set)
    for reference in references or ():
        sources_by_offset[reference["block"] * block_words].add(reference["words"])
    factors = []
    for offset, blocks in sources_by_offset.items():
        reference = ReferenceIndex(map(bytes.split, blocks), window)
        target_words = words[offset : offset + block_words + window - 1]
        factors += [
            (offset + start, offset + end)
            for start, end in reference.long_factors(target_words)
        ]
    spans = merge_spans(factors)
    kept_words = (
        [word for gap in gap_slices(spans, len(words)) for word in words[gap]]
        if spans
        else words
    )
    return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``duplicate_spans`` (word positions) and the deduplicated ``kept_text``.

    Text is split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words that also
    occur in a document with a smaller ``doc_id``; the remaining words are joined by single spaces. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    neither deduplicated nor used as references. ``block_words`` and ``bucket_bytes`` only affect performance.

    Every match is verified by comparing the actual words. A 64-bit fingerprint collision between two windows
    can at worst cause a duplicate to be missed.
    """
    doc_id = col("doc_id").cast("bigint")
    texts_df = docs.filter(doc_id.isNotNull()).select(
        doc_id, text_or_empty().alias("text")
    )
    references_col = unique_column_name(docs, "references")
    links_df = keep(
        reference_links(texts_df, window, block_words, bucket_bytes), "reference-links"
    )
    blocks_df = _reference_blocks(docs, links_df, window, block_words).toDF(
        "doc_id", references_col
    )

    parse = map_rows(
        lambda text, references: _remove_repeated_passages(
            text, references, window, block_words
        )
    )
    schema = f"n_words bigint, n_removed bigint, duplicate_spans {SPANS_TYPE}, kept_text string"
    parsed_df = add_columns(
        left_join_results(docs, "doc_id", blocks_df),
        text_or_empty(),
        parse,
        schema,
        col(references_col),
    )
    return parsed_df.drop(references_col)
