"""Detect benchmark contamination in training documents using Wu-Manber multi-pattern search."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tramlake.llm.arrays import SPANS_TYPE, distinct_pairs, lists_by_row, ranges
from tramlake.llm.frames import (
    add_columns,
    left_join_results,
    row_key,
    share,
    unique_column_name,
    text_or_empty,
)
from tramlake.llm.storage import keep
from tramlake.llm.words import ALPHANUMERIC, Words, split_words, windows
from tramlake.llm.wu_manber import WuManber

WINDOW_WORDS = 10
INDEX_BYTES = 4 << 20
_HASH_SLOTS = 1 << 16


class _PatternSet:
    """Distinct n-grams of a single length, with an inverted index to the benchmark items containing them."""

    def __init__(self, ngrams: np.ndarray, item_indices: np.ndarray):
        patterns, pattern_indices = np.unique(ngrams, axis=0, return_inverse=True)
        pattern_indices, self.items = distinct_pairs(
            pattern_indices.ravel(), item_indices
        )
        self.first_item = np.searchsorted(pattern_indices, np.arange(len(patterns) + 1))
        self.matcher = WuManber(patterns)

    def items_of(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Map pattern matches to a 2 x N array of (text index, benchmark item index) pairs."""
        rows, patterns = distinct_pairs(rows, patterns)
        match_idx, item_pos = ranges(
            self.first_item[patterns],
            self.first_item[patterns + 1] - self.first_item[patterns],
        )
        return np.stack([rows[match_idx], self.items[item_pos]])


class BenchmarkIndex:
    """An n-gram index of benchmark items. Word ids are collision-free, so matching on ids is exact."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self.item_ids = item_ids
        words = split_words(texts, ALPHANUMERIC)
        self.vocabulary = words.values.unique()
        word_ids = self._numbers(words)
        word_counts = words.counts()
        lengths = np.minimum(word_counts, window)
        self.pattern_sets = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices, starts = ranges(
                words.first[:-1],
                np.where(lengths == length, word_counts - length + 1, 0),
            )
            self.pattern_sets.append(
                _PatternSet(windows(word_ids, length)[starts], item_indices)
            )

    def _numbers(self, words: Words) -> np.ndarray:
        word_ids = pc.index_in(words.values, self.vocabulary)
        return word_ids.fill_null(len(self.vocabulary)).to_numpy().astype(np.uint32)

    def scan(self, texts: pa.Array) -> tuple:
        """Return the word count, matched word spans and matching benchmark item ids for each text."""
        words = split_words(texts, ALPHANUMERIC)
        word_ids = self._numbers(words)
        rows = words.rows()
        is_hit = np.zeros(len(word_ids), bool)
        matches = [np.empty((2, 0), np.int64)]
        for pattern_set in self.pattern_sets:
            starts, pattern_indices = pattern_set.matcher.search(word_ids)
            in_same_text = rows[starts] == rows[starts + pattern_set.matcher.length - 1]
            starts = starts[in_same_text]
            pattern_indices = pattern_indices[in_same_text]
            for offset in range(pattern_set.matcher.length):
                is_hit[starts + offset] = True
            matches.append(pattern_set.items_of(rows[starts], pattern_indices))
        text_idx, item_idx = distinct_pairs(*np.hstack(matches))
        return (
            words.counts(),
            _hits_to_spans(is_hit, rows, words.first),
            lists_by_row(text_idx, self.item_ids.take(item_idx), len(texts)),
        )


def _hits_to_spans(
    is_hit: np.ndarray, rows: np.ndarray, row_offsets: np.ndarray
) -> pa.ListArray:
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:]
    continues_span[row_offsets] = False
    starts = np.flatnonzero(is_hit & ~continues_span[:-1])
    ends = np.flatnonzero(is_hit & ~continues_span[1:]) + 1
    text_starts = row_offsets[rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return lists_by_row(rows[starts], spans, len(row_offsets) - 1)


def _partition_benchmark(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Partition items into hash slot ranges of up to ``index_bytes``. Only a single slot can exceed the limit."""
    slot = pmod(xxhash64("item_id", "text"), _HASH_SLOTS)
    starts, partition_bytes = [0], 0
    for slot_id, slot_bytes in sorted(
        items.groupBy(slot).agg(F.sum(octet_length("text") + 1)).collect()
    ):
        if partition_bytes and partition_bytes + slot_bytes > index_bytes:
            starts.append(slot_id)
            partition_bytes = 0
        partition_bytes += slot_bytes
    return [
        items.filter(slot.between(start, end - 1))
        for start, end in zip(starts, [*starts[1:], _HASH_SLOTS])
    ]


def _scan_documents(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = share(docs.sparkSession, BenchmarkIndex(item_ids, texts, window))
    schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return add_columns(
        docs, text_or_empty(), lambda batch: index.value.scan(batch), schema
    )


def _scan_remaining_partitions(
    scanned: DataFrame, docs: DataFrame, partitions: list[DataFrame], window: int
) -> DataFrame:
    """Scan once per remaining benchmark partition, persist only the hits and merge them into ``scanned``."""
    array_cols = ("hit_spans", "item_ids")
    keyed = docs.select(row_key().alias("key"), "text")
    scans = (
        _scan_documents(keyed, items, window)
        .filter(size("hit_spans") > 0)
        .select("key", *array_cols)
        for items in partitions
    )
    hits = functools.reduce(
        DataFrame.union, [keep(scan, "benchmark-hits") for scan in scans]
    )
    extra_hits_col = unique_column_name(scanned, "further")
    merged_hits = struct(
        *[flatten(collect_set(name)).alias(name) for name in array_cols]
    ).alias(extra_hits_col)
    joined = left_join_results(scanned, row_key(), hits.groupBy("key").agg(merged_hits))
    return joined.withColumns(
        {
            name: concat(name, coalesce(col(extra_hits_col)[name], array()))
            for name in array_cols
        }
    ).drop(extra_hits_col)


def _count_covered_positions(spans_col: str) -> Column:
    """Count the distinct positions covered by a sorted array of spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        newly_covered = max_end - greatest(acc.reached, span.start)
        return struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reached")
        )

    return aggregate(
        spans_col,
        struct(lit(0).cast("long").alias("total"), lit(0).alias("reached")),
        add_span,
    ).total


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word positions), sorted ``item_ids``, ``n_hit`` and ``contaminated``.

    Each n-gram of ``window`` words in ``benchmark(item_id, text)`` is a search pattern; shorter items are matched
    whole. Matching ignores ASCII case and punctuation. Null and empty texts in either input have no words.
    Duplicate items count once, and items with a null id produce hits but are omitted from ``item_ids``.

    Each index covers up to ``index_bytes`` of benchmark text and is broadcast to avoid shuffling the corpus.
    Larger benchmarks are searched in multiple passes, and spans from different passes may overlap.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    first_partition, *remaining_partitions = _partition_benchmark(items, index_bytes)
    scanned = _scan_documents(docs, first_partition, window)
    if remaining_partitions:
        scanned = _scan_remaining_partitions(
            scanned, docs, remaining_partitions, window
        )
    normalised = scanned.withColumns(
        {
            "hit_spans": sort_array("hit_spans"),
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
        }
    )
    return normalised.withColumns(
        {
            "n_hit": _count_covered_positions("hit_spans"),
            "contaminated": size("hit_spans") > 0,
        }
    )
