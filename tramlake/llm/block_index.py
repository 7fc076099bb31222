"""A distributed inverted index that links each block to blocks of earlier documents sharing a word n-gram (window).

A posting is a window's fingerprint, document id and block number. There is one for nearly every word in the corpus,
so they are shuffled as compressed arrays (about eight bytes per posting) rather than rows. To keep the arrays large,
each pass splits one into at most ``FAN_OUT`` parts: one pass handles up to 17 GB of text, and two handle 70 TB.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tramlake.llm.arrays import change_mask, ranges, run_starts
from tramlake.llm.frames import split_batch, use_small_batches
from tramlake.llm.words import WHITESPACE_DELIMITED, hash_rows, split_words, windows

# Bytes of input text per scan chunk and per fingerprint bucket: about 700,000 postings.
BUCKET_BYTES = 4 << 20
FAN_OUT = 4096

_LINK_COLUMNS = ("doc_id", "block", "source_id", "source_block")
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "postings": pa.binary(), "links": pa.binary()}
)


class _BucketLayout(NamedTuple):
    """Bucketing for one pass: fingerprint ``ranges``, each salted into ``lanes`` buckets to limit bucket size."""

    ranges: int
    lanes: int


def _pack(table: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers after splitting them into byte planes, most of which are constant."""
    planes = (
        np.ascontiguousarray(table)
        .view(np.uint8)
        .reshape(len(table), -1, 8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.ChunkedArray, rows: int) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(part), np.uint8)
        for part in packed.drop_null().to_pylist()
    ]
    combined = np.concatenate(
        [
            np.empty((rows, 8, 0), np.uint8),
            *(part.reshape(rows, 8, -1) for part in planes),
        ],
        2,
    )
    return combined.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


def _build_postings(docs: pa.RecordBatch, window: int, block_words: int) -> np.ndarray:
    words = split_words(docs["text"], WHITESPACE_DELIMITED)
    row, start = ranges(words.first[:-1], np.maximum(words.counts() - window + 1, 0))
    fingerprints = hash_rows(windows(words.hashes(), window))[start].view(np.int64)
    return np.stack(
        [
            fingerprints,
            docs["doc_id"].to_numpy()[row],
            (start - words.first[row]) // block_words,
        ]
    )


def _link_to_earlier(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link postings to the previous document with the same fingerprint. Return the links and unmatched postings.

    Any earlier document would confirm the duplicate. Using the previous one avoids the skew of every copy of a
    common passage referencing its first occurrence.
    """
    postings = postings.take(np.argsort(postings[0]), axis=1)
    is_new_window = change_mask(postings[0])
    duplicates = np.flatnonzero(~(is_new_window & np.roll(is_new_window, -1)))
    postings[:, duplicates] = postings[
        :, duplicates[np.lexsort(postings[::-1, duplicates])]
    ]

    is_new_doc = is_new_window | change_mask(postings[1])
    is_distinct = is_new_doc | change_mask(postings[2])
    doc_starts = run_starts(is_new_doc)
    has_earlier = is_distinct & ~is_new_window[doc_starts]
    links = np.vstack(
        [postings[:, has_earlier], postings[1:, doc_starts[has_earlier] - 1]]
    )
    return links, postings.compress(is_distinct & ~has_earlier, axis=1)


def _pack_by_bucket(
    links: np.ndarray, postings: np.ndarray, layout: _BucketLayout, salt: int
) -> pa.RecordBatch:
    """Pack links and postings by bucket. Both are bucketed by fingerprint, so task retries assign the same buckets."""
    rows = []
    for name, table in (
        ("links", links[:, np.argsort(links[0])]),
        ("postings", postings),
    ):
        bucket = (
            ((table[0] >> 32) + (1 << 31)) * layout.ranges >> 32
        ) * layout.lanes + salt % layout.lanes
        starts = np.flatnonzero(change_mask(bucket))
        rows += [
            {"bucket": bucket[i], name: _pack(part)}
            for i, part in zip(starts, np.hsplit(table, starts[1:]))
        ]
    return pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _resolve_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    links, unmatched = _link_to_earlier(_unpack(bucket["postings"], 3))
    return np.hstack([links, _unpack(bucket["links"], len(links))]), unmatched


def _extract_links(bucket: pa.Table) -> pa.Table:
    return pa.table(dict(zip(_LINK_COLUMNS, _resolve_bucket(bucket)[0][1:])))


def _group_by_bucket(dealt: DataFrame) -> GroupedData:
    """Group by bucket. Buckets are equal in size, so round-robin assignment balances partitions better than hashing."""
    num_partitions = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartitionById(num_partitions, col("bucket")).groupBy("bucket")


def _rebucket(dealt: DataFrame, layout: _BucketLayout) -> DataFrame:
    def rebucket_group(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        return pa.table(
            _pack_by_bucket(*_resolve_bucket(bucket), layout, key[0].as_py())
        )

    return _group_by_bucket(dealt).applyInArrow(rebucket_group, dealt.schema)


def _plan_layouts(num_buckets: int, fan_out: int) -> list[_BucketLayout]:
    num_passes = max(1, math.ceil(math.log(num_buckets, fan_out)))
    num_splits = math.ceil(num_buckets ** (1 / num_passes))
    return [
        _BucketLayout(num_splits**i, num_splits ** (num_passes - i))
        for i in range(1, num_passes + 1)
    ]


def reference_links(
    docs: DataFrame,
    window: int,
    block_words: int,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, block, source_id, source_block)`` links covering every duplicated window of each block.

    Block ``b`` contains the windows starting from word ``b * block_words``. Each scan chunk and each bucket links
    its duplicates locally and forwards only the earliest document's postings for each fingerprint. This limits skew:
    even a window shared by a third of all documents adds only a few thousand postings to any bucket.
    """
    use_small_batches(docs.sparkSession)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    first_layout, *remaining_layouts = _plan_layouts(
        math.ceil(total_bytes / bucket_bytes), fan_out
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            for chunk in split_batch(batch, "text", bucket_bytes):
                yield _pack_by_bucket(
                    *_link_to_earlier(_build_postings(chunk, window, block_words)),
                    first_layout,
                    salt,
                )

    bucketed = reduce(
        _rebucket,
        remaining_layouts,
        docs.mapInArrow(index_partition, from_arrow_schema(_PACKED_SCHEMA)),
    )
    return (
        _group_by_bucket(bucketed)
        .applyInArrow(
            _extract_links, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
        )
        .distinct()
    )
