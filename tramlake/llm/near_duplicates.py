"""Cluster near-duplicate documents using Order MinHash, verified by banded alignment.

Texts that share a signature form a bucket. Any two similar texts in a bucket end up in the same cluster, without
materialising all of the bucket's pairs:

1. Deduplicate exact copies.
2. Compare each text with the leader (minimum id) of its buckets. This resolves groups of near-duplicates in
   linear time.
3. In buckets that still span several clusters, prune texts that provably share too few k-mers with any other
   cluster. This resolves large groups that only have a passage in common.
4. Compare the remaining texts in tiles of bounded size, skipping pairs within the largest cluster of each family
   (a connected component of overlapping buckets).
"""

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tramlake.llm.components import connected_components
from tramlake.llm.frames import (
    add_columns,
    left_join_results,
    split_batch,
    unique_column_name,
    text_or_empty,
)
from tramlake.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from tramlake.llm.storage import Store, keep, workspace
from tramlake.llm.words import WHITESPACE_DELIMITED, split_words

TILE_BYTES = 1 << 20
# Each text counts as at least this many bytes when sizing tiles, which also bounds the number of texts per tile.
_MIN_WEIGHT = 2048


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.utf8_lower(texts), WHITESPACE_DELIMITED)
    words = words._replace(values=pc.ascii_trim(words.values, string.punctuation))
    return np.split(words.hashes(), words.first[1:-1])


def _unpack(words: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint32) for packed in words.to_pylist()]


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        word_hashes = _word_hashes(batch)
        digests = [
            hashlib.blake2b(words, digest_size=16).digest() for words in word_hashes
        ]
        return digests, list(method.sketch(word_hashes))

    return add_columns(
        texts, text_or_empty(), sketch_batch, "digest binary, signatures array<bigint>"
    ).drop("text")


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    def pack_hashes(batch: pa.Array) -> list:
        return [[words.astype(np.uint32).tobytes() for words in _word_hashes(batch)]]

    return add_columns(texts, text_or_empty(), pack_hashes, "words binary").drop("text")


def _filter_mixed_buckets(entries: DataFrame, column: str, store: Store) -> DataFrame:
    """Keep entries in buckets with multiple distinct ``column`` values, adding the minimum id as ``leader``."""
    buckets = entries.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), (F.min(column) < F.max(column)).alias("mixed")
    )
    return entries.join(store(buckets.filter("mixed").drop("mixed")), "signature")


def _pair_with_leaders(entries: DataFrame) -> DataFrame:
    return (
        entries.select("doc_id", "leader")
        .filter(col("doc_id") != col("leader"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, "words"):
                is_similar = map(
                    method.similar,
                    _unpack(chunk["words"]),
                    _unpack(chunk["leader_words"]),
                )
                yield chunk.select(["doc_id", "leader"]).filter(
                    np.fromiter(is_similar, bool)
                )

    # Join on doc_id last so the shuffle spreads a hot leader's pairs across all tasks, avoiding skew.
    joined = pairs.join(words.toDF("leader", "leader_words"), "leader").join(
        words.hint("merge"), "doc_id"
    )
    return joined.mapInArrow(filter_similar, "doc_id bigint, leader bigint")


def _prune_candidates(
    candidates: DataFrame, method: OrderMinHash, store: Store
) -> DataFrame:
    """Drop texts whose cluster shares too few k-mers with all other clusters combined."""

    def extract_distinct_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, "words"):
                kmers = [
                    method.kmers(words).view(np.int64)
                    for words in _unpack(chunk["words"])
                ]
                cluster_ids = np.repeat(
                    chunk["class_id"], [len(text_kmers) for text_kmers in kmers]
                )
                kmer_table = pa.table(
                    {"class_id": cluster_ids, "kmer": np.concatenate(kmers)}
                )
                yield from kmer_table.group_by(
                    ["class_id", "kmer"], use_threads=False
                ).aggregate([]).to_batches()

    cluster_kmers = candidates.mapInArrow(
        extract_distinct_kmers, "class_id bigint, kmer bigint"
    ).distinct()
    kmer_stats = cluster_kmers.groupBy("kmer").agg(
        F.min("class_id").alias("class_id"), count("*").alias("classes")
    )
    unshared = kmer_stats.filter(col("classes") == 1).select(
        "class_id", lit(-1).alias("shared")
    )
    shared_counts = (
        unshared.union(cluster_kmers.select("class_id", lit(1)))
        .groupBy("class_id")
        .agg(F.sum("shared").alias("shared"))
    )
    kmer_count = greatest(octet_length("words") / 4 - method.k + 1, lit(1))
    meets_threshold = (
        col("shared") >= (method.threshold - ROUNDING_TOLERANCE) * kmer_count
    )
    return (
        candidates.join(store(shared_counts), "class_id")
        .filter(meets_threshold)
        .drop("shared")
    )


def _replicate_to_tile_pairs(
    candidates: DataFrame, tile_bytes: int, store: Store
) -> DataFrame:
    """Replicate each text to every tile pair ``(low, high)`` in its family that includes its ``tile``.

    The last tiles are reserved for the family's largest cluster and are not paired with each other.
    """
    weight = F.sum(greatest(octet_length("words"), lit(_MIN_WEIGHT)))
    cluster_weights = candidates.groupBy("family", "class_id").agg(
        weight.alias("weight")
    )
    layout = cluster_weights.groupBy("family").agg(
        F.max(struct("weight", "class_id")).class_id.alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("mixed_tiles"),
        ceil(F.max("weight") / tile_bytes).alias("pure_tiles"),
    )
    in_largest = col("class_id") == col("largest")
    mixed_tiles = col("mixed_tiles")
    id_hash = xxhash64("doc_id")
    tile = when(in_largest, mixed_tiles + pmod(id_hash, "pure_tiles")).otherwise(
        pmod(id_hash, mixed_tiles)
    )
    num_partners = when(in_largest, mixed_tiles).otherwise(
        mixed_tiles + col("pure_tiles")
    )
    assigned = candidates.join(
        store(layout.filter(mixed_tiles > 0)), "family"
    ).withColumn("tile", tile)
    replicated = assigned.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    low = least("tile", "partner").alias("low")
    high = greatest("tile", "partner").alias("high")
    return replicated.select("family", low, high, "tile", "class_id", "words")


def _link_tiles(replicated: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return a minimal set of edges connecting the clusters with similar texts in each tile pair."""

    def find_edges(tiles: pa.Table) -> pa.Table:
        texts = _unpack(tiles["words"])
        labels = tiles["class_id"].to_numpy().copy()
        in_low, in_high = (
            tiles["tile"].to_numpy() == tiles[side].to_numpy()
            for side in ("low", "high")
        )
        overlapping = method.overlapping(texts) & in_high
        edges = []
        for i in np.flatnonzero(in_low):
            for j in np.flatnonzero(overlapping[i] & (labels != labels[i])):
                if labels[i] != labels[j] and method.aligns(texts[i], texts[j]):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        return pa.table(
            dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
        )

    # Repartition explicitly, or Spark would reuse the partitioning by family and run all its tiles in one task.
    pair_cols = ("family", "low", "high")
    return (
        replicated.repartition(*pair_cols)
        .groupBy(*pair_cols)
        .applyInArrow(find_edges, "node bigint, other bigint")
    )


def _find_remaining_links(
    entries: DataFrame,
    words: DataFrame,
    clusters: DataFrame,
    method: OrderMinHash,
    tile_bytes: int,
    store: Store,
) -> DataFrame:
    """Find the edges within buckets that the leader comparisons missed."""
    labelled = entries.join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
    labelled = store(
        labelled.select(
            "signature", "doc_id", coalesce("class_id", "doc_id").alias("class_id")
        )
    )
    unresolved = (
        _filter_mixed_buckets(labelled, "class_id", store)
        .select("doc_id", "class_id")
        .distinct()
    )
    candidates = store(
        _prune_candidates(store(unresolved.join(words, "doc_id")), method, store)
    )

    remaining = store(labelled.join(candidates, "doc_id", "left_semi"))
    families = connected_components(
        _pair_with_leaders(_filter_mixed_buckets(remaining, "class_id", store)), store
    )
    candidates = store(candidates.join(families.toDF("doc_id", "family"), "doc_id"))
    return _link_tiles(_replicate_to_tile_pairs(candidates, tile_bytes, store), method)


def _cluster_documents(
    docs: DataFrame, method: OrderMinHash, tile_bytes: int, store: Store
) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    sketches = store(_compute_sketches(texts, method))
    canonical_ids = store(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    resolved = store(sketches.join(canonical_ids, "digest").drop("digest"))
    is_canonical = col("doc_id") == col("original")
    duplicates = resolved.filter(~is_canonical).select("doc_id", "original")

    entries = resolved.filter(is_canonical).select(
        "doc_id", explode("signatures").alias("signature")
    )
    entries = store(_filter_mixed_buckets(entries, "doc_id", store))
    words = store(
        _with_word_hashes(
            texts.join(entries.select("doc_id").distinct(), "doc_id").distinct()
        )
    )
    clusters = connected_components(
        duplicates.union(_verify_pairs(_pair_with_leaders(entries), words, method)),
        store,
    )
    remaining_edges = _find_remaining_links(
        entries, words, clusters, method, tile_bytes, store
    )
    return connected_components(clusters.union(remaining_edges), store)


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the connected component, and flag that document as ``kept``.

    Texts are split on whitespace, ignoring case and ASCII punctuation around words. Two texts are linked when
    the Jaccard similarity of their occurrence-labelled k-mers and their edit similarity both reach
    ``method.threshold``. Texts with fewer than ``k`` words must match exactly; null and blank texts all match
    each other. Rows with the same id are treated as one document with the links of all its texts. Rows with a
    null id get a null ``class_id`` and are kept.
    """
    with workspace(docs.sparkSession, "near-duplicates") as store:
        clusters = keep(
            _cluster_documents(docs, method, tile_bytes, store).toDF(
                "doc_id", "class_id"
            ),
            "duplicate-classes",
        )
    labelled = left_join_results(docs, "doc_id", clusters).withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    return labelled.withColumn("kept", col("class_id").eqNullSafe(col("doc_id")))


def deduplicate_clusters(labelled: DataFrame) -> DataFrame:
    """Return the ``kept`` rows, deduplicated by ``doc_id``, or by text when the id is null."""
    rank_col = unique_column_name(labelled, "rank")
    window = Window.partitionBy(
        "doc_id", when(col("doc_id").isNull(), sha2("text", 256))
    )
    ranked = labelled.filter("kept").withColumn(
        rank_col, row_number().over(window.orderBy(xxhash64("text")))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)
