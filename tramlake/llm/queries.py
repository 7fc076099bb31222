"""Run each corpus operator over the full tables in a directory, returning one summary row per document or vector.

Large results such as texts and token lists are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tramlake.llm.bpe import round_trip
from tramlake.llm.credential_patterns import BASE_KINDS
from tramlake.llm.credentials import scan_secrets
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.embedding_duplicates import embedding_classes
from tramlake.llm.language import fit_dictionaries, identify_language
from tramlake.llm.near_duplicates import near_duplicate_classes
from tramlake.llm.pii import find_personal_data
from tramlake.llm.pii_patterns import PII_TYPES
from tramlake.llm.pii_training import fit_tagger, generate_weak_labels
from tramlake.llm.sharding import assign_shards, shard_names, write_shards
from tramlake.llm.substrings import remove_repeated_passages
from tramlake.llm.tables import read_table, read_vocabulary
from tramlake.llm.toxicity import fit_toxicity, score_toxicity
from tramlake.session import make_scratch_path

SHARDS = 64


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for one fold of a deterministic split by ``doc_id``. Rows with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _hash_array(values: str) -> Column:
    return sha2(array_join(col(values).cast("array<string>"), ","), 256)


def _count_occurrences(values: Column, value: str) -> Column:
    return (
        (size(values) - size(array_remove(values, value)))
        .cast("long")
        .alias(f"n_{value}")
    )


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialise(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [_count_occurrences(base_spans.kind, kind) for kind in kinds]
    return [
        *counts,
        sha2(serialise(base_spans), 256).alias("base_sha256"),
        serialise(all_spans).alias("spans"),
    ]


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using dictionaries fitted on a two-thirds training split."""
    held_out = _in_fold(3, 1)
    dictionaries = fit_dictionaries(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = identify_language(_read_texts(spark, data_dir), dictionaries)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, using a model trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the matching items."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_columns = size("item_ids").cast("long").alias("n_items"), _hash_array(
        "item_ids"
    ).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the standard spans, and all spans as text."""
    docs = _read_texts(spark, data_dir)
    tagged_df = find_personal_data(docs, fit_tagger(generate_weak_labels(docs)))
    return tagged_df.select(
        "doc_id",
        *_span_report_columns(col("standard_spans"), col("personal_spans"), PII_TYPES),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and report word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of likely live credentials and copied examples.

    The table has no repository column, so ``doc_id`` is used as the repository and ``source`` as its owner.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    base_spans = F.filter("secrets", lambda secret: secret.kind.isin(*BASE_KINDS))
    return scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *_span_report_columns(base_spans, col("secrets"), BASE_KINDS),
        _count_occurrences(col("secrets.verdict"), "live"),
        _count_occurrences(col("secrets.verdict"), "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and whether deduplication keeps it."""
    return near_duplicate_classes(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 64 shards in the shared scratch directory, and return each document's shard and size."""
    sharded_df = assign_shards(_read_texts(spark, data_dir), shard_names(SHARDS))
    written_df = write_shards(sharded_df, make_scratch_path(spark, "shards"))
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return written_df.select("doc_id", "slot", "shard", num_bytes.alias("n_bytes"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token IDs and decoded text."""
    return round_trip(_read_texts(spark, data_dir), read_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_array("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether deduplication keeps it."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return embedding_classes(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )
