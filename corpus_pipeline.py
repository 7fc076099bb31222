"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, length, size, when

from tramlake.llm.bpe import round_trip
from tramlake.llm.credentials import redact_live_secrets, scan_secrets
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.frames import apply_preserving_columns, text_or_empty
from tramlake.llm.language import fit_dictionaries, identify_language
from tramlake.llm.near_duplicates import near_duplicate_classes, deduplicate_clusters
from tramlake.llm.storage import keep, workspace, read_or_compute
from tramlake.llm.tables import read_table, read_vocabulary
from tramlake.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents it cannot classify confidently.

    Null texts and texts with no letters are also dropped. For the remaining rows, ``lang`` is set to the prediction.
    If no document has a language label, identification is skipped and only null or letterless texts are dropped.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    def identify_and_filter(df: DataFrame) -> DataFrame:
        return (
            identify_language(df, dictionaries)
            .filter(~col("rejected"))
            .withColumn("lang", col("lang_pred"))
        )

    return apply_preserving_columns(docs, ("text", "lang"), identify_and_filter)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ``doc_id`` per cluster."""
    return apply_preserving_columns(
        docs,
        ("doc_id", "text"),
        lambda df: deduplicate_clusters(near_duplicate_classes(df)),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""

    def decontaminate(df: DataFrame) -> DataFrame:
        return find_contamination(df, read_table(spark, sf_dir, "benchmark")).filter(
            ~col("contaminated")
        )

    return apply_preserving_columns(docs, ("doc_id", "text"), decontaminate)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets classified as live and recompute ``n_chars``. Keeps all rows and leaves example secrets intact."""

    def scan_and_redact(df: DataFrame) -> DataFrame:
        redacted_df = redact_live_secrets(
            scan_secrets(df, repository="doc_id", owner="source")
        )
        has_live_secret = array_contains("secrets.verdict", "live")
        return redacted_df.withColumn(
            "n_chars", when(has_live_secret, length("text")).otherwise(col("n_chars"))
        )

    return apply_preserving_columns(
        docs, ("doc_id", "text", "source", "n_chars"), scan_and_redact
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip check result. Null text yields no tokens."""
    encoded_df = round_trip(
        docs.select("doc_id", "text", "lang", "source"), read_vocabulary()
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-stages") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir), last_name)


def run_resumably(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and return the results keyed by stage name.

    A rerun after a failure resumes from the first incomplete stage. Checkpoints are not validated against the
    input, so use a different folder for different input tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = read_or_compute(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return results


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens, or resume doing so."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the result of each stage; name it again to resume",
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_resumably(
        spark or build_session(), args.tables, args.output
    ).items():
        print(f"{name}: {stage_df.count()} documents")


if __name__ == "__main__":
    main()
