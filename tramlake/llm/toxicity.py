"""Toxicity classification with multiple-instance learning: sentence-level scores from document-level labels."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    flatten,
    lit,
    log,
    pmod,
    size,
    xxhash64,
)

from tramlake.llm.arrays import lists_by_row
from tramlake.llm.frames import add_columns, share, split_batch, text_or_empty
from tramlake.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from tramlake.llm.sentences import Sentences
from tramlake.llm.storage import workspace

MAX_LABELS = 50_000
MAX_CUES = 2_000
MAX_CUE_HITS = 1_000_000
_MIN_LIFT = 3
_MIN_TOXIC_DOCUMENTS = 2
# A log-likelihood ratio too high to occur by chance, even among millions of stems.
_STRONG_EVIDENCE_THRESHOLD = 20


class ToxicityModel(NamedTuple):
    """Cues (word stems that may indicate toxicity) and the sentence-level noisy-OR model that weights them."""

    cues: pa.StringArray
    noisy_or: NoisyOr

    def score(self, texts: pa.Array) -> tuple:
        sentences = Sentences(texts)
        cued_sentences, instance_ids, cue_ids = sentences.with_cues(self.cues)
        row_ids = sentences.row[cued_sentences]
        scores, sentence_scores = self.noisy_or.chances(
            Bags(instance_ids, cue_ids, row_ids, sentences.per_text)
        )

        max_sentence_scores = np.zeros(len(texts))
        np.maximum.at(max_sentence_scores, row_ids, sentence_scores)
        is_offending = (scores[row_ids] >= 0.5) & (
            sentence_scores >= max_sentence_scores[row_ids] / 2
        )
        starts, ends = sentences.spans(cued_sentences[is_offending])
        spans = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[is_offending]], ["start", "end", "score"]
        )
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            lists_by_row(row_ids[is_offending], spans, len(texts)),
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").isNotNull()
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(sample_size)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(batch, "text"):
            stems, row_ids, stem_ids = Sentences(chunk["text"]).stems_by_text()
            is_toxic = chunk["toxic"].to_numpy(False)[row_ids]
            counts = [
                np.bincount(stem_ids[mask], minlength=len(stems))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([stems, *counts], names=["stem", "toxic", "clean"])


def _select_cues(examples_df: DataFrame, max_cues: int) -> pa.Table:
    """Select stems that are much more frequent in toxic documents, with their log-likelihood ratio as ``evidence``."""
    toxic, clean = col("toxic"), col("clean")
    toxic_docs, clean_docs = examples_df.agg(
        count_if(toxic) + 1, count_if(~toxic) + 1
    ).first()
    counts_df = examples_df.mapInArrow(
        _count_stems, "stem string, toxic bigint, clean bigint"
    )
    counts_df = counts_df.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def llr_term(count: Column, num_docs: int) -> Column:
        expected = (toxic + clean) * num_docs / (toxic_docs + clean_docs)
        return coalesce(count * log(count / expected), lit(0))

    cues_df = counts_df.filter(
        (toxic >= _MIN_TOXIC_DOCUMENTS)
        & (toxic / toxic_docs >= _MIN_LIFT * clean / clean_docs)
    )
    scored_df = cues_df.select(
        "stem",
        (llr_term(toxic, toxic_docs) + llr_term(clean, clean_docs)).alias("evidence"),
    )
    return scored_df.orderBy(desc("evidence"), "stem").limit(max_cues).toArrow()


def _with_cue_hits(examples_df: DataFrame, cues: pa.StringArray) -> DataFrame:
    def find_cue_hits(texts: pa.Array) -> tuple:
        sentences = Sentences(texts)
        cued_sentences, instance_ids, cue_ids = sentences.with_cues(cues)
        cues_per_sentence = lists_by_row(
            instance_ids, pa.array(cue_ids), len(cued_sentences)
        )
        return sentences.per_text, lists_by_row(
            sentences.row[cued_sentences], cues_per_sentence, len(texts)
        )

    ranked_df = examples_df.withColumn("rank", xxhash64("text", "toxic"))
    return add_columns(
        ranked_df,
        col("text"),
        find_cue_hits,
        "sentences bigint, hits array<array<int>>",
    ).drop("text")


def _collect_bags(hits_df: DataFrame, max_cue_hits: int) -> tuple[Bags, np.ndarray]:
    downsample_factor = math.ceil(
        (hits_df.agg(F.sum(size(flatten("hits")))).first()[0] or 1) / max_cue_hits
    )
    sample = (
        hits_df.filter(pmod("rank", downsample_factor) == 0).toArrow().sort_by("rank")
    )
    doc_hits = sample["hits"].combine_chunks()
    sentence_hits = doc_hits.flatten()
    arrays = (
        sentence_hits.value_parent_indices(),
        sentence_hits.flatten(),
        doc_hits.value_parent_indices(),
    )
    return (
        Bags(*map(np.asarray, arrays), sample["sentences"].to_numpy()),
        sample["toxic"].to_numpy(),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_cues: int = MAX_CUES,
    max_cue_hits: int = MAX_CUE_HITS,
) -> ToxicityModel:
    """Train on the full texts of a sample of at most ``max_labels`` rows of ``labels(doc_id, toxic)``.

    Spark counts word stems and selects up to ``max_cues`` as cues. Only cue occurrences are collected to the driver
    for fitting; if there are more than ``max_cue_hits``, whole documents are downsampled to roughly that many hits.
    Null labels are ignored, duplicate examples count once, and an id with conflicting labels is treated as toxic.
    If there are no labels, every text scores as clean.
    """
    with workspace(docs.sparkSession, "toxicity") as materialize:
        examples_df = materialize(
            _sample_labelled_docs(docs, labels, max_labels).distinct()
        )
        cues, evidence = (
            column.combine_chunks()
            for column in _select_cues(examples_df, max_cues).columns
        )
        bags, is_toxic = _collect_bags(
            materialize(_with_cue_hits(examples_df, cues)), max_cue_hits
        )
    expected_weights = 2 * np.log1p(evidence.to_numpy() / _STRONG_EVIDENCE_THRESHOLD)
    return ToxicityModel(cues, fit_noisy_or(bags, is_toxic, expected_weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending`` columns, computed from the full text without a shuffle.

    ``score`` is the probability that at least one sentence is toxic, and ``predicted`` is 1 when ``score >= 0.5``.
    For those documents, ``offending`` lists the sentences with at least half the highest sentence score, as
    code-point spans with their scores. Null and empty texts get the model's base rate and an empty list.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "score double, predicted int, offending array<struct<start:int,end:int,score:double>>"
    return add_columns(
        docs, text_or_empty(), lambda texts: shared_model.value.score(texts), schema
    )
