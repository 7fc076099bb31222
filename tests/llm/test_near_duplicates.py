import itertools
import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows, words
from tests.llm.plainly import edit_distance, word_ngrams, reference_components
from tramlake.llm import queries
from tramlake.llm.alignment import within_edit_distance
from tramlake.llm.near_duplicates import near_duplicate_classes, deduplicate_clusters
from tramlake.llm.order_minhash import OrderMinHash

SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def brute_force_clusters(docs):
    punctuation = string.punctuation.encode()
    tokens_by_id = {
        doc_id: [
            word.strip(punctuation) for word in (text or "").lower().encode().split()
        ]
        for doc_id, text in docs
    }
    kmers = {
        doc_id: Counter(word_ngrams(tokens, 5) or [tuple(tokens)])
        for doc_id, tokens in tokens_by_id.items()
    }

    def is_similar(left, right):
        if kmers[left].keys().isdisjoint(kmers[right]):
            return False
        meets_jaccard_threshold = (
            5 * (kmers[left] & kmers[right]).total()
            >= 4 * (kmers[left] | kmers[right]).total()
        )
        return meets_jaccard_threshold and 5 * edit_distance(
            tokens_by_id[left], tokens_by_id[right]
        ) <= max(len(tokens_by_id[left]), len(tokens_by_id[right]))

    return reference_components(
        tokens_by_id,
        [pair for pair in itertools.combinations(tokens_by_id, 2) if is_similar(*pair)],
    )


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(
            rng.random(), rng.randint(0, 1), "east"
        )
    return edited


@settings(max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 35))
def test_banded_alignment_matches_full_edit_distance(left, right, max_distance):
    is_within = within_edit_distance(
        np.array(left, np.uint32), np.array(right, np.uint32), max_distance
    )
    assert is_within == (edit_distance(left, right) <= max_distance)


def test_very_long_sequences_align_quickly():
    original = np.arange(2_000_000, dtype=np.uint32)
    edited = np.delete(original, np.arange(0, len(original), 10_000))
    assert within_edit_distance(original, edited, 400_000) and not within_edit_distance(
        original, edited, 199
    )


def test_signatures_are_sensitive_to_order_and_repetition_unlike_kmer_sets():
    tokens = np.arange(2000, dtype=np.uint32)
    shuffled = np.concatenate(np.split(tokens, 10)[::-1])
    original, edited, reordered, repeated = OrderMinHash(signatures=200).sketch(
        [tokens, tokens[20:], shuffled, np.tile(tokens, 3)]
    )
    assert (original == edited).mean() > 0.85
    assert (original == reordered).mean() < 0.1 and (original == repeated).mean() < 0.1
    assert OrderMinHash().overlapping(
        [tokens, shuffled]
    ).all() and not OrderMinHash().similar(tokens, shuffled)


@pytest.mark.parametrize(
    "tile_bytes", [10_000, 1 << 20], ids=["many tiles", "one tile"]
)
def test_clusters_match_brute_force_on_edit_chains_shared_prefixes_and_edge_cases(
    tile_bytes,
):
    rng = random.Random(7)
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda tokens, _: apply_random_edits(tokens, 2, rng),
            initial=words("chain", 120),
        )
    )
    variants = [
        apply_random_edits(words("family", 120), rng.randint(0, 5), rng)
        for _ in range(60)
    ]
    shared_prefix_docs = [
        words("passage", 60) + words(seed, rng.randint(3, 40)) for seed in range(60)
    ]
    swapped = words("halves", 200)[100:] + words("halves", 200)[:100]
    texts = [
        " ".join(tokens)
        for tokens in (
            *edit_chain,
            *variants,
            *shared_prefix_docs,
            words("halves", 200),
            swapped,
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "A,  (b)",
        "a c",
        "la " * 50,
        "la " * 52,
        "la " * 90,
        *texts[20:23] * 5,
    ]
    rng.shuffle(texts)
    docs = documents(texts, class_id=["old"] * len(texts))
    result_df = near_duplicate_classes(docs, tile_bytes=tile_bytes)
    assert rows(result_df, "doc_id", "class_id") == brute_force_clusters(
        enumerate(texts)
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids():
    text = " ".join(words(1, 50))
    other_text = " ".join(words(2, 50))
    docs = documents(
        [text, text, text, text, text, other_text],
        [3, 3, 8, None, None, None],
        rank=[1] * 6,
    )
    clustered_df = near_duplicate_classes(docs)
    expected = [(None, None, True)] * 3 + [(3, 3, True)] * 2 + [(8, 3, False)]
    assert rows(clustered_df, "doc_id", "class_id", "kept") == expected
    assert rows(deduplicate_clusters(clustered_df), "doc_id", "rank") == [
        (None, 1),
        (None, 1),
        (3, 1),
    ]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.near_duplicates(spark, small_dir)) == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected
    ]
