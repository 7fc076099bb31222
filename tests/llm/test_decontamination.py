import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sha256, read_table_rows
from tests.llm.plainly import word_ngrams
from tramlake.llm import queries
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.wu_manber import WuManber


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(docs, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                ngram_index[ngram].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize_words(text)
        matches = [
            (start, ngram)
            for n in sizes
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        yield doc_id, len(words), len(matched_positions), sorted(item_ids), bool(
            matched_positions
        )


@settings(deadline=None)
@given(st.integers(1, 10), st.integers(0, 700), st.integers(0, 1000))
def test_wu_manber_search_matches_brute_force(pattern_length, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (8, pattern_length), np.uint32), axis=0)
    text = np.concatenate(
        [*rng.choice(patterns, 60), rng.integers(0, 4, 200, np.uint32)]
    )[-text_length:]
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns.tolist())}
    expected = [
        (start, pattern_ids[ngram])
        for start, ngram in enumerate(word_ngrams(text.tolist(), pattern_length))
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (1000, 10), np.uint32))
    assert len(matcher.stops(rng.integers(0, 5000, 100_000, np.uint32))) < 500


@pytest.mark.parametrize(
    "index_bytes", [100, 1 << 20], ids=["several passes", "one pass"]
)
def test_contamination_matches_brute_force_on_edge_cases(index_bytes):
    rng = random.Random(3)

    def generate_random_text(word_count):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "_"])
            for _ in range(word_count)
        )

    items = [(item_id, generate_random_text(item_id % 5 + 3)) for item_id in range(14)]
    items += [
        items[2],
        (None, "ÜNÏ ünï 字"),
        (None, "nul"),
        (20, None),
        (21, "?!"),
        (22, "w" * 7),
        (100, "🙂"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(n) for n in (1, 2, 3, 3, 5, 40, 40, 3000)),
        items[3][1],
        items[3][1],
    ]
    docs = documents(texts, n_hit=["old"] * len(texts), further=[1] * len(texts))
    contamination_df = find_contamination(
        docs, create_df("item_id bigint, text string", items), 4, index_bytes
    )
    actual = rows(
        contamination_df.filter("further = 1"),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    assert actual == list(brute_force_contamination(enumerate(texts), items, 4))


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (*fields, len(ids), sha256(",".join(ids)), contaminated)
        for *fields, ids, contaminated in brute_force_contamination(docs, items)
    ]
    assert rows(queries.benchmark_overlap(spark, sample_dir)) == sorted(expected)
