import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_table_rows,
)
from tests.llm.plainly import word_ngrams
from tramlake.llm import queries
from tramlake.llm.block_index import reference_links
from tramlake.llm.lempel_ziv import ReferenceIndex
from tramlake.llm.substrings import remove_repeated_passages
from tramlake.llm.tables import read_table
from tramlake.session import with_settings

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def brute_force_substring_dedup(docs, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        for ngram in word_ngrams(words, window):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            pos
            for pos, ngram in enumerate(word_ngrams(words, window))
            if first_doc_by_ngram[ngram] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@given(st.lists(WORDS, max_size=3), WORDS, st.integers(1, 5))
def test_factors_cover_exactly_the_ngrams_in_reference_blocks(blocks, words, window):
    reference_ngrams = {
        ngram for block in blocks for ngram in word_ngrams(block, window)
    }
    expected = {
        pos + offset
        for pos, ngram in enumerate(word_ngrams(words, window))
        if ngram in reference_ngrams
        for offset in range(window)
    }
    assert {
        pos
        for span in ReferenceIndex(blocks, window).long_factors(words)
        for pos in range(*span)
    } == expected


def test_finds_match_across_factor_boundary():
    index = ReferenceIndex([b"a b c d".split(), b"c d e".split()], 3)
    assert list(index.long_factors(b"a b c d e f".split())) == [(0, 4), (2, 5)]


@pytest.mark.parametrize(("block_words", "bucket_bytes"), [(3, 2000), (128, 1 << 20)])
def test_matches_brute_force_for_any_block_and_bucket_size(block_words, bucket_bytes):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(["a ", "A\t", "é\n\n"], k=rng.randrange(60)))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[7],
        "x " * 400,
        "x " * 7,
        generate_text(1, 3000),
        generate_text(1, 2000)[500:],
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    docs = documents(
        texts, ids, references=["kept"] * len(texts), n_words=["old"] * len(texts)
    ).repartition(3)
    cleaned_df = remove_repeated_passages(docs, 6, block_words, bucket_bytes).filter(
        "references = 'kept'"
    )
    assert rows(cleaned_df, "doc_id", "n_words", "n_removed", "kept_text") == sorted(
        brute_force_substring_dedup(zip(ids, texts), 6)
    )


def test_rows_with_same_or_null_id_are_not_deduplicated_against_each_other():
    cleaned_df = remove_repeated_passages(
        documents([generate_text(1, 20)] * 6, [None, None, 4, 4, 9, 9])
    )
    assert rows(cleaned_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 0),
        (4, 0),
        (4, 0),
        (9, 20),
        (9, 20),
    ]


def test_common_passage_does_not_skew_links_to_one_document():
    links_df = reference_links(
        documents([generate_text(1, 20)] * 300).repartition(4),
        window=13,
        block_words=128,
    )
    source_ids = [source_id for _, source_id in rows(links_df, "doc_id", "source_id")]
    assert len(source_ids) == 299 and max(map(source_ids.count, source_ids)) <= 2


def test_multiple_passes_link_every_repeated_ngram_to_an_earlier_document():
    rng = random.Random(2)
    tokenized_docs = [rng.choices("abc", k=30) for _ in range(80)]
    links_df = reference_links(
        documents(map(" ".join, tokenized_docs)).repartition(5),
        6,
        1,
        bucket_bytes=200,
        fan_out=3,
    )
    ngrams = {
        (doc_id, pos): ngram
        for doc_id, words in enumerate(tokenized_docs)
        for pos, ngram in enumerate(word_ngrams(words, 6))
    }
    first_doc_by_ngram = {
        ngram: doc_id for (doc_id, _), ngram in reversed(ngrams.items())
    }
    link_rows = rows(links_df)
    assert [link[:2] for link in link_rows] == [
        location
        for location, ngram in ngrams.items()
        if first_doc_by_ngram[ngram] < location[0]
    ]
    assert all(
        link[2] < link[0] and ngrams[link[:2]] == ngrams[link[2:]] for link in link_rows
    )


def test_both_joins_reuse_one_corpus_shuffle(spark, small_dir, capsys):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_repeated_passages(read_table(spark, small_dir, "documents"))
        cleaned_df.collect()
        cleaned_df.explain()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", capsys.readouterr().out)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_substring_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 13
    )
    assert rows(queries.repeated_passages(spark, sample_dir)) == sorted(
        (*row[:3], sha256(row[3])) for row in expected
    )
