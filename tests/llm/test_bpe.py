import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sha256, read_table_rows
from tramlake.llm import queries
from tramlake.llm.bpe import decode, encode, encode_text
from tramlake.llm.merge_list import MergeList, sufficient_lookahead
from tramlake.llm.tables import TOKENIZER_FILE, read_vocabulary
from tramlake.llm.transducer import Decoder, Encoder
from tramlake.llm.vocabulary import Vocabulary

FRAGMENTS = [
    *"'lsrev 1!é\n \x1c\x85字🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "\U00010d50",
    "࢏",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_lookahead_accounts_for_merge_chains():
    right_to_left_merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert (
        sufficient_lookahead(right_to_left_merges),
        sufficient_lookahead(right_to_left_merges[::-1]),
    ) == (4, 1)
    with pytest.raises(ValueError, match="comes after"):
        sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


@settings(deadline=None, max_examples=200)
@given(st.integers())
def test_stable_tokens_match_full_merge_for_any_prefix_and_merge_list(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    for _ in range(rng.randint(1, 12)):
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {
        token: i
        for i, token in enumerate([bytes([byte]) for byte in range(256)] + tokens[3:])
    }
    merge_list = MergeList(token_to_id, merges)
    data = b"".join(rng.choices(tokens, k=25))
    expected = merge_list.merge(data)
    for end in range(len(data)):
        stable_ids, remainder = merge_list.stable_tokens(data[:end])
        assert stable_ids + merge_list.merge(remainder + data[end:]) == expected


@settings(deadline=None, max_examples=1000)
@given(TEXTS, st.integers(1, 20))
def test_streaming_encoder_matches_reference_for_any_chunk_size(
    vocabulary, library, text, chunk_size
):
    encoder = Encoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    assert np.concatenate(
        [*encoded_chunks, encoder.feed("", last=True)]
    ).tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize("alphabet", ["a", "etaoin", " ", "0123456789", "-=", "ÃÂ字"])
def test_long_pretoken_streams_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=12_000)) + "x"
    encoder = Encoder(vocabulary)
    token_ids = []
    for start in range(0, len(text), 500):
        token_ids += encoder.feed(text[start : start + 500]).tolist()
        assert (
            len(encoder.unstable) < vocabulary.merges.buffer_size
            and len(encoder.held) < 20
        )
    assert token_ids + encoder.feed("", last=True).tolist() == reference_token_ids(
        library, text
    )
    assert encode_text(vocabulary, text).tolist() == reference_token_ids(library, text)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_streaming_decoder_matches_reference_on_invalid_utf8(
    vocabulary, library, token_ids
):
    decoder, text = Decoder(vocabulary), ""
    for token_id in token_ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.unfinished) <= 3
    assert text + decoder.feed(np.array([], int), last=True) == library.decode(
        token_ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_type():
    config = {
        "model": {"type": "WordPiece"},
        "pre_tokenizer": None,
        "normalizer": None,
        "added_tokens": [],
    }
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(json.dumps(config))


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|> b", "a<|endoftext|> b"]
    decoded_df = decode(
        encode(documents(texts, token_ids=["old"] * len(texts)), vocabulary), vocabulary
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert rows(decoded_df, "doc_id", "token_ids", "decoded") == expected
    invalid_ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 65)), (NULL) AS lists(token_ids)"
    )
    assert rows(decode(invalid_ids_df, vocabulary), "decoded") == [("",), ("ab",)]


def test_token_round_trip_query_matches_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = reference_token_ids(library, text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert rows(queries.token_round_trip(spark, sample_dir)) == expected
