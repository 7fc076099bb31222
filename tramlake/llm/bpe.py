"""Shuffle-free byte-level BPE encoding and decoding of documents, using the streaming transducers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tramlake.llm.frames import add_columns, map_rows, share, text_or_empty
from tramlake.llm.transducer import Decoder, Encoder
from tramlake.llm.vocabulary import Vocabulary

_CHUNK_SIZE = 1 << 14


def _feed_in_chunks(transducer: Encoder | Decoder, data: Sequence) -> list:
    starts = range(0, max(len(data), 1), _CHUNK_SIZE)
    return [
        transducer.feed(data[start : start + _CHUNK_SIZE], last=start == starts[-1])
        for start in starts
    ]


def encode_text(vocabulary: Vocabulary, text: str) -> np.ndarray:
    return np.concatenate(_feed_in_chunks(Encoder(vocabulary), text))


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    return "".join(_feed_in_chunks(Decoder(vocabulary), ids))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, which is empty for null text. Special tokens in the text are preserved, but none are added."""
    shared_vocab = share(docs.sparkSession, vocabulary)
    encode_batch = map_rows(lambda text: (encode_text(shared_vocab.value, text),))
    return add_columns(docs, text_or_empty(), encode_batch, "token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null arrays are treated as empty, and null or unknown ids are skipped."""
    shared_vocab = share(encoded.sparkSession, vocabulary)

    def decode_batch(id_lists: pa.ListArray) -> list:
        return [
            [
                decode_ids(shared_vocab.value, ids.values.drop_null().to_numpy())
                for ids in id_lists
            ]
        ]

    return add_columns(
        encoded, coalesce("token_ids", array()), decode_batch, "decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the equivalent of ``decode(encode(docs))`` in a single Python pass."""
    shared_vocab = share(docs.sparkSession, vocabulary)

    def encode_and_decode(text: str) -> tuple:
        ids = encode_text(shared_vocab.value, text)
        return ids, decode_ids(shared_vocab.value, ids)

    return add_columns(
        docs,
        text_or_empty(),
        map_rows(encode_and_decode),
        "token_ids array<int>, decoded string",
    )
