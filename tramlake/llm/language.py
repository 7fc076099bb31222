"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from tramlake.llm.frames import (
    add_columns,
    map_rows,
    sample_per_group,
    share,
    text_or_empty,
)

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 256

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Compress in chunks, otherwise back-references into the text itself would soon outweigh any dictionary.
_CHUNK_BYTES = 4096
# Zstandard stores a chunk raw unless compression saves a few bytes. Padding guarantees that saving, so even
# short texts have sizes that differ by dictionary.
_PADDING = bytes(48)


class LanguagePrediction(NamedTuple):
    language: str
    score: float
    margin: float


def _normalise(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


class LanguageDictionaries:
    """One raw-content Zstandard dictionary per language. Ties go to the language with more samples."""

    def __init__(self, samples: Mapping[str, Sequence[str]]):
        self.languages = sorted(
            (lang for lang in samples if samples[lang]),
            key=lambda x: (-len(samples[x]), x),
        )
        self.contents = [
            b" ".join([b" " * 8, *map(_normalise, samples[lang]), b""])
            for lang in self.languages
        ]

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "contents": self.contents}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=20,
            hash_log=18,
            search_log=3,
            min_match=4,
        )
        compressors = []
        for content in self.contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def classify(self, text: str) -> LanguagePrediction:
        if not self.languages or not any(map(str.isalpha, text)):
            return LanguagePrediction(UNDETERMINED, 0.0, 0.0)
        data = b" " + _normalise(text) + b" "
        chunks = [
            data[offset : offset + _CHUNK_BYTES] + _PADDING
            for offset in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        min_size, *others = sorted(sizes)
        score = 1 / sum(0.5 ** (size - min_size) for size in sizes)
        return LanguagePrediction(
            self.languages[sizes.index(min_size)],
            score,
            1 - min_size / others[0] if others else 1.0,
        )


def _drop_mislabelled(samples: Mapping[str, list[str]]) -> dict[str, list[str]]:
    """Drop samples misclassified in two-fold cross-validation, unless a language would lose 25% or more."""
    fold_models = [
        LanguageDictionaries({lang: texts[fold::2] for lang, texts in samples.items()})
        for fold in (1, 0)
    ]
    cleaned = {}
    for lang, texts in samples.items():
        valid_texts = [
            text
            for i, text in enumerate(texts)
            if fold_models[i % 2].classify(text).language == lang
        ]
        cleaned[lang] = valid_texts if 4 * len(valid_texts) > 3 * len(texts) else texts
    return cleaned


def fit_dictionaries(
    labelled: DataFrame, max_excerpts: int = 512, excerpt_chars: int = 1024
) -> LanguageDictionaries:
    """Fit dictionaries from the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Samples up to ``max_excerpts`` distinct excerpts of ``excerpt_chars`` characters per language, for at most
    ``MAX_LANGUAGES`` languages. Each excerpt's offset is derived from the hash of its source text.
    """
    labelled = labelled.filter(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    start = (
        pmod(xxhash64("text"), greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
    )
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_chars))
    excerpts_df = labelled.select(col("lang").cast("string"), excerpt.alias("excerpt"))
    samples = defaultdict(list)
    for row in sorted(
        sample_per_group(excerpts_df, "lang", "excerpt", max_excerpts).collect(),
        key=lambda row: row.rank,
    ):
        if any(map(str.isalpha, row.excerpt or "")):
            samples[row.lang].append(row.excerpt)
    return LanguageDictionaries(_drop_mislabelled(samples))


def identify_language(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``rejected``, computed from the full text without a shuffle.

    ``score`` is the predicted language's normalised weight, where each extra compressed byte halves a weight.
    ``margin`` is the relative size reduction over the second-best language. Documents below ``min_margin`` are
    ``rejected`` as mixed, too short or in an unknown language. Null texts and texts without letters are labelled
    ``und`` with score 0 and rejected, as are all texts if no dictionaries were fitted.
    """
    broadcast_dictionaries = share(docs.sparkSession, dictionaries)

    def classify(text: str) -> tuple:
        prediction = broadcast_dictionaries.value.classify(text)
        return *prediction, prediction.score == 0 or prediction.margin < min_margin

    schema = "lang_pred string, score double, margin double, rejected boolean"
    return add_columns(docs, text_or_empty(), map_rows(classify), schema)
