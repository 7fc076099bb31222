"""Builders for small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "ka ri tu mo sen val ik jo".split(),
    "south": "bel za qui lo dre nu fa ço".split(),
    "east": "shi wen gao xu pei zho dü yang".split(),
}

# Covers null, blank and letterless text, non-BMP characters, control characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "123 ... !!!",
    "𝔘ni 🙂 ünï 字",
    "nul\x00byte\x0bsep\x1cx y",
    "w" * 70_000,
]


def words(seed: object, word_count: int, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(word_count)
    ]


def generate_text(seed: object, word_count: int, language: str = "north") -> str:
    """Generate random text in sentences of up to nine words."""
    word_list = words(seed, word_count, language)
    return " ".join(
        " ".join(word_list[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def documents(
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
) -> DataFrame:
    texts = list(texts)
    base_columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return SparkSession.active().createDataFrame(pa.table(base_columns | columns))


def embedding_table(
    vectors: Sequence[Sequence[float | None] | None], ids: Sequence | None = None
) -> pa.Table:
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def write_corpus(
    data_dir: Path, docs: Iterable = (), benchmark: Iterable = (), labels: Iterable = ()
) -> str:
    tables = {
        "documents": arrow_table(DOCUMENTS_SCHEMA, docs),
        "benchmark": arrow_table("item_id bigint, text string", benchmark),
        "labels": arrow_table("doc_id bigint, toxic int", labels),
        "embeddings": embedding_table([]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def summarize_spans(spans: list[tuple[int, int, str]], kinds: Sequence[str]) -> tuple:
    """Return the span count for each kind, followed by a SHA-256 digest of all spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[0], kinds.index(span[2])))
    counts = [sum(span[2] == kind for span in spans) for kind in kinds]
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted_spans)
    )
