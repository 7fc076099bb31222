"""Run every operator on one table that combines all edge cases. Its texts and credentials are synthetic test data."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.building import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tramlake.llm.bpe import round_trip
from tramlake.llm.credentials import redact_live_secrets, scan_secrets
from tramlake.llm.decontamination import find_contamination
from tramlake.llm.embedding_duplicates import embedding_classes
from tramlake.llm.language import fit_dictionaries, identify_language
from tramlake.llm.near_duplicates import near_duplicate_classes
from tramlake.llm.pii import find_personal_data, redact_personal_data
from tramlake.llm.pii_training import fit_tagger, generate_weak_labels
from tramlake.llm.sharding import assign_shards, shard_names
from tramlake.llm.substrings import remove_repeated_passages
from tramlake.llm.tables import read_vocabulary
from tramlake.llm.toxicity import fit_toxicity, score_toxicity

DUPLICATE_TEXT = (
    f"{generate_text('shared', 60)} mail ann@host.org, token = k3y-0f-0ne-0wner"
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    DUPLICATE_TEXT,
    DUPLICATE_TEXT,
    DUPLICATE_TEXT,
    f"{DUPLICATE_TEXT} more",
    DUPLICATE_TEXT,
    None,
    generate_text("long", 30_000),
]
IDS = [None, None, 1, 1, 2, -(2**63), 2**63 - 1, 7, 7, -8, 9, None, 10, 11]
VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [None, 1.0],
    [float("nan"), 1.0],
    [1e-300, 0.0],
    [1e300, 0.0],
] * 2

# Names that collide with the operators' intermediate columns, and names that need quoting.
INTERNAL_COLUMN_NAMES = [
    *"key _key rank suspect further wanted references owner repository digest signature words block".split(),
    *"source_id source_block excerpt toxic spans candidates text_hash copies cell length item_id".split(),
    *("Argument_0", "COLUMN_1", "a.b", "with space", "back`tick"),
]
EXTRA_COLUMN_VALUES = {
    "instant": datetime(2025, 1, 14, tzinfo=UTC),
    "amount": Decimal("1.50"),
    "nested": {"text": "inner", "list": [1, None]},
    "raw": b"\xff\x00",
}


def labels():
    return create_df(
        "doc_id bigint, toxic int",
        [(7, 1), (7, 1), (9, 1), (11, 0), (10, None), (None, 1)],
    )


def benchmark():
    return create_df(
        "item_id bigint, text string",
        [(1, DUPLICATE_TEXT), (1, DUPLICATE_TEXT), (None, "ünï"), (2, None), (3, "")],
    )


def fit_quick_tagger(docs):
    return fit_tagger(generate_weak_labels(docs), steps=5)


OPERATORS = {
    "language": lambda docs: identify_language(docs, fit_dictionaries(docs)),
    "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs, labels())),
    "decontamination": lambda docs: find_contamination(
        docs, benchmark(), index_bytes=100
    ),
    "personal data": lambda docs: redact_personal_data(
        find_personal_data(docs, fit_quick_tagger(docs))
    ),
    "passages": remove_repeated_passages,
    "secrets": lambda docs: redact_live_secrets(scan_secrets(docs, "doc_id", "source")),
    "near duplicates": near_duplicate_classes,
    "shards": lambda docs: assign_shards(docs, shard_names(3), size=101),
    "tokens": lambda docs: round_trip(docs, read_vocabulary()),
    "embeddings": lambda docs: embedding_classes(
        docs.withColumn("vec_id", col("doc_id"))
    ),
}


@pytest.fixture(scope="module")
def odd_docs():
    half = len(TEXTS) // 2
    fill_values = dict.fromkeys(INTERNAL_COLUMN_NAMES, "mine") | EXTRA_COLUMN_VALUES
    extra_columns = {name: [value, None] * half for name, value in fill_values.items()}
    input_columns = {
        "lang": [None, "north"] * half,
        "source": [None, "forum"] * half,
        "embedding": VECTORS,
    }
    docs = documents(
        TEXTS, IDS, row_number=range(len(TEXTS)), **input_columns, **extra_columns
    )
    return docs.withColumns(
        {"mapping": create_map(lit("k"), "row_number"), "nothing": lit(None)}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd_docs, name):
    def collect_passthrough_values(df):
        sorted_rows = sorted(df.collect(), key=lambda row: row["row_number"])
        return [
            {
                column: repr(row[column])
                for column in odd_docs.columns
                if column != "text"
            }
            for row in sorted_rows
        ]

    result_df = OPERATORS[name](odd_docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert collect_passthrough_values(result_df) == collect_passthrough_values(odd_docs)
