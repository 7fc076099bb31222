"""Readers for the corpus query inputs: ``<table>.parquet`` tables in one directory, and a tokenizer file."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tramlake.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, toxic)``, ``benchmark(item_id, text)``
    or ``embeddings(vec_id, embedding)``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, or the default tokenizer file in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return Vocabulary(tokenizer_path.read_text(encoding="utf-8"))
