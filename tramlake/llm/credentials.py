"""Secret scanning based on owner counts: values shared by many owners are examples, while rare ones may be live."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tramlake.functions.columns import ColumnOrName, as_column
from tramlake.llm.credential_patterns import (
    ANY_CANDIDATE_PATTERN,
    BASE_KINDS,
    find_candidates,
)
from tramlake.llm.frames import (
    add_columns,
    map_rows,
    left_join_results,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tramlake.llm.redaction import redact
from tramlake.llm.storage import keep, workspace
from tramlake.session import checkpoint

MIN_EXAMPLE_OWNERS = 3
MIN_EXAMPLE_REPOSITORIES = 10
REDACTION_MARKER = "[REDACTED]"

_CANDIDATES_SCHEMA = (
    "candidates array<struct<start:int,end:int,kind:string,value_start:int,value_end:int,"
    "value_hash:string,looks_live:boolean>>"
)


def _may_contain_secrets(texts: pa.Array) -> list[pa.Array]:
    return [pc.match_substring_regex(texts, ANY_CANDIDATE_PATTERN)]


def count_repositories_and_owners(occurrences: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per ``value_hash``. Repositories are scoped to their owner.

    All three steps aggregate map-side before shuffling, so a common value or a large owner does not skew
    a single task. Null owners and repositories are excluded from their respective counts.
    """
    per_owner = (
        occurrences.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .agg(count("repository").alias("repositories"))
    )
    return per_owner.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), count("owner").alias("owners")
    )


def _extract_occurrences(
    docs: DataFrame, repository: Column, owner: Column
) -> DataFrame:
    keyed = docs.select(
        row_key().alias("key"),
        repository.alias("repository"),
        owner.alias("owner"),
        "text",
    )
    scanned = add_columns(
        keyed,
        text_or_empty(),
        map_rows(lambda text: (find_candidates(text),)),
        _CANDIDATES_SCHEMA,
    )
    exploded = scanned.select(
        "key",
        "repository",
        "owner",
        posexplode("candidates").alias("position", "candidate"),
    )
    return exploded.select("key", "repository", "owner", "position", "candidate.*")


def _aggregate_findings(occurrences: DataFrame, is_example: Column) -> DataFrame:
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    reported = occurrences.withColumn("verdict", verdict).filter(
        col("kind").isin(*BASE_KINDS) | (verdict == "live")
    )
    finding = struct(
        "start",
        "end",
        "kind",
        "value_start",
        "value_end",
        "value_hash",
        "repositories",
        "owners",
        "verdict",
    )
    sorted_findings = sort_array(
        collect_set(struct("position", finding.alias("finding")))
    ).finding
    return reported.groupBy("key").agg(sorted_findings.alias("secrets"))


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    min_owners: int = MIN_EXAMPLE_OWNERS,
    min_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Add ``secrets``: findings in text order, with span, kind, hash, repository and owner counts, and ``verdict``.

    A value is an ``example`` if it occurs across at least ``min_owners`` owners and ``min_repositories`` repositories.
    Otherwise it is ``live``, or a ``placeholder`` if it looks like one. Base pattern matches are always reported,
    and loose matches only when live. Null and empty texts have no findings, and duplicate rows are counted
    once. The corpus is scanned twice, and only documents with a candidate are shuffled.
    """
    flag_col = unique_column_name(docs, "suspect")
    flagged = add_columns(
        docs, text_or_empty(), _may_contain_secrets, f"{flag_col} boolean"
    )
    candidate_docs = checkpoint(flagged.filter(col(flag_col)))
    is_example = (col("owners") >= min_owners) & (
        col("repositories") >= min_repositories
    )
    with workspace(docs.sparkSession, "candidates") as store:
        occurrences = store(
            _extract_occurrences(
                candidate_docs, as_column(repository), as_column(owner)
            )
        )
        with_counts = occurrences.join(
            store(count_repositories_and_owners(occurrences)), "value_hash"
        )
        findings = keep(_aggregate_findings(with_counts, is_example), "secrets")

    clean_docs = (
        flagged.filter(~col(flag_col)).drop("secrets").withColumn("secrets", lit(None))
    )
    scanned = left_join_results(candidate_docs, row_key(), findings).union(clean_docs)
    return scanned.withColumn("secrets", coalesce("secrets", array())).drop(flag_col)


def redact_live_secrets(
    scanned: DataFrame, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Redact live secret values in ``text``, preserving key names such as ``token =``, examples and placeholders."""
    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    value_spans = transform(
        live_secrets, lambda secret: struct(secret.value_start, secret.value_end)
    )
    # Redact only documents with findings, to avoid chaining a second Python worker onto every scan task.
    has_secrets = size("secrets") > 0
    return scanned.filter(~has_secrets).unionByName(
        redact(scanned.filter(has_secrets), value_spans, marker)
    )
