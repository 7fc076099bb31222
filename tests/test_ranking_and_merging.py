import random
from itertools import groupby

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, length

from tests.building import at, create_df
from tests.comparing import rows, values
from tramlake.operators import merge
from tramlake.operators.frames import filter_recent
from tramlake.operators.lookups import join_dimension
from tramlake.operators.ranking import number_rows, top_k
from tramlake.session import with_settings

ENTRY_SCHEMA = "id string, name string, agency string"


@pytest.fixture
def target():
    return create_df(
        ENTRY_SCHEMA,
        [("a", "Old", "first"), ("b", "Kept", "first"), (None, "Nameless", None)],
    )


@pytest.fixture
def incoming():
    return create_df(
        ENTRY_SCHEMA,
        [("a", None, "second"), ("c", "New", "second"), (None, "Named", "second")],
    )


def test_insert_if_absent_preserves_existing_rows(target, incoming):
    merged_df = merge.insert_if_absent(target, incoming, ["id"])
    assert rows(merged_df) == [*rows(target), ("c", "New", "second")]


def test_upsert_updates_only_listed_columns_including_null_values(target, incoming):
    assert rows(merge.upsert(target, incoming, ["id"], ["name"])) == [
        (None, "Named", None),
        ("a", None, "first"),
        ("b", "Kept", "first"),
        ("c", "New", "second"),
    ]


def test_replace_where_keeps_rows_whose_predicate_is_null(target):
    result_df = merge.replace_where(
        target, create_df(ENTRY_SCHEMA, [("z", "Z", "first")]), col("agency") == "first"
    )
    assert values(result_df, "name") == ["Nameless", "Z"]


@pytest.mark.parametrize(("ids", "stored_ids"), [(["a", "b"], []), (["a"], ["b"])])
def test_surrogate_key_collision_raises(monkeypatch, ids, stored_ids):
    monkeypatch.setattr(
        merge, "surrogate_key", lambda column: length(column).cast("bigint")
    )
    stored_df = create_df(
        "id string, key bigint", [(stored_id, 1) for stored_id in stored_ids]
    )
    with pytest.raises(SparkRuntimeException, match="'a' and 'b' would share one key"):
        merge.assign_surrogate_keys(
            create_df("id string", zip(ids)), "id", "key", stored_df
        ).collect()


def test_filter_recent_excludes_rows_exactly_two_days_old():
    df = create_df(
        "ts timestamp",
        [("2025-01-12T08:00",), ("2025-01-12T08:00:01",), ("2030-01-01",)],
    )
    assert filter_recent(df, "ts", at("2025-01-14T08:00")).count() == 2


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "_salt")]
)
def test_join_dimension_broadcasts_only_within_threshold(
    spark, target, capsys, threshold, join
):
    facts_df = create_df(
        "n int, id string", enumerate(["a"] * 200 + ["b", "unlisted", None])
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_dimension(facts_df, target, "id", spread_by=["n"])
        joined_df.explain()
        assert rows(joined_df) == rows(facts_df.join(target, "id", "left"))
    assert join in capsys.readouterr().out


def test_top_k_assigns_ranks():
    scores_df = create_df(
        "id string, score int", [("b", 1), ("a", 1), ("c", 2), ("d", 0)]
    )
    assert rows(top_k(scores_df, [desc("score"), "id"], 2, "rank"), "rank", "id") == [
        (1, "c"),
        (2, "a"),
    ]


def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(1)
    items = [(rng.choice("aaaabc"), score) for score in rng.sample(range(5000), 2000)]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            create_df("day string, score int", items), [desc("score")], "place", ["day"]
        )

    sorted_items = sorted(items, key=lambda item: (item[0], -item[1]))
    day_groups = groupby(sorted_items, key=lambda item: item[0])
    assert rows(numbered_df) == sorted(
        (*item, rank) for _, group in day_groups for rank, item in enumerate(group, 1)
    )
