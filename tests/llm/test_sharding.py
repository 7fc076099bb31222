from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows
from tramlake.llm import queries
from tramlake.llm.sharding import (
    assign_shards,
    build_maglev_table,
    slot_permutation,
    shard_names,
    write_shards,
)


def test_maglev_table_assigns_first_free_preferred_slot_round_robin():
    names, table = shard_names(5), [None] * 53
    for i in range(53):
        name = names[i % 5]
        table[
            next(slot for slot in slot_permutation(name, 53) if table[slot] is None)
        ] = name
    assert build_maglev_table([*reversed(names), names[0]], 53) == table
    assert sorted(slot_permutation(names[0], 53)) == list(range(53))


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_maglev_table(shard_names(64))
    after = build_maglev_table(shard_names(63))
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old != new for old, new in zip(before, after) if old != "shard-00063"
    ) < 0.01 * len(before)


@pytest.mark.parametrize(("shards", "size"), [(3, 100), (0, 101), (8, 7)])
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError, match="table"):
        build_maglev_table(shard_names(shards), size)


def test_edge_case_rows_are_sharded_by_key_only_and_written_intact(tmp_path):
    docs = documents(
        EDGE_CASE_TEXTS,
        [None, None, 1, 1, 2, -3, 2**62],
        shard=range(7),
        slot=["old"] * 7,
    )
    written_df = write_shards(
        assign_shards(docs, ["07", "b/c", "d"], size=101), str(tmp_path / "shards")
    )
    table = build_maglev_table(["07", "b/c", "d"], 101)
    assignments = set(rows(written_df, "doc_id", "slot", "shard"))
    assert len(assignments) == 5 and all(
        shard == table[slot] for _, slot, shard in assignments
    )
    assert rows(written_df, "doc_id", "text") == rows(docs, "doc_id", "text")


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark, capsys):
    assign_shards(spark.range(10), shard_names(4), "id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not [
        name
        for name in ("Exchange hash", "Python", "Arrow", "ExistingRDD")
        if name in plan
    ]


def test_query_writes_every_document_to_one_shard(spark, sample_dir):
    result_df = queries.shards(spark, sample_dir)
    expected_sizes = sorted(
        (doc_id, len(text.encode()))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert rows(result_df, "doc_id", "n_bytes") == expected_sizes
    assert len({Path(path).parent for path in result_df.inputFiles()}) == queries.SHARDS
