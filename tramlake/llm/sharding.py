"""Consistent sharding using a Maglev hashing lookup table.

The table depends only on the shard names and the table size, never on the data. Rows are assigned to shards
using built-in expressions and a single broadcast join.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from tramlake.functions.columns import ColumnOrName

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``size`` is prime, so any step visits every slot exactly once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    step = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def build_maglev_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot. Shards claim their next preferred free slot round-robin, in name order.

    Slot counts differ by at most one between shards. Adding or removing a shard reassigns few slots besides its own.
    """
    names = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(names) <= size:
        raise ValueError(
            f"A table of {size} slots takes 1 to {size} shards, not {len(names)}"
        )
    owners: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(name, slot_permutation(name, size)) for name in names]
    )
    for name, preferred_slots in itertools.islice(round_robin, size):
        owners[next(slot for slot in preferred_slots if slot not in owners)] = name
    return [owners[slot] for slot in range(size)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Return a ``(slot, shard)`` row for every slot. The assignments are passed to Spark as a single literal."""
    shard_indices = {name: str(index) for index, name in enumerate(sorted(set(shards)))}
    owners = split(
        lit(",".join(shard_indices[name] for name in build_maglev_table(shards, size))),
        ",",
    )
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "owner")
    )
    return slots_df.select(
        "slot", get(lit(list(shard_indices)), col("owner").cast("int")).alias("shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: ColumnOrName = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns in constant time per row, without a shuffle.

    Equal keys map to the same shard, as do all null keys. Only the key column is read. The broadcast table has
    ``size`` rows; use about 100 times the number of shards, and never change it once rows have been assigned.
    """
    lookup_df = build_lookup_table(df.sparkSession, shards, size)
    slotted_df = df.withColumn("slot", pmod(xxhash64(key), size).cast("int")).drop(
        "shard"
    )
    return slotted_df.join(broadcast(lookup_df), "slot", "left")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to a new directory as Parquet, partitioned by ``shard``, and read them back.

    Adaptive query execution sizes the tasks, so a shard with a hot key is split across several tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
