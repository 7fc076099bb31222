"""Exact search for near-duplicate embeddings using dual-tree traversal of a distributed cover tree.

The top level of the tree is a net of centres that partitions the vectors into cells. Large cells are split into
blocks of bounded size, and cell pairs are pruned by their covering radii. Each block gets its own cover tree.
The remaining tree pairs are traversed in square tiles, so each shuffled tree is reused for many pairs.

Pruning depends on the data. Neither this nor any other exact method can prune uniformly distributed
high-dimensional vectors. In that case the total work is quadratic, although task size remains bounded.
"""

import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    forall,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tramlake.llm.arrays import ranges
from tramlake.llm.components import connected_components, union_edges
from tramlake.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    angles,
    build_tree,
    find_close_node_pairs,
    greedy_net,
)
from tramlake.llm.frames import add_columns, left_join_results, share
from tramlake.llm.storage import Store, keep, workspace

MIN_COSINE = 0.95
BLOCK_VECTORS = 8192
MAX_CELLS = 1024
CENTRE_SAMPLE_SIZE = 4096
# Maximum vector elements per tile side (32 MB). Higher-dimensional vectors get smaller blocks.
_MAX_TILE_ELEMENTS = 1 << 22


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and L2-normalised vectors, grouped by dimension."""
    dims = vectors.value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        groups[dim] = rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return groups


def _select_centres(vectors: DataFrame, block_vectors: int) -> dict[int, np.ndarray]:
    """Select cell centres per dimension from a bounded sample. The choice affects performance, not results."""
    max_cells = min(MAX_CELLS, math.ceil(vectors.count() / block_vectors))
    sample = (
        vectors.orderBy(xxhash64("embedding"))
        .limit(CENTRE_SAMPLE_SIZE)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    by_dim = _unit_vectors_by_dimension(sample)
    return {
        dim: matrix[greedy_net(matrix, TOLERANCE, max_cells)[0]]
        for dim, (_, matrix) in by_dim.items()
    }


def _assign_cells(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    broadcast_centres = share(vectors.sparkSession, centres)

    def find_nearest_centres(batch: pa.ListArray) -> tuple:
        cell_ids = np.zeros(len(batch), np.int64)
        centre_angles = np.full(len(batch), math.pi)
        for dim, (rows, unit_vectors) in _unit_vectors_by_dimension(batch).items():
            if dim in broadcast_centres.value:
                cosines = unit_vectors @ broadcast_centres.value[dim].T
                cell_ids[rows], centre_angles[rows] = cosines.argmax(axis=1), angles(
                    cosines.max(axis=1)
                )
        return batch.value_lengths(), cell_ids, centre_angles

    return add_columns(
        vectors,
        col("embedding"),
        find_nearest_centres,
        "length int, cell bigint, angle double",
    )


def _plan_cells(
    assigned: DataFrame,
    centres: dict[int, np.ndarray],
    min_cosine: float,
    block_vectors: int,
) -> pa.Table:
    """Return each cell's block id range and the ranges of its candidate neighbour cells."""
    block_size = least(lit(block_vectors), ceil(_MAX_TILE_ELEMENTS / col("length")))
    cell_stats = assigned.groupBy("length", "cell").agg(
        ceil(count("*") / block_size).alias("blocks"), F.max("angle").alias("radius")
    )
    cells = cell_stats.toArrow().sort_by(
        [("length", "ascending"), ("cell", "ascending")]
    )
    dims, cell_ids, block_counts, radii = (
        column.to_numpy() for column in cells.columns
    )
    offsets = np.cumsum(block_counts) - block_counts
    partners = []
    for i in range(len(cells)):
        candidates = i + np.flatnonzero(dims[i:] == dims[i])
        if (dim_centres := centres.get(dims[i])) is not None:
            distances = angles(
                dim_centres[cell_ids[candidates]] @ dim_centres[cell_ids[i]]
            )
            candidates = candidates[
                distances - radii[candidates] - radii[i]
                <= math.acos(min_cosine) + TOLERANCE
            ]
        partners.append(
            list(
                zip(
                    offsets[candidates].tolist(),
                    (offsets + block_counts - 1)[candidates].tolist(),
                )
            )
        )
    partners = pa.array(
        partners, pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))
    )
    return (
        cells.drop_columns("radius")
        .append_column("first", pa.array(offsets))
        .append_column("partners", partners)
    )


class _Block(NamedTuple):
    """A cover tree with the row key, minimum vector id and exact-duplicate count of each point."""

    tree: CoverTree
    key: np.ndarray
    vec_id: np.ndarray
    copies: np.ndarray


def _build_block(rows: pa.Table) -> pa.Table:
    ((_, unit_vectors),) = _unit_vectors_by_dimension(
        rows["embedding"].combine_chunks()
    ).values()
    tree = build_tree(unit_vectors)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **tree._asdict(),
        **{name: rows[name].to_numpy()[tree.order] for name in _Block._fields[1:]},
    )
    return pa.table({"block": rows["block"][:1], "tree": [buffer.getvalue()]})


def _load_block(packed: pa.BinaryScalar) -> _Block:
    arrays = np.load(io.BytesIO(packed.as_py()))
    return _Block(
        CoverTree(*map(arrays.get, CoverTree._fields)),
        *map(arrays.get, _Block._fields[1:]),
    )


class _Tile:
    """Neighbour counts and a union-find forest for the points in a group of blocks."""

    def __init__(self, blocks: dict[int, _Block]):
        self.blocks = blocks
        sizes = [len(block.key) for block in blocks.values()]
        self.offsets = dict(zip(blocks, np.cumsum(sizes) - sizes))
        self.close = np.zeros(sum(sizes), np.int64)
        self.root = np.arange(sum(sizes))

    def traverse(self, left_id: int, right_id: int, min_cosine: float) -> None:
        """Count and connect neighbours by whole subtrees to avoid enumerating every pair in a dense cluster."""
        left = self.blocks[left_id]
        right = self.blocks[right_id]
        left_weights = left.tree.subtree_sums(left.copies)
        right_weights = right.tree.subtree_sums(right.copies)
        left_counts = np.zeros_like(left_weights)
        right_counts = np.zeros_like(right_weights)
        for a, b in find_close_node_pairs(left.tree, right.tree, min_cosine):
            np.add.at(left_counts, a, right_weights[b])
            np.add.at(right_counts, b, left_weights[a])
            union_edges(
                self.root,
                self.offsets[left_id] + left.tree.start[a],
                self.offsets[right_id] + right.tree.start[b],
            )
        self._hand_down(left_id, left_counts, counted=True)
        # A self-join yields every pair in both orders, so count only one side.
        self._hand_down(right_id, right_counts, counted=left_id != right_id)

    def _hand_down(self, block_id: int, node_counts: np.ndarray, counted: bool) -> None:
        tree = self.blocks[block_id].tree
        centres = self.offsets[block_id] + tree.start
        nodes, points = ranges(centres, np.where(node_counts > 0, tree.size, 0))
        union_edges(self.root, points, centres[nodes])
        if counted:
            np.add.at(self.close, points, node_counts[nodes])

    def linked(self) -> pa.Table:
        keys, vec_ids = np.hstack(
            [(block.key, block.vec_id) for block in self.blocks.values()]
        )
        points = pa.table(
            {
                "key": keys,
                "vec_id": vec_ids,
                "close": self.close,
                "root_id": vec_ids[self.root],
            }
        )
        return points.filter(self.close > 0)


def _choose_tile_size(cells: pa.Table, block_vectors: int, num_cores: int) -> int:
    """Return the most blocks that fit on a tile side while leaving enough tiles to use all cores."""
    max_blocks = _MAX_TILE_ELEMENTS // (
        block_vectors * max(cells["length"].to_pylist(), default=1)
    )
    return max(
        1,
        min(max_blocks, sum(cells["blocks"].to_pylist()) // math.isqrt(8 * num_cores)),
    )


def _assign_blocks_to_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    """Return the blocks each ``tile`` needs. Each pair is listed in the ``partners`` of its lower block id."""
    block_ids = sequence("first", col("first") + col("blocks") - 1)
    left_blocks = cells.select(
        explode(block_ids).alias("left"), "partners"
    ).repartition("left")
    pairs = left_blocks.select("left", inline("partners")).withColumn(
        "right", explode(sequence("low", "high"))
    )
    tile = array(*[floor(col(side) / tile_size) for side in ("left", "right")])
    return (
        pairs.filter(col("left") <= col("right"))
        .withColumn("block", explode(array("left", "right")))
        .groupBy(tile.alias("tile"), "block")
        .agg(
            collect_set(when(col("block") == col("left"), col("right"))).alias(
                "partners"
            )
        )
    )


def _find_neighbours(
    vectors: DataFrame, min_cosine: float, block_vectors: int, store: Store
) -> DataFrame:
    """Return each vector's neighbour count (``close``, including itself) and union-find root per tile."""
    spark = vectors.sparkSession
    centres = _select_centres(vectors, block_vectors)
    assigned = store(_assign_cells(vectors, centres))
    plan = _plan_cells(assigned, centres, min_cosine, block_vectors)
    cells = spark.createDataFrame(plan)

    block_id = col("first") + pmod(xxhash64("key"), "blocks")
    blocks = assigned.join(
        broadcast(cells.drop("partners")), ["length", "cell"]
    ).withColumn("block", block_id)
    trees = store(
        blocks.groupBy("block").applyInArrow(_build_block, "block bigint, tree binary")
    )

    def traverse_tile(tile_blocks: pa.Table) -> pa.Table:
        block_ids = tile_blocks["block"].to_pylist()
        tile = _Tile(dict(zip(block_ids, map(_load_block, tile_blocks["tree"]))))
        for left_id, partners in zip(block_ids, tile_blocks["partners"].to_pylist()):
            for right_id in partners:
                tile.traverse(left_id, right_id, min_cosine)
        return tile.linked()

    tile_size = _choose_tile_size(
        plan, block_vectors, spark.sparkContext.defaultParallelism
    )
    tiles = (
        _assign_blocks_to_tiles(cells, tile_size).join(trees, "block").groupBy("tile")
    )
    return tiles.applyInArrow(
        traverse_tile, "key bigint, vec_id bigint, close bigint, root_id bigint"
    )


def embedding_classes(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``(vec_id, embedding)``.

    Two rows are linked when their double-precision cosine similarity is at least ``min_cosine``. ``component_id``
    is the minimum id in the connected component, and the row with that id is ``kept``. Vectors of different
    dimensions are never linked. Vectors that are null, empty or all zeros, contain null or non-finite values, or
    have a null id get no links and are kept. Duplicate rows are linked to each other.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie strictly between -1 and 1")
    vector = when(col("vec_id").isNotNull(), col("embedding"))
    distinct_vectors = (
        embeddings.groupBy(vector.alias("embedding"))
        .agg(F.min("vec_id").cast("bigint").alias("vec_id"), count("*").alias("copies"))
        .filter(_is_valid_vector(col("embedding")))
    )
    with workspace(embeddings.sparkSession, "cover-trees") as store:
        vectors = store(
            distinct_vectors.withColumn("key", monotonically_increasing_id())
        )
        neighbours = store(_find_neighbours(vectors, min_cosine, block_vectors, store))
        edges = (
            neighbours.select("vec_id", "root_id")
            .filter(col("vec_id") != col("root_id"))
            .distinct()
        )
        components = connected_components(edges, store).toDF("vec_id", "component_id")
        link_counts = neighbours.groupBy("key").agg(
            (F.sum("close") - 1).alias("n_links")
        )
        summary = vectors.join(link_counts.filter(col("n_links") > 0), "key").join(
            components, "vec_id", "left"
        )
        component_id = coalesce("component_id", "vec_id")
        linked = keep(
            summary.select("embedding", "n_links", component_id.alias("component_id")),
            "embedding-classes",
        )

    labelled = left_join_results(embeddings, vector, linked)
    labelled = labelled.withColumns(
        {"n_links": coalesce("n_links", lit(0)), "component_id": component_id}
    )
    return labelled.withColumn("kept", col("component_id").eqNullSafe(col("vec_id")))
