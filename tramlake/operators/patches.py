"""Connected-component labelling of grid cells, for components of any diameter.

A cell id packs a row and a column into one bigint, so ids sort in row-major order and a neighbour's id
is at a fixed offset.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    shiftleft,
    shiftright,
)

from tramlake.session import checkpoint

_COLUMN_BITS = 31
_ORIGIN = 1 << (_COLUMN_BITS - 1)

# Log2 of the tile side length, in cells, for each pass. The last tile covers the entire grid.
_TILE_SHIFTS = (8, 12, 16, 20, 24, 28, _COLUMN_BITS)


def cell_id(lat: str, lon: str, cell_side: int) -> Column:
    """Return the id of the grid cell containing a point. Coordinates and ``cell_side`` are in microdegrees."""
    row, column = (floor(col(axis) / cell_side) + _ORIGIN for axis in (lat, lon))
    return shiftleft(row, _COLUMN_BITS) + column


def cell_row(cell: str) -> Column:
    return shiftright(cell, _COLUMN_BITS) - _ORIGIN


def cell_column(cell: str) -> Column:
    return col(cell).bitwiseAND((1 << _COLUMN_BITS) - 1) - _ORIGIN


def neighbours(cell: str, offsets: list[tuple[int, int]]) -> Column:
    """Explode a cell into the ids of the cells at the given (row, column) offsets."""
    return explode(
        array(
            *[col(cell) + ((d_row << _COLUMN_BITS) + d_col) for d_row, d_col in offsets]
        )
    )


def _tile(cell: str, shift: int) -> Column:
    low_bits = (1 << shift) - 1
    return col(cell).bitwiseAND(~(low_bits << _COLUMN_BITS | low_bits))


def _label_tiles(edges: DataFrame, shift: int) -> DataFrame:
    """Run union-find on each tile's edges, mapping every endpoint to the smallest cell id in its component."""

    def label_components(tile_edges: pd.DataFrame) -> pd.DataFrame:
        cells, endpoints = np.unique(
            tile_edges[["cell", "other"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(cells))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        return pd.DataFrame({"node": cells, "root": cells[root]})

    tiles = edges.withColumn("tile", _tile("cell", shift)).groupBy("tile")
    return tiles.applyInPandas(label_components, "node bigint, root bigint")


def label_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``patch``, the smallest cell id connected to each row's ``cell`` through ``(cell, other)`` edges.

    Components are first resolved within tiles of 256 by 256 cells. Only those that cross a tile boundary
    are contracted to single nodes and passed on to tiles 16 times as wide. A task therefore processes at
    most one tile's edges at a time, and the number of passes is bounded regardless of component diameter.
    """
    labelled = df.withColumn("patch", col("cell"))
    for shift in _TILE_SHIFTS:
        min_root = F.min("root").over(Window.partitionBy("node"))
        roots = checkpoint(_label_tiles(edges, shift).withColumn("lowest", min_root))
        label_mapping = roots.select(col("node").alias("patch"), "lowest").distinct()
        labelled = labelled.join(label_mapping, "patch", "left").select(
            *df.columns, coalesce("lowest", "patch").alias("patch")
        )
        cross_tile_edges = roots.where(col("root") != col("lowest"))
        if cross_tile_edges.isEmpty():
            break
        edges = cross_tile_edges.select(
            col("root").alias("cell"), col("lowest").alias("other")
        ).distinct()
    return labelled
