"""Shards along a Hilbert curve, so that readers who filter on any of several columns skip most files.

Each dimension is cut into 16 levels at its own quantiles, and the cell a row falls into has a number on
the Hilbert curve.  Rows are ranked along the curve and the ranks are cut into runs of equal length: the
row counts of two shards differ by at most one.  Ranks come from counts per cell and from a numbering
inside each part of a cell, so neither one task nor the driver sees all rows, however full one cell is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import stored

BITS = 4

#: A cell is ranked in this many parts, so that a cell with a large share of the rows is spread out.
PARTS = 64


def hilbert_number(point: tuple[int, ...], bits: int = BITS) -> int:
    """Position of a cell on the Hilbert curve: neighbours on the curve are neighbours in space.

    Walks from the coarsest level down.  At each level the octant's Gray-code rank gives the next digits,
    and the curve inside that octant is the same curve entered and left by other corners.
    """
    size = len(point)
    entry = axis = number = 0
    for level in reversed(range(bits)):
        corner = sum(((x >> level) & 1) << i for i, x in enumerate(point))
        turned = corner ^ entry
        turned = (turned >> (axis + 1) | turned << (size - axis - 1)) & ((1 << size) - 1)
        rank = turned
        for shift in range(1, size):
            rank ^= turned >> shift
        number = number << size | rank
        start = 0 if rank == 0 else (below := 2 * ((rank - 1) // 2)) ^ (below >> 1)
        moved = (start << (axis + 1) | start >> (size - axis - 1)) & ((1 << size) - 1)
        entry ^= moved
        steps = rank if rank % 2 else max(0, rank - 1)
        trailing = (~steps & (steps + 1)).bit_length() - 1 if rank else 0
        axis = (axis + trailing + 1) % size
    return number


def text_position(column: str) -> Column:
    """A number that orders texts by their first six bytes."""
    padded = F.rpad(F.hex(F.substring(F.encode(F.coalesce(column, F.lit("")), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(padded, 16, 10).cast("double")


def hilbert_shards(rows: DataFrame, dimensions: list[Column], shards: int = 24, tie: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``dimensions`` are numeric; nulls fall into the lowest level.  Rows of one cell are ordered by ``tie``;
    equal rows are ranked one after the other.  An empty table gives an empty result.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    base = stored(rows.drop("curve", "shard", "slot").select("*", *(d.cast("double").alias(n) for d, n in zip(dimensions, names))), "curve")
    steps = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = base.agg(*(F.percentile_approx(n, steps, 1000).alias(n) for n in names)).first()
    cell = F.lit(0)
    for name in names:
        level = sum(((F.col(name) > float(cut)).cast("int") for cut in cuts[name] or []), F.lit(0))
        cell = cell * 2 ** BITS + F.coalesce(level, F.lit(0))
    curve = F.lit([hilbert_number(p) for p in product(range(2 ** BITS), repeat=len(names))])
    placed = base.select("*", F.element_at(curve, cell + 1).alias("curve"),
                         F.pmod(F.xxhash64(*tie), F.lit(PARTS)).alias("_part")).drop(*names)

    parts = placed.groupBy("curve", "_part").count()
    cells = parts.groupBy("curve").agg(F.sum("count").alias("n"))
    before_cell = F.coalesce(F.sum("n").over(Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_cell = Window.partitionBy("curve").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.join(cells.select("curve", before_cell.alias("_cells")), "curve").select(
        "curve", "_part", (F.col("_cells") + F.coalesce(F.sum("count").over(in_cell), F.lit(0))).alias("_before"))

    total = base.count()
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("curve", "_part").orderBy(*tie)) - 1
    ranked = placed.join(before, ["curve", "_part"]).withColumn("_rank", rank)
    shard = F.expr(f"_rank * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first).drop("_rank", "_before", "_part")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, each ordered along the curve."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
