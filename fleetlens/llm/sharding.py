"""Shards that follow a Hilbert curve through several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.staging import in_order

# cells of one dimension: 2 ** BITS, of which number 0 is for nulls
BITS = 5


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """The position on a Hilbert curve of a cell, given by its whole coordinates.

    Every coordinate lies in 0 to ``2 ** bits - 1``. The two passes over the bits turn and mirror
    the sub-cubes so that the curve joins up, then the coordinates' bits are interleaved.
    """
    n = len(cells)
    if n * bits > 62:
        raise ValueError("dimensions times bits must be at most 62")
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(1 << b).alias("q")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        own, q = F.element_at(x, step["i"] + 1), step["q"]
        mirrored = own.bitwiseAND(q) != 0
        swap = F.when(mirrored, F.lit(0)).otherwise(x[0].bitwiseXOR(own).bitwiseAND(q - 1))
        first = x[0].bitwiseXOR(F.when(mirrored, q - 1).otherwise(swap))
        return F.transform(x, lambda v, j: F.when(j == 0, first).when(j == step["i"], v.bitwiseXOR(swap)).otherwise(v))

    def gray(x: Column) -> Column:
        coded = [x[0]]
        for i in range(1, n):
            coded.append(x[i].bitwiseXOR(coded[-1]))
        return F.array(*coded)

    def interleave(x: Column) -> Column:
        flips = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(x[n - 1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
        index = F.lit(0).cast("long")
        for b in range(bits):
            for i in range(n):
                bit = F.shiftright(x[i].bitwiseXOR(flips), b).bitwiseAND(1).cast("long")
                index = index.bitwiseOR(F.shiftleft(bit, b * n + n - 1 - i))
        return index

    start = F.array(*[c.cast("int") for c in cells])
    return F.aggregate(steps, start, turn, lambda x: F.transform(F.array(gray(x)), interleave)[0])


def _numbers(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number in the column's own order: for text, seven bytes after what all values begin with."""
    texts = [c for c in columns if not isinstance(df.schema[c].dataType, T.NumericType)]
    if not texts:
        return [F.col(c).cast("double") for c in columns]
    ends = df.agg(*[f(F.col(c).cast("string")).alias(f"{f.__name__}{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first()
    shared = {}
    for i, c in enumerate(texts):
        low, high = (str(ends[f"{f}{i}"] or "").encode() for f in ("min", "max"))
        shared[c] = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    out = []
    for c in columns:
        if c in shared:
            seven = F.rpad(F.hex(F.substring(F.col(c).cast("string").cast("binary"), shared[c] + 1, 7)), 14, "0")
            out.append(F.conv(seven, 16, 10).cast("double"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of the Hilbert order with row counts at most one apart.

    Every dimension is cut at its own quantiles into ``2 ** bits - 1`` ranges, so a crowded value
    range is cut finer, and nulls get a cell of their own. Rows are sorted by the curve's index of
    their cell; rows of one cell follow each other by ``key`` and a hash of the row, so a cell that
    holds a large share of the rows spreads over many tasks. A shard is a run of neighbouring
    cells: it spans a small range in all dimensions at once, and a reader that filters on any of
    them can skip most shards by their minima and maxima.

    All rows and columns are kept, repeated rows too; columns named ``shard`` and ``slot`` are
    replaced. An empty table gives an empty result. With fewer rows than shards some stay empty.
    """
    df = df.drop("shard", "slot")
    numbers = _numbers(df, dimensions)
    wanted = [i / ((1 << bits) - 1) for i in range(1, (1 << bits) - 1)]
    cuts = df.agg(*[F.percentile_approx(n, wanted, 1000).alias(f"d{i}") for i, n in enumerate(numbers)]).first()

    def cell(number: Column, bounds: list[float]) -> Column:
        below = F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < number) if bounds else F.array()
        return F.when(number.isNull(), 0).otherwise(F.size(below) + 1)

    cells = [cell(n, sorted(set(cuts[f"d{i}"] or []))) for i, n in enumerate(numbers)]
    rows, total = in_order(df, [hilbert_index(cells, bits), F.col(key), F.xxhash64(*df.columns)], "hilbert")
    # the first (total % shards) shards take one row more than the others
    size, more = divmod(total, shards)
    place, longer = F.col("_position"), more * (size + 1)
    late = place - F.lit(longer)
    in_long = place < longer
    return rows.select(
        *df.columns,
        F.when(in_long, F.floor(place / (size + 1))).otherwise(more + F.floor(late / max(size, 1))).cast("int").alias("shard"),
        F.when(in_long, place % (size + 1)).otherwise(late % max(size, 1)).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
