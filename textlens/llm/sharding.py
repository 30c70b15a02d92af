"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.session import write_table
from textlens.sources.tables import read_table

SHARDS = 8
#: Bins of one histogram pass. Each pass narrows every median to one bin.
BINS = 1024
#: A split is even enough when it is off by less than this share of its cell.
TOLERANCE = 1e-4
TIE_RANGE = float(1 << 52)


def _bin(value: Column, low: Column, high: Column) -> Column:
    """The bin of a value, 0 to BINS - 1; values rise with their bins."""
    place = F.floor((value - low) / (high - low) * BINS)
    return F.when(high > low, F.least(F.greatest(place, F.lit(0)), F.lit(BINS - 1))).otherwise(0)


def _lookup(cells: dict[int, tuple], field: int) -> Column:
    pairs = [F.lit(x) for cell, values in cells.items() for x in (cell, float(values[field]))]
    return F.create_map(*pairs)[F.col("cell")]


def _weighted_medians(rows: DataFrame, share: dict[int, float], axis: dict[int, str],
                      ranges: dict[int, tuple[float, float]], tie: bool,
                      before: dict[int, float], totals: dict[int, float]) -> tuple[dict, dict]:
    """For each cell, the value up to which its rows hold the wanted share of bytes.

    Every pass sums the bytes in equal bins between two bounds and keeps the bin
    with the median, so only BINS rows per cell reach Spark's driver. Returns the
    cut and the bytes below it; the cut's own rows are not below.
    """
    value = F.col("tie") if tie else F.coalesce(
        *(F.when(F.col("cell").isin([c for c in axis if axis[c] == name]), F.col(name))
          for name in sorted(set(axis.values()))))
    open_cells, cuts = dict(ranges), {}
    while open_cells:
        near = rows.where(F.col("cell").isin(list(open_cells))).withColumn("value", value)
        low, high = _lookup(open_cells, 0), _lookup(open_cells, 1)
        near = near.where((F.col("value") >= low) & (F.col("value") <= high))
        bins = near.groupBy("cell", _bin(F.col("value"), low, high).alias("bin")).agg(
            F.sum("size").alias("bytes"), F.min("value").alias("low"),
            F.max("value").alias("high")).orderBy("cell", "bin").collect()
        for cell in list(open_cells):
            for row in (b for b in bins if b["cell"] == cell):
                if before[cell] + row["bytes"] < share[cell] * totals[cell]:
                    before[cell] += row["bytes"]
                    continue
                open_cells[cell] = (row["low"], row["high"])
                if row["low"] == row["high"] or row["bytes"] <= TOLERANCE * totals[cell]:
                    cuts[cell] = row["low"]
                    del open_cells[cell]
                break
            else:
                cuts[cell] = float("inf")
                del open_cells[cell]
    return cuts, before


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with a ``shard`` from 0 to ``shards - 1``, each of near-equal total ``size``.

    Starting from one cell with all rows, every cell is cut at the weighted median
    of its widest dimension until there are as many cells as shards. Widths are
    compared after dividing by the width of the whole table. ``dimensions`` are
    numeric columns without nulls. Rows that lie exactly on a cut are divided by
    their ``tie`` column, a number below 2**52 spread evenly over the rows, so
    equal rows do not end in one oversized shard.

    Only per-cell ranges and histograms reach Spark's driver.
    """
    rows = rows.withColumn("cell", F.lit(0))
    leaves, whole = {0: shards}, None
    while any(n > 1 for n in leaves.values()):
        stats = {r["cell"]: r for r in rows.groupBy("cell").agg(
            F.sum("size").alias("bytes"), F.min("tie").alias("low_tie"), F.max("tie").alias("high_tie"),
            *(f(d).alias(f"{k}_{d}") for d in dimensions for k, f in (("low", F.min), ("high", F.max)))
        ).collect()}
        whole = whole or {d: max(stats[0][f"high_{d}"] - stats[0][f"low_{d}"], 1e-9)
                          for d in dimensions} if stats else whole
        cut = {c: n for c, n in leaves.items() if n > 1 and c in stats}
        if not cut:
            break
        axis = {c: max(dimensions, key=lambda d: (stats[c][f"high_{d}"] - stats[c][f"low_{d}"]) / whole[d])
                for c in cut}
        totals = {c: float(stats[c]["bytes"]) for c in cut}
        share = {c: (n // 2) / n for c, n in cut.items()}
        ranges = {c: (float(stats[c][f"low_{axis[c]}"]), float(stats[c][f"high_{axis[c]}"])) for c in cut}
        cuts, below = _weighted_medians(rows, share, axis, ranges, False, dict.fromkeys(cut, 0.0), totals)

        value = F.coalesce(*(F.when(F.col("cell") == c, F.col(axis[c])) for c in cut))
        at = _lookup({c: (v,) for c, v in cuts.items()}, 0)
        on_cut = rows.where(F.col("cell").isin(list(cut)) & (value == at))
        ties, _ = _weighted_medians(
            on_cut, share, axis, {c: (0.0, TIE_RANGE) for c in cut}, True, below, totals)
        tie_at = _lookup({c: (v,) for c, v in ties.items()}, 0)
        right = (value > at) | ((value == at) & (F.col("tie") >= tie_at))
        step = _lookup({c: (n // 2,) for c, n in cut.items()}, 0).cast("int")
        rows = rows.withColumn("cell", F.when(F.col("cell").isin(list(cut)) & right,
                                              F.col("cell") + step).otherwise(F.col("cell")))
        leaves = ({c: n // 2 for c, n in cut.items()}
                  | {c + n // 2: n - n // 2 for c, n in cut.items()}
                  | {c: n for c, n in leaves.items() if c not in cut and n == 1})
    return rows.withColumnRenamed("cell", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and the slot in it of every row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the UTF-8 length
    of the text plus one; a null text has size 1 and the checksum of an empty one.
    The tree's dimensions are the id, the text's size, the language and the source.
    A null id counts as 0 and a null language or source as one of its own. Slots
    number a shard's rows from 0 without gaps. Repeated rows are placed one by one.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.monotonically_increasing_id()

    def spread(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << 20)).cast("double")

    rows = write_table(docs.select(
        "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), place.alias("place"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)).alias("by_id"),
        F.log2(F.octet_length(text) + 1).alias("by_size"),
        spread("lang").alias("by_lang"), spread("source").alias("by_source")), "shard_rows")
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("place"), F.lit(1 << 52)).cast("double"))
    placed = write_table(
        assign_shards(rows, ["by_id", "by_size", "by_lang", "by_source"], shards)
        .select("doc_id", "size", "text_crc32", "shard", "place",
                F.shiftright("place", 33).alias("part")), "shard_places")
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_table(parts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0))
                                      .alias("start")), "shard_starts")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    return (placed.withColumn("within", within).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("within")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    rows = shard_documents(read_table(spark, data_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
