"""Exact quantiles of every position of vector columns.

A mergeable sketch per position brackets each wanted rank between two values.
A second pass compares whole vectors with the brackets, counts all that lies
below one as one row and ranks only the few distinct values within it.  So no pass shuffles the values themselves,
and rows that were filled with one value are counted, never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize, ship_package

SKETCH_SIZE = 4096
BRACKETS = 256


def _values(vectors: DataFrame, vector: str | Column) -> DataFrame:
    column = F.col(vector) if isinstance(vector, str) else vector
    values = vectors.select(F.posexplode(column).alias("pos", "v")).where(F.col("v").isNotNull())
    return values.select("pos", F.col("v").cast("double").alias("v"))


def _near(vectors: DataFrame, vector: str | Column, brackets: list) -> DataFrame:
    """``pos, lo, v, c``: per bracket how many values lie below it, with v
    missing, and each value within it.  ``brackets`` hold pos, lo and hi."""
    slots: dict[int, list[tuple[float, float]]] = {}
    for b in brackets:
        slots.setdefault(b.pos, []).append((b.lo, b.hi))
    dim = max(slots) + 1
    edges = np.full((max(map(len, slots.values())), 2, dim), np.nan)  # nothing compares with NaN
    for pos, own in slots.items():
        edges[:len(own), :, pos] = own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.zeros((len(edges), dim), np.int64)

        def rows(pos: np.ndarray, lo: np.ndarray, v: pa.Array, c: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pos.astype(np.int32)), pa.array(lo), v, pa.array(c)], ["pos", "lo", "v", "c"])

        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            value = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            pos = np.arange(len(value)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            known = (pos < dim) & ~np.isnan(value)
            pos, value = pos[known], value[known]
            for k, (lo, hi) in enumerate(edges):
                low = lo[pos]
                below[k] += np.bincount(pos[value < low], minlength=dim)
                within = np.flatnonzero((value >= low) & (value <= hi[pos]))
                yield rows(pos[within], low[within], pa.array(value[within]), np.ones(len(within), np.int64))
        k, pos = np.nonzero(below)
        yield rows(pos, edges[k, 0, pos], pa.nulls(len(pos), pa.float64()), below[k, pos])

    ship_package(vectors.sparkSession)
    column = F.col(vector) if isinstance(vector, str) else vector
    return vectors.select(column.alias("v")).mapInArrow(run, "pos int, lo double, v double, c bigint")


def values_at_ranks(vectors: DataFrame, vector: str | Column, wanted, margin: int = 1) -> dict[int, tuple[int, dict[int, float]]]:
    """Per position: how many values it has, and the values at some 0-based
    ranks in ascending order.

    ``wanted`` turns the column ``n``, a position's number of values, into an
    array of ranks; those outside 0..n-1 are ignored.  Positions without
    values are absent.  ``margin`` widens the brackets, in 256ths of the
    values; a rank that its bracket misses is sought again in a wider one.
    """
    values = _values(vectors, vector)
    edges = F.array(*(F.lit(i / BRACKETS) for i in range(BRACKETS + 1)))
    sketched = values.groupBy("pos").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("v", F.lit(SKETCH_SIZE)).alias("_s"))
    ranks = F.array_distinct(F.filter(wanted(F.col("n")), lambda r: (r >= 0) & (r < F.col("n"))))
    sketched = materialize(sketched.select("pos", "n", ranks.alias("_ranks"), F.kll_sketch_get_quantile_double("_s", edges).alias("_edges")),
                           "position_sketches")
    sizes = {r.pos: r.n for r in sketched.select("pos", "n").collect()}
    found: dict[int, dict[int, float]] = {pos: {} for pos in sizes}
    brackets = sketched.select("pos", "n", "_edges", F.explode("_ranks").alias("rank"))
    while True:
        first = F.floor(F.col("rank") * BRACKETS / F.col("n")).cast("int") - margin
        last = F.ceil((F.col("rank") + 1) * BRACKETS / F.col("n")).cast("int") + margin
        bounds = brackets.select(
            "pos", "rank", F.when(first > 0, F.get("_edges", first)).otherwise(float("-inf")).alias("lo"),
            F.when(last < BRACKETS, F.get("_edges", last)).otherwise(float("inf")).alias("hi"))
        # Neighbouring ranks mostly share a bracket; of those that start alike, the widest serves all.
        wanted_ranks = bounds.groupBy("pos", "lo").agg(F.max("hi").alias("hi"), F.collect_list("rank").alias("ranks"))
        shared = wanted_ranks.collect()
        if not shared:
            return {pos: (sizes[pos], found[pos]) for pos in sizes}
        counted = _near(vectors, vector, shared).groupBy("pos", "lo", "v").agg(F.sum("c").alias("c"))
        upto = F.sum("c").over(Window.partitionBy("pos", "lo").orderBy(F.col("v").asc_nulls_first()))
        hit = (F.col("v").isNotNull()) & (F.col("end") > F.col("rank")) & (F.col("end") - F.col("c") <= F.col("rank"))
        ranked = counted.withColumn("end", upto).join(F.broadcast(wanted_ranks.select("pos", "lo", F.explode("ranks").alias("rank"))), ["pos", "lo"])
        for r in ranked.where(hit).select("pos", "rank", "v").collect():
            found[r.pos][r.rank] = r.v
        missed = brackets.select("pos", "rank").count() - sum(map(len, found.values()))
        if not missed:
            return {pos: (sizes[pos], found[pos]) for pos in sizes}
        margin *= 4


def _between(a: float, b: float, t: float) -> float:
    """Linear interpolation, computed from the nearer end."""
    return a if a == b else b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def filled_quantiles(vectors: DataFrame, vector: str | Column, rows: int, dim: int,
                     probs: Sequence[float] = (0.25, 0.5, 0.75)) -> tuple[list[float], list[list[float]]]:
    """Each position's median, and its quantiles over ``rows`` rows once every
    missing value is replaced by that median (0.0 where no row has a value).

    ``vectors`` may leave out rows that have no vector at all.
    """
    places = [(rows - 1) * p for p in probs]
    ends = sorted({e for p in places for e in (math.floor(p), math.ceil(p))})

    def wanted(n: Column) -> Column:
        filled = [F.lit(e) for e in ends] + [F.lit(e) - (F.lit(rows) - n) for e in ends]
        return F.array(*(c.cast("bigint") for c in [F.floor((n - 1) / 2), F.ceil((n - 1) / 2), *filled]))

    known = values_at_ranks(vectors, vector, wanted) if dim else {}
    medians, quantiles = [], []
    for pos in range(dim):
        n, at = known.get(pos, (0, {}))
        median = _between(at[(n - 1) // 2], at[n // 2], (n - 1) / 2 % 1) if n else 0.0

        def filled(rank: int) -> float:
            # The copies of the median push later values up by their number.
            return max(min(at.get(rank, math.inf), median), at.get(rank - (rows - n), -math.inf))

        medians.append(median)
        quantiles.append([_between(filled(math.floor(p)), filled(math.ceil(p)), p % 1) for p in places])
    return medians, quantiles
