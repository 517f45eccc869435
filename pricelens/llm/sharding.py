"""Cut a corpus into shards that all have the corpus's mixture of sources.

Documents are shuffled within their source by a seeded hash, and the sources
are interleaved by fractional rank: the document at 30 % of its source comes
near 30 % of the whole.  Cutting that order into equal runs gives shards that
hold every source in proportion.  Ranks are counted in two levels, ranges of
the hash first and rows within a range second, so that a source holding most
of the corpus is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.graph import settled
from pricelens.sources.tables import read_table

RANGE_BITS = 10


def _ranked(rows: DataFrame, by: list[str], bucket: str, order: list[str], rank: str, total: str) -> DataFrame:
    """Add a gapless rank from 0 in the order of ``bucket``, then ``order``,
    within ``by``, and the number of rows it runs over."""
    counts = rows.groupBy(*by, bucket).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, bucket, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
                            F.sum("_c").over(Window.partitionBy(*by)).alias(total))
    within = Window.partitionBy(*by, bucket).orderBy(*order)
    return (rows.withColumn("_row", F.row_number().over(within) - 1).join(offsets, [*by, bucket])
            .withColumn(rank, F.col("_before") + F.col("_row")).drop("_row", "_before", bucket))


def interleaved_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: its ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``source``, ``shard`` (0 to shards - 1) and ``slot``, a
    gapless position from 0 within the shard.

    Shards differ by at most one row.  Per source, a shard's count differs
    from its share by a few rows at most.  Rows without a source are a source
    of their own; a missing text counts as empty.  Ids may be missing or
    repeated: equal rows take neighbouring places.  An empty table gives no
    rows; other columns are not carried.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = settled(docs.select(
        F.col(id_col).alias("_id"), F.octet_length(text).cast("bigint").alias("size") + 1, F.crc32(text).alias("crc"),
        F.col(source_col).cast("string").alias("src")).toDF("_id", "size", "crc", "src")
        .withColumn("_stratum", F.coalesce(F.concat(F.lit("="), "src"), F.lit("")))
        .withColumn("_key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id", "crc", "size"), 1))
        .withColumn("_range", F.shiftright("_key", 63 - RANGE_BITS)))
    mixed = settled(
        _ranked(rows, ["_stratum"], "_range", ["_key", "_id", "crc"], "_rank", "_n")
        .withColumn("_part", (F.col("_rank") + 0.5) / F.col("_n"))
        .withColumn("_range", F.floor(F.col("_part") * (1 << RANGE_BITS))).withColumn("_all", F.lit(0)))
    placed = _ranked(mixed, ["_all"], "_range", ["_part", "_stratum", "_rank"], "_place", "_rows")
    return placed.withColumn("shard", F.expr(f"int(_place * {shards}L div _rows)")).select(
        F.col("_id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("_place") - F.expr(f"(shard * _rows + {shards - 1}L) div {shards}L")).alias("slot"), F.col("src").alias("source"))


def sixteen_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts and equal mixture."""
    placed = interleaved_shards(read_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
