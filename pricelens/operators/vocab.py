"""Token statistics, the model vocabulary and fixed-length id sequences.

Counting explodes token arrays and aggregates by token with map-side
pre-aggregation, so a token that makes up a third of all occurrences
collapses to one row per task before the shuffle.  Top-k selection is a
``TakeOrderedAndProject`` (each task keeps k rows), and the vocabulary is
bounded by its ``size`` parameter, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAD_TOKEN, PAD_ID = "<PAD>", 0
UNK_TOKEN, UNK_ID = "<UNK>", 1
DEFAULT_VOCAB_SIZE = 12000
DEFAULT_MAX_LEN = 150
# More than the positions of an array, and what stands for a missing key: less than any other.
PLACES = 1 << 31
NO_KEY = Decimal(-(1 << 63) - 1)


def token_counts(df: DataFrame, tokens: str = "tokens", order_key: str = "sample_id") -> DataFrame:
    """Total occurrences of each token with its first appearance (smallest
    ``order_key``, a whole number, then position).

    Key and position count as one number: its minimum is kept by hashing,
    while that of a pair would have every occurrence sorted.
    """
    key, place = F.coalesce(F.col(order_key).cast("decimal(20,0)"), F.lit(NO_KEY)), F.lit(PLACES).cast("decimal(11,0)")
    exploded = df.select((key * place).alias("start"), F.posexplode(tokens).alias("pos", "token"))
    counts = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("start") + F.col("pos")).alias("first"))
    position = F.pmod("first", place)
    first = F.when(F.col("first") >= F.lit(NO_KEY + 1) * place, F.floor((F.col("first") - position) / place))
    return counts.select("token", F.col("n").cast("bigint").alias("n"), first.cast(df.schema[order_key].dataType).alias("first_" + order_key),
                         position.cast("int").alias("first_position"))


def top_k_tokens(df: DataFrame, k: int, tokens: str = "tokens", order_key: str = "sample_id") -> DataFrame:
    """The k most frequent tokens ranked 1..k; ties go to the token that
    appears first."""
    counts = token_counts(df, tokens, order_key)
    order = [F.desc("n"), F.col("first_" + order_key), F.col("first_position")]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n")


def build_vocabulary(df: DataFrame, size: int = DEFAULT_VOCAB_SIZE, tokens: str = "tokens",
                     order_key: str = "sample_id") -> DataFrame:
    """'<PAD>' = 0, '<UNK>' = 1, then the ``size`` most frequent tokens with
    ids 2, 3, ... (ties to the token seen first).  At most size + 2 rows."""
    top = top_k_tokens(df, size, tokens, order_key)
    spark = df.sparkSession
    specials = spark.createDataFrame(
        [(PAD_TOKEN, PAD_ID, 0), (UNK_TOKEN, UNK_ID, 0)],
        T.StructType([T.StructField("token", T.StringType()), T.StructField("id", T.IntegerType()),
                      T.StructField("count", T.LongType())]))
    words = top.select("token", (F.col("rank") + 1).cast("int").alias("id"), F.col("n").cast("bigint").alias("count"))
    return specials.unionByName(words)


def encode_tokens(df: DataFrame, vocab: DataFrame, keys: list[str], tokens: str = "tokens",
                  max_len: int = DEFAULT_MAX_LEN, out: str = "encoded") -> DataFrame:
    """Map each token to its id (unknown -> 1), keep the first ``max_len``
    and right-pad with 0 to exactly ``max_len``.

    Words are looked up inside each row's array, in Arrow batches, so no token
    is exploded or shuffled.  Tasks hold the vocabulary, whose size is bounded
    by construction.
    """
    entries = vocab.select("token", "id").collect()
    words, ids = [r.token for r in entries], [r.id for r in entries]

    @F.arrow_udf("array<int>")
    def look_up(lists: pa.Array) -> pa.Array:
        found = pc.index_in(lists.flatten(), value_set=pa.array(words, pa.string()))
        known = pc.fill_null(pc.take(pa.array(ids, pa.int32()), found), UNK_ID)
        ends = pc.cumulative_sum(pc.list_value_length(lists)).cast(pa.int32())
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), known)

    head = F.slice(F.coalesce(F.col(tokens), F.array().cast("array<string>")), 1, max_len)
    found = df.select(*keys, look_up(head).alias("_ids"))
    return found.select(*keys, F.concat("_ids", F.array_repeat(F.lit(PAD_ID), F.lit(max_len) - F.size("_ids"))).alias(out))


def weigh_tokens(tokens: Column, rarity: DataFrame) -> Column:
    """A map from each known token of an array to its count times its ``idf``
    in ``rarity`` (``token, idf``), scaled to length 1.

    Each array is weighed where it is, in Arrow batches, so no token is
    exploded or shuffled.  Tasks hold ``rarity``, which is as long as the
    vocabulary.
    """
    entries = rarity.select("token", "idf").collect()
    words, idf = [r.token for r in entries], np.array([r.idf for r in entries], dtype="float64")

    @F.arrow_udf("map<string,double>")
    def weigh(lists: pa.Array) -> pa.Array:
        known = pa.array(words, pa.string())
        found = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False).astype("int64")
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        pairs, counts = np.unique((row * len(words) + found)[found >= 0], return_counts=True)
        row, word = np.divmod(pairs, max(len(words), 1))
        weights = counts * idf[word]
        lengths = np.sqrt(np.bincount(row, weights ** 2, minlength=len(lists)))
        ends = np.cumsum(np.bincount(row, minlength=len(lists)))
        return pa.MapArray.from_arrays(pa.array([0, *ends], pa.int32()), known.take(pa.array(word)), pa.array(weights / lengths[row]))

    return weigh(tokens)
