"""Features of a product: stated weight, pack size and unit, image vector,
all scaled by what training rows show, and the text's tokens.

What is learned is a table with one row per feature: its name, the value that
stands in where it is missing, its median and its interquartile range.  The
table may hold any number of units: it is put together by Spark and reaches
the rows as one broadcast row, so plans stay as small as with three units.
``ProductFeatures`` learns it as a Spark ML estimator, and its model is saved
and loaded with the pipeline that it is part of.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.attributes import model_attributes
from pricelens.functions.text import tokenize, tokenize_fused
from pricelens.operators.ranking import exact_quantiles
from pricelens.operators.vector_stats import filled_quantiles
from pricelens.session import materialize

NUMBERS = ("weight", "pack_size")
TOKENIZERS = {"model": tokenize, "fused": tokenize_fused}
TABLE = "position int, name string, kind string, fill double, median double, spread double"


def attributes(rows: DataFrame, text: str = "catalog_content") -> DataFrame:
    """Add each product's stated weight, pack size and unit, unless its text
    was read before (``read_texts``)."""
    return rows if {"weight", "pack_size", "unit"} <= set(rows.columns) else rows.select("*", *model_attributes(F.col(text)))


def read_texts(rows: DataFrame, stop_words: list[str], tokenizer: str = "model") -> DataFrame:
    """Products with their tokens and stated attributes in place of their
    text.  Written once, this spares every later step reading the texts."""
    return attributes(rows).withColumn("tokens", TOKENIZERS[tokenizer]("catalog_content", stop_words)).drop("catalog_content")


def median_of(rows: DataFrame, column: str) -> float:
    """Exact median of a column (0.0 when it has no values)."""
    row = exact_quantiles(rows, column, [0.5]).first()
    return float(row.value) if row else 0.0


def unit_categories(units: DataFrame) -> DataFrame:
    """One row ``categories``: the distinct units in code-point order.  Every
    product has one indicator for each, so the list fits in a row."""
    return units.select("unit").distinct().agg(F.array_sort(F.collect_list("unit")).alias("categories"))


def indicators(unit: Column, categories: Column) -> Column:
    """One 0/1 per category but the first; unseen units give all zeros."""
    return F.transform(F.slice(categories, 2, F.greatest(F.size(categories) - 1, F.lit(0))), lambda c: (c == unit).cast("int"))


def filled_vector(vector: Column, medians: Column) -> Column:
    """The vector with missing positions, or all of them, replaced by medians."""
    return F.when(vector.isNull(), medians).otherwise(F.zip_with(vector, medians, lambda x, m: F.coalesce(x.cast("double"), m)))


def vector_medians(vectors: DataFrame, dim: int) -> list[float]:
    """Median of each position of ``embedding`` (0.0 where none has a value)."""
    return filled_quantiles(vectors, "embedding", 1, dim)[0]


def _unit_features(rows: DataFrame, total: int) -> DataFrame:
    """Features of the unit indicators.  Quantiles of zeros and ones follow
    from how many ones there are."""
    first = Window.orderBy(F.col("unit"))  # one row per unit
    counts = rows.groupBy("unit").agg(F.count("*").alias("n")).withColumn("i", F.row_number().over(first)).where("i > 1")

    def quantile(p: float) -> Column:
        place, zeros = (total - 1) * p, F.lit(total) - F.col("n")
        return F.least(F.greatest(F.lit(place) - (zeros - 1), F.lit(0.0)), F.lit(1.0))

    return counts.select((F.col("i")).cast("int").alias("position"), F.col("unit").alias("name"), F.lit("unit").alias("kind"), F.lit(0.0).alias("fill"),
                         quantile(0.5).alias("median"), (quantile(0.75) - quantile(0.25)).alias("spread"))


def fit_feature_table(rows: DataFrame, dim: int) -> DataFrame:
    """Learn the feature table from ``catalog_content`` and ``embedding``.

    Features are the weight, the pack size, one indicator per unit but the
    first in code-point order, and ``dim`` vector positions.
    """
    spark = rows.sparkSession
    stated = materialize(attributes(rows).select("weight", "pack_size", "unit"), "attributes")
    total = stated.count()
    fills, quantiles = filled_quantiles(stated, F.array(*(F.col(c).cast("double") for c in NUMBERS)), total, len(NUMBERS))
    numbers = [(i, name, "number", fills[i], quantiles[i][1], quantiles[i][2] - quantiles[i][0]) for i, name in enumerate(NUMBERS)]
    fills, quantiles = filled_quantiles(rows.where(F.col("embedding").isNotNull()), "embedding", total, dim)
    units = _unit_features(stated, total)
    before = units.count() + len(NUMBERS)
    image = [(before + i, f"embedding_{i}", "image", fills[i], q[1], q[2] - q[0]) for i, q in enumerate(quantiles)]
    return spark.createDataFrame(numbers + image, TABLE).unionByName(units)


def _layout(table: DataFrame) -> DataFrame:
    """The feature table as one row of arrays, in feature order."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "name", "kind", "fill", "median", "spread")))
    kind = lambda k, f: F.transform(F.filter("_f", lambda x: x["kind"] == k), lambda x: x[f])
    scale = lambda x: F.struct(x["fill"].alias("fill"), x["median"].alias("median"), F.when(x["spread"] == 0, 1.0).otherwise(x["spread"]).alias("by"))
    scales = lambda image: F.transform(F.filter("_f", lambda x: (x["kind"] == "image") == image), scale)
    return table.agg(ordered.alias("_f")).select(
        scales(False).alias("_scales"), scales(True).alias("_image_scales"), F.transform(scales(True), lambda s: (s["fill"] - s["median"]) / s["by"]).alias("_no_image"),
        kind("unit", "name").alias("_units"), kind("image", "fill").alias("_image"), kind("number", "fill")[0].alias("_weight"))


def apply_feature_table(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add attributes, ``weight_filled``, ``indicators``, ``embedding_filled``
    and ``features``, the scaled array of all of them: (x - median) divided by
    the interquartile range, or by 1 where that is 0.  No row is dropped."""
    known = attributes(rows).crossJoin(F.broadcast(_layout(table)))
    known = (known.withColumn("weight_filled", F.coalesce("weight", "_weight"))
             .withColumn("indicators", F.transform("_units", lambda u: (u == F.col("unit")).cast("int")))
             .withColumn("embedding_filled", filled_vector(F.col("embedding"), F.col("_image"))))
    # Vectors are long: each is gone through once, and products without one share theirs.
    raw = F.concat(F.array("weight_filled", "pack_size"), F.transform("indicators", lambda i: i.cast("double")))
    scaled = F.zip_with(raw, "_scales", lambda x, s: (x - s["median"]) / s["by"])
    image = F.when(F.col("embedding").isNull(), F.col("_no_image")).otherwise(
        F.zip_with("embedding", "_image_scales", lambda x, s: (F.coalesce(x.cast("double"), s["fill"]) - s["median"]) / s["by"]))
    return known.withColumn("features", F.concat(scaled, image)).drop("_scales", "_image_scales", "_no_image", "_units", "_image", "_weight")


def align_features(rows: DataFrame, table: DataFrame, key: str = "sample_id", fills: dict[str, float] | None = None) -> DataFrame:
    """``key, features`` of a table whose columns may be missing, extra or in
    another order: one value per row of the feature table, in its order.

    A feature without a column gets its value in ``fills``, else 0.0; columns
    that are no feature are dropped.  Names are case-sensitive.  A missing
    value in a column that exists stays missing.
    """
    named = [c for c in rows.columns if c != key]
    columns = rows.sparkSession.createDataFrame([*enumerate(named)], "place int, name string")
    given = rows.sparkSession.createDataFrame(list((fills or {}).items()), "name string, value double")
    slots = table.join(F.broadcast(columns), "name", "left").join(F.broadcast(given), "name", "left").agg(
        F.array_sort(F.collect_list(F.struct("position", "place", F.coalesce("value", F.lit(0.0)).alias("value")))).alias("_slots"))
    # Positions, not names, tell columns apart that differ only in case.
    renamed = rows.toDF(*(f"_c{i}" for i in range(len(rows.columns))))
    place = {c: f"_c{i}" for i, c in enumerate(rows.columns)}
    values = F.array(*(F.col(place[c]).try_cast("double") for c in named)) if named else F.array().cast("array<double>")
    features = F.transform("_slots", lambda s: F.when(s["place"].isNull(), s["value"]).otherwise(F.get("_values", s["place"])))
    return (renamed.select(F.col(place[key]).alias(key), values.alias("_values")).crossJoin(F.broadcast(slots))
            .select(key, features.alias("features")))


class _ProductParams(Params):
    stopWords = Param(Params._dummy(), "stopWords", "words left out of the tokens", TypeConverters.toListString)
    tokenizer = Param(Params._dummy(), "tokenizer", "how text is cut: model or fused", TypeConverters.toString)

    def tokens(self, text: str = "catalog_content") -> Column:
        return TOKENIZERS[self.getOrDefault(self.tokenizer)](F.col(text), self.getOrDefault(self.stopWords))


class ProductFeatures(Estimator, _ProductParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the feature table from columns ``catalog_content`` and
    ``embedding`` (missing where a product has no image)."""

    @keyword_only
    def __init__(self, *, stopWords: list[str] | None = None, tokenizer: str = "model"):
        super().__init__()
        self._set(stopWords=stopWords or [], tokenizer=tokenizer)

    def _fit(self, rows: DataFrame) -> "ProductFeaturesModel":
        sizes = rows.where(F.col("embedding").isNotNull()).select(F.size("embedding").alias("d")).distinct().limit(2).collect()
        if len(sizes) > 1:
            raise ValueError("vectors of different lengths")
        table = materialize(fit_feature_table(rows, sizes[0].d if sizes else 0), "feature_table")
        return self._copyValues(ProductFeaturesModel(table))


class ProductFeaturesModel(Model, _ProductParams, MLReadable, MLWritable):
    """Adds tokens, attributes and scaled features to products.  Saved as
    its settings and its feature table."""

    def __init__(self, table: DataFrame | None = None):
        super().__init__()
        self.table = table

    def _transform(self, rows: DataFrame) -> DataFrame:
        known = apply_feature_table(rows, self.table)
        return known if "tokens" in rows.columns else known.withColumn("tokens", self.tokens())

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader()


class _TableWriter(MLWriter):
    def __init__(self, stage: ProductFeaturesModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.table.write.parquet(path + "/table")


class _TableReader(MLReader):
    def load(self, path: str) -> ProductFeaturesModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        stage = ProductFeaturesModel(spark.read.parquet(path + "/table"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
