"""Image-vector jobs: load the wide table, check it, attach it to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import embeddings as E
from pricelens.session import materialize
from pricelens.sources.tables import products, read_table


def packed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One checked vector per sample_id, written once: the input of every
    vector join.  Raises when an id has two different vectors."""
    wide = read_table(spark, folder, "image_embeddings")
    vectors = materialize(E.unique_vectors(E.pack(wide)), "vectors")
    E.check_unique(vectors)
    return vectors.drop("_n_versions")


def load_wide_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One packed vector per distinct sample_id (ids without a product kept)."""
    return packed_vectors(spark, folder)


def embedding_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector id: repeats, non-finite positions, all-zero, catalog owner."""
    wide = read_table(spark, folder, "image_embeddings")
    return E.quality(wide, products(spark, folder, []))


def attach_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its vector, NULL where none exists."""
    vec = packed_vectors(spark, folder)
    return products(spark, folder, []).join(vec, "sample_id", "left").select("split", "sample_id", "embedding")


def join_catalog_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Products that have a vector, with their text."""
    vec = packed_vectors(spark, folder)
    return products(spark, folder, ["catalog_content"]).join(vec, "sample_id", "inner").select(
        "split", "sample_id", "catalog_content", "embedding")


def embedding_drift_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector position: train and test medians and IQRs of the product
    vectors, and how far the test median moved in training IQRs."""
    vec = packed_vectors(spark, folder)
    owned = products(spark, folder, []).join(vec, "sample_id", "inner")
    return E.split_drift(owned.select("split", "embedding"))


def vectors_for(ids: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left lookup of vectors by sample_id (unmatched vectors dropped)."""
    return ids.join(vectors, "sample_id", "left")


def vector_dim(vectors: DataFrame) -> int:
    """Vector length; it must be the same for every row."""
    sizes = vectors.select(F.size("embedding").alias("d")).distinct().limit(2).collect()
    if len(sizes) > 1:
        raise ValueError("vectors of different lengths")
    return sizes[0].d if sizes else 0


def _vector_sql(dim: int = 512) -> str:
    """The embedding_0 .. embedding_<dim-1> columns as one list, with NaN and
    infinities as NULL elements."""
    items = ", ".join(f"CASE WHEN isfinite(embedding_{i}) THEN embedding_{i} END" for i in range(dim))
    return f"[{items}]"


_CATALOG_KEYS = """
SELECT DISTINCT 'train' AS split, sample_id, catalog_content FROM train_products
UNION
SELECT DISTINCT 'test', sample_id, catalog_content FROM test_products
"""

_VECTORS = f"(SELECT DISTINCT sample_id, {_vector_sql()} AS embedding FROM image_embeddings)"

ATTACH_EMBEDDINGS_SQL = f"""
WITH p AS (SELECT DISTINCT split, sample_id FROM ({_CATALOG_KEYS}))
SELECT p.split, p.sample_id, v.embedding FROM p LEFT JOIN {_VECTORS} v ON v.sample_id = p.sample_id
"""

JOIN_CATALOG_EMBEDDINGS_SQL = f"""
SELECT p.split, p.sample_id, p.catalog_content, v.embedding
FROM ({_CATALOG_KEYS}) p JOIN {_VECTORS} v ON v.sample_id = p.sample_id
"""

# A missing position counts as non-finite (it reads as NaN), and never as zero.
_NONFINITE = " + ".join(f"CAST(coalesce(NOT isfinite(embedding_{i}), true) AS INTEGER)" for i in range(512))
_ZERO = " AND ".join(f"coalesce(embedding_{i} = 0, false)" for i in range(512))

EMBEDDING_QUALITY_SQL = f"""
WITH r AS (
  SELECT sample_id, count(*) AS n_rows FROM image_embeddings GROUP BY sample_id
), d AS (
  SELECT DISTINCT sample_id, CAST({_NONFINITE} AS INTEGER) AS n_nonfinite, ({_ZERO}) AS all_zero
  FROM image_embeddings
), ids AS (
  SELECT sample_id FROM train_products UNION SELECT sample_id FROM test_products
)
SELECT r.sample_id, r.n_rows, d.n_nonfinite, d.all_zero,
       r.sample_id IN (SELECT sample_id FROM ids WHERE sample_id IS NOT NULL) AS in_catalog
FROM r JOIN d USING (sample_id)
"""

EMBEDDING_DRIFT_BY_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT split, sample_id FROM ({_CATALOG_KEYS})),
v AS (SELECT p.split, v.embedding FROM p JOIN {_VECTORS} v ON v.sample_id = p.sample_id),
long AS (SELECT split, unnest(range(len(embedding))) AS position, CAST(unnest(embedding) AS DOUBLE) AS x FROM v),
s AS (
  SELECT split, position, count(x) AS n, quantile_cont(x, 0.5) AS med,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM long WHERE x IS NOT NULL GROUP BY split, position
), tr AS (SELECT * FROM s WHERE split = 'train'), te AS (SELECT * FROM s WHERE split = 'test')
SELECT CAST(coalesce(tr.position, te.position) AS INTEGER) AS position,
       coalesce(tr.n, 0) AS train_n, tr.med AS train_median, tr.iqr AS train_iqr,
       coalesce(te.n, 0) AS test_n, te.med AS test_median, te.iqr AS test_iqr,
       (te.med - tr.med) / CASE WHEN tr.iqr = 0 THEN 1.0 ELSE tr.iqr END AS median_shift
FROM tr FULL JOIN te ON tr.position = te.position
"""
