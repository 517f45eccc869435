"""pricelens: product-catalog pricing analytics on Apache Spark.

The package profiles product catalogs, cleans prices, extracts attributes
and tokens from product text, manages an image store and its fetch log,
turns images into vectors with a model the user supplies, assembles scaled
features, and fits, calibrates, evaluates and applies price regressors.
Every operator is a DataFrame -> DataFrame (or Column -> Column) function so
that Catalyst plans the work and Spark distributes it.

Subpackages
-----------
functions   Column expressions: text, prices, attributes, links.
sources     Table loading, CSV/JSON readers and writers, catalog ingest.
operators   DataFrame operators: profiling, ranking, vocabulary, features,
            assets, metrics, embeddings, images, fetching, sampling.
plans       End-to-end jobs over a folder of tables: one function per job.
streaming   Structured Streaming jobs: fetch-status upserts, incremental
            image embedding.
"""

__version__ = "0.1.0"
