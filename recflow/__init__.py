"""Product rating and recommendation jobs on Spark DataFrames.

The package turns raw review and product exports into a ratings table and a
catalog, computes per-product statistics, learns latent factors with ALS,
finds similar products by cosine similarity, and serves recommendations and
running counts from Structured Streaming sources.

Layout:

* ``recflow.sources``   -- declared schemas, file readers, stream readers and
  a small versioned table store (overwrite, append, publish, export).
* ``recflow.functions`` -- column expressions (tokenising, index parsing,
  cosine of two arrays, epoch milliseconds).
* ``recflow.operators`` -- DataFrame -> DataFrame operators (catalog
  cleaning, statistics, dictionaries, factorisation, similarity, serving).
* ``recflow.streaming`` -- streaming counts and the live recommender.
* ``recflow.plans``     -- whole jobs: each takes a session and a folder of
  input tables and returns the job's result DataFrame.
"""

__version__ = "0.1.0"
