"""cardforge: a Spark-native feature store for collectible-card prices.

The library turns fetched web pages and per-source record tables into a
machine-learning feature table: it extracts records, cleans prices and titles,
reconciles six sources on a canonical card key, splits the result into
identity, attribute and pricing tables, derives features, and reports on
coverage and crawl progress, in batch or incrementally.

Layout:

- ``functions``: column expressions (cleaning, keys, parsing helpers).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sources``: reading raw tables, snapshots, CSV exchange, progress log.
- ``plans``: jobs of ``(spark, tables_dir)`` that read a folder of tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
