"""larder: food-delivery data ingestion and preparation on Spark.

The package reads operational tables (relational loads, document collections,
order and status feeds, captured HTTP responses and landing JSON lines),
cleans, deduplicates and classifies them, publishes them to a layered Parquet
lake and to catalog tables, and generates linked, reproducible food-delivery
datasets.  Every job is a DataFrame plan; nothing is collected to the driver.

Layout:

* ``larder.tables``      declared schemas and readers for the input tables
* ``larder.session``     session construction and the shared work folder
* ``larder.sources``     JDBC, document, JSON-lines, Parquet and HTTP sources
* ``larder.sinks``       Parquet lake, catalog, JDBC and JSON landing sinks
* ``larder.functions``   Column-level functions (tax ids, draws, time, text)
* ``larder.operators``   DataFrame-level transforms (dedup, joins, validation)
* ``larder.generators``  distributed, seeded table generators
* ``larder.plans``       the named jobs, each ``(spark, root, ...) -> DataFrame``
* ``larder.streaming``   restartable Structured Streaming jobs
* ``larder.cli``         command entry point (landing, relational, documents)
"""

__version__ = "0.1.0"
