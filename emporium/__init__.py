"""Dimensional analytics for marketplace order data, built on Spark DataFrames.

The package turns nine raw marketplace tables (orders, customers, item lines,
payments, reviews, products, sellers, geolocation points and a category
translation) into a star schema, keeps customer address history, refreshes the
order fact incrementally and checks data quality.  Every transformation is a
function from DataFrames to a DataFrame so Catalyst can plan the whole flow.

Subpackages:

* ``functions`` -- Column-to-Column helpers (text cleaning, keys, dates).
* ``sources``   -- raw table schemas, CSV ingestion, Parquet table storage.
* ``operators`` -- reusable relational, history, incremental, quality and
  approximate operators.
* ``plans``     -- the warehouse datasets and analytical reports built from them.
* ``streaming`` -- Structured Streaming jobs over arriving source files.
"""

__version__ = "0.1.0"
