"""dimsmith: dimensional ETL and sales reporting on Spark.

The library turns raw sales extracts (customers, products, orders, order
lines) and geographic catalogs (cities, provinces, cantons, parishes) into a
star schema with stable surrogate keys, checks and reconciles the result, and
answers best-seller questions over it.  Every operation is a function from
DataFrames to DataFrames; I/O lives at the edges in ``dimsmith.sources``.

Layout:

* ``dimsmith.functions``  column expressions (text cleaning, calendar, money, hashing)
* ``dimsmith.sources``    readers of raw files and extracts, and writers
* ``dimsmith.operators``  cleaning, joins, keys, merges, aggregates, top-k, checks
* ``dimsmith.plans``      warehouse loads, catalog builds and the runnable jobs
* ``dimsmith.streaming``  incremental and streaming fact maintenance
"""

__version__ = "0.1.0"
