"""Spark-native analytics for a digital game storefront catalogue.

The package turns landed API and HTML responses into validated tables, estimates
unit sales and revenue from review counts, counts label co-occurrences, builds a
wide per-game feature table and fits log-linear demand models, all as Spark
DataFrame jobs.

Layout:

* ``sources``   - reading and writing tables, landed responses, warehouse folders
* ``functions`` - Column-level helpers (JSON variant access, validation, text)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - complete jobs over a folder of tables, one function per report
* ``streaming`` - incremental versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
