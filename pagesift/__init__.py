"""pagesift: turn tables or streams of stored web pages into clean, queryable
record and link tables with Spark DataFrames.

Subpackages
-----------
functions   Column -> Column cleaning and parsing functions
operators   HTML element arrays, extraction rules, table operators, reports
sources     readers and writers: tables, manifest, ledger, CSV chunks, JDBC
plans       the batch jobs and named queries over the catalog tables
streaming   incremental page ingestion with Structured Streaming
"""

from pyspark import cloudpickle as _cloudpickle

import pagesift as _self

# Ship this package's functions to executors by value, so Python workers need
# not find the package on their own path.
_cloudpickle.register_pickle_by_value(_self)

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
