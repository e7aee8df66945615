"""ticklake: trade, message and run-log analytics on Spark DataFrames.

The library is a set of plain functions from DataFrame to DataFrame, plus a
few jobs that read tables from a folder, write results and return them.
The caller owns the SparkSession.
"""

__version__ = "0.1.0"
