"""platebook: food-delivery order-history analytics on Spark DataFrames.

Subpackages:
  functions  column expressions (export times, money, tokens, names, CSV fields)
  sources    table readers and the upload-file reader
  operators  DataFrame -> DataFrame analyses (spending, habits, restaurants, ...)
  plans      runnable jobs over a data folder, ingest, merge and refresh jobs
  streaming  incremental versions of the chart tables
"""

__version__ = "0.1.0"
