"""Post-trade analytics on Spark.

Turns a broker's order, quote and execution tables into fills, positions, cash and
daily desk P&L, and publishes them as date-partitioned datasets with a manifest.
Every operator is a plain function from DataFrames to a DataFrame, so operators
compose with ``DataFrame.transform`` and run unchanged on one day or on years of data.
"""

__version__ = "0.1.0"

# Engine version recorded in every published manifest.
ENGINE_VERSION = __version__
