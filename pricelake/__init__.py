"""pricelake: a Spark-native price-history engine for a marketplace catalogue.

Raw listing pages are landed, gated and cleaned into partitioned Parquet; a
type-2 history of product attributes is kept; and a star schema of daily
prices and price changes is built with point-in-time joins, together with
data-quality checks, compaction, incremental updates and analyses.

Every operator is a function from DataFrames to DataFrames written with the
public DataFrame / Spark SQL / Structured Streaming APIs.
"""

__version__ = "0.1.0"
