"""Jobs: each binds operators to the stored tables of a data folder.

Every job takes ``(spark, root)``, where ``root`` holds the stored tables
(``<root>/<name>.parquet``), and returns a DataFrame.
"""
