"""Operators for preparing language-model training data with Spark.

Nothing else in the library imports this subpackage. Each module holds one
operator that takes and returns DataFrames; ``queries`` applies them to whole
tables in a folder of Parquet files.
"""
