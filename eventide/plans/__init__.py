"""The shop's analyses as jobs: each takes a SparkSession and the folder of
raw feeds (one Parquet file per feed) and returns a DataFrame.

The pure DataFrame -> DataFrame functions they compose live in the same
modules, so they also run on tables or streams a caller builds.
"""
