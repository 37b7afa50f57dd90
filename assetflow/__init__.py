"""assetflow: relational and JSON data operations for a storage inventory, on PySpark.

The library is a set of plain functions from DataFrames (or a data folder) to DataFrames.
Reports, table edits and JSON helpers are written with the DataFrame API and Spark SQL
built-ins, so Catalyst plans them; the three pipelines (storage ingest, merge and split
with lineage, account backup and restore) are set-based jobs over whole tables of records.
"""

__version__ = "0.1.0"
