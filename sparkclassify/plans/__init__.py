"""End-to-end jobs over a folder of input tables.

Every function here takes a ``SparkSession`` and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame; jobs that keep side tables
write them under an output folder (by default a fresh folder under the
session's ``spark.checkpoint.dir``).
"""
