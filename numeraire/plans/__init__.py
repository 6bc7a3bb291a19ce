"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir`` and return the written data, read back from storage.
If ``output_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
