"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that publish tables also take ``output_dir``, the warehouse to write to. If it is omitted, they write to a
new directory under ``spark.checkpoint.dir``.
"""
