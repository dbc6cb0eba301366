"""Batch jobs.

Every job takes a Spark session and the feed directory, and returns a DataFrame. Jobs that write
output also take ``output_dir`` and write to named subdirectories of it. If it is omitted, they use
a new directory under ``spark.checkpoint.dir``.
"""
