"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write output also take ``output_dir`` and write to their own subdirectories. Without it,
they use a scratch directory under ``spark.checkpoint.dir`` that lasts until the application exits.
Results have flat schemas: label lists are pipe-delimited and ID lists are comma-delimited.
"""
