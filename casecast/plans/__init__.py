"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data also take an ``output`` directory or URI, which defaults to a new directory
under ``spark.checkpoint.dir``. Counts, losses and timings are logged to the ``casecast`` logger.
The ``sql`` directory holds reference SQL queries used to test the exactly specified results.
"""
