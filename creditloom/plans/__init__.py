"""Spark jobs. Each takes a session and a directory of input tables and returns a DataFrame.

Jobs that write tables take the warehouse directory as ``output``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
