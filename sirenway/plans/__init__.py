"""Batch jobs, with one package per domain.

Each package's modules transform DataFrames. Its `queries` module runs them with default settings on a
directory of input tables: every function there takes `(spark, data_dir)` and returns a DataFrame.
"""
