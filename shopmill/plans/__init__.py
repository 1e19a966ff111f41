"""Batch jobs that load documents into the warehouse and export metrics from it.

Each job takes input DataFrames and output locations. Its companion `(spark, data_dir)` query runs
the job on the datasets in a directory and returns the written output; `output_dir` defaults to a
scratch directory.
"""
