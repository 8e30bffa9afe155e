"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new folder under the cluster's shared folder.
"""
