"""Structured Streaming jobs that update tables incrementally as files arrive.

They are called like the batch jobs. Each job checkpoints to its ``out_dir``: when restarted with
the same directory, it resumes from the checkpoint without losing or duplicating rows.
"""
