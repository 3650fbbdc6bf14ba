"""Batch jobs. Each reads a source, writes to an output directory and returns its main DataFrame.

If ``output`` is not set, a job writes to a new directory under ``spark.checkpoint.dir``.
"""
