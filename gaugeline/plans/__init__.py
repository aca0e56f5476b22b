"""Preconfigured pipelines over a directory of recorded tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It runs a report, model or
streaming job on the recorded tables with default settings. Jobs execute eagerly and write their
outputs under ``spark.checkpoint.dir``; the plan then returns the contents of those outputs.
"""
