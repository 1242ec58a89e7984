"""Runnable jobs that read a dataset directory, apply operators and publish the changes.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that modify tables also take
``out_dir``, the directory for the next version of the dataset. Most also take ``strict``, which
fails the job before anything is published if any request is rejected.

Each module has a companion ``*_sql`` module with the equivalent queries in DuckDB SQL.
"""
