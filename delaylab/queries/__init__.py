"""Predefined queries over a data directory that holds each input table as ``NAME.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, reports
or models also accept an ``out_dir``. If it is omitted, they write to shared scratch space, which
lasts for the lifetime of the application.
"""
