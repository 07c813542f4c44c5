"""Entry points that run each job and analysis against a directory of tables.

Each plan takes ``(spark, table_dir)`` and returns a DataFrame. The directory is either a warehouse
or contains one ``NAME.parquet`` per table in `gaugehouse.schemas.TABLES`. It is never modified:
jobs write to working copies in a new directory under ``spark.checkpoint.dir``, so plans are safe
to use as dry runs.
"""
