"""The platform's jobs.

Each module holds DataFrame-level functions (raw rows in, result out) and a
``*_job(spark, base_dir, ...)`` wrapper per job that reads the tables it
needs from ``base_dir``.
"""
