"""pricelens: retail price monitoring analytics on Spark.

Scraped product records from several shops are landed, checked, keyed and
kept as a full price history.  Every job in :mod:`pricelens.plans` is a
DataFrame-to-DataFrame function (plus a thin ``*_job(spark, base_dir)`` that
reads the tables it needs), so the same code runs on a laptop and a cluster.
"""

__version__ = "0.1.0"
