"""ledgerlens: PySpark jobs over the exports of a bookkeeping app.

``ledgerlens.jobs`` holds one ``job(spark, data_dir)`` per query; the
operators under ``functions``, ``sources``, ``operators``, ``plans`` and
``streaming`` are DataFrame functions the jobs are built from.
"""

__version__ = "0.1.0"
