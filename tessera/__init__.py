"""tessera: sales, text, stream, message-log and social-graph jobs on Spark.

Every job is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scans and
pick join strategies.  The :mod:`tessera.plans` modules bind those operators
to the Parquet tables of a data folder.
"""

__all__ = ["session"]
