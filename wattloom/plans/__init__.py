"""Named queries over a directory of input tables.

Each topic has a ``queries`` module whose public functions take ``(spark, data_dir)`` and return a
DataFrame. Queries that write output also take an ``output_dir``, which defaults to a new directory
under the cluster's shared directory. The accompanying ``.sql`` files reimplement the exact queries
for an independent engine.
"""
