"""Batch jobs and queries that wire sources to operators.

Functions that take ``(spark, data_dir)`` run a single query over the input tables in ``data_dir``. Any
tables they publish go to a new scratch warehouse under the shared checkpoint directory. Functions that
take a ``Warehouse`` do the same work on a persistent warehouse and are called by the CLI.
"""
