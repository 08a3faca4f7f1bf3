"""Ready-made queries. Each takes a session and a feeds folder and returns a DataFrame.

A query that stands for a job runs the whole job against a new store in the cluster's shared folder and returns what
the job stored. Beside each module, a ``*_sql`` module states the same results in DuckDB's SQL for the tests.
"""
