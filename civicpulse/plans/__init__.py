"""Reports, jobs and named queries built from the operators.

- ``reports``: the share, ranking, time-pattern and resolution reports, over cleaned rows.
- ``explore``: questions asked of the raw table (volumes, checks, trends, incidents).
- ``jobs``: batch jobs that clean, publish reports, load exports and merge changes.
- ``catalog``: every named query as ``query(spark, folder)``.
- ``submit``: command-line entry points for ``spark-submit``.
- ``sql``: DuckDB SQL stating what each query returns, used by the tests.
"""
