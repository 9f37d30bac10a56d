"""civicpulse: profiling, cleaning and reporting on service-request tables with PySpark.

The package is organised by what each piece does:

- ``schema``: the declared 41-column request schema and value conventions.
- ``functions``: column expressions (percent strings, durations, time parts).
- ``sources``: readers and writers (Parquet, CSV export lines, versioned publishing).
- ``operators``: general ``DataFrame -> DataFrame`` building blocks.
- ``plans``: the reports, jobs and named queries built from the operators.
- ``streaming``: Structured Streaming jobs over change feeds and file arrivals.
"""

__version__ = "0.1.0"
