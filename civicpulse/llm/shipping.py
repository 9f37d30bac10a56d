"""Make the library importable on executors where it is not installed."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import civicpulse

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(civicpulse.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="civicpulse-code-"), "civicpulse.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    target.write(path, os.path.join("civicpulse", os.path.relpath(path, package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
