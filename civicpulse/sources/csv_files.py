"""Read CSV export files without losing a line.

Files are read as plain text, so that a broken quote spoils its own line only, and large files are read in
parts by many tasks. The first line of each file is its header; its names say which field holds
which of the declared columns.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.schema import REQUEST_COLUMN_NAMES
from civicpulse.sources.exports import check_export_lines, without_carriage_return
from civicpulse.workspace import publish, read_published


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of every line of the text files at ``path`` (a file, folder or glob).

    ``line_no`` is 1 for the first line of a file and 0 for all others, whose number is unknown where a
    file is read in parts.
    """

    def mark_first_lines(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        last = (None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            names, starts = batch["file_name"], batch["start"]
            # The rows of one part of a file follow each other; a file begins where a part from byte 0 does.
            moved = pc.or_(pc.not_equal(names[1:], names[:-1]), pc.not_equal(starts[1:], starts[:-1]))
            moved = pa.concat_arrays([pa.array([(names[0].as_py(), starts[0].as_py()) != last]), moved])
            line_no = pc.and_(moved, pc.equal(starts, 0)).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([names, line_no, batch["line"]], ["file_name", "line_no", "line"])
            last = (names[-1].as_py(), starts[-1].as_py())

    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )
    return lines.mapInArrow(mark_first_lines, "file_name string, line_no int, line string")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of CSV export files under the declared 41 columns, malformed lines beside them.

    Every line but headers and empty lines gives one row. A valid line fills the typed columns; any
    other one keeps its text in ``malformed_line`` and leaves them null. Lines are valid as defined by
    :func:`civicpulse.sources.check_export_lines`, so a quoted field ends with its line at the latest. Repeated
    lines stay repeated.
    """
    checked = check_export_lines(read_export_files(spark, path))
    valid = F.col("_reason").isNull()
    return checked.select(
        *[F.when(valid, F.col(name)).alias(name) for name in REQUEST_COLUMN_NAMES],
        F.when(~valid, without_carriage_return(F.col("line"))).alias("malformed_line"),
    )


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert CSV export files to a new version of the Parquet table at ``dst``; returns it.

    The table has the columns of :func:`read_csv`, malformed lines included.
    """
    publish(read_csv(spark, src), dst)
    return read_published(spark, dst)
