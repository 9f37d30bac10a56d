"""Parse raw CSV export lines into typed request rows, with a quarantine.

Exports arrive as text lines ``(file_name, line_no, line)``. Line 1 of every file is
its header; its normalised names say which field holds which column. The whole parse
runs as native Spark expressions (regular expressions and higher-order array
functions), so it needs no Python workers and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.schema import DOUBLE_COLUMNS, REQUEST_COLUMNS, TIMESTAMP_COLUMNS

N_FIELDS = len(REQUEST_COLUMNS)

# One CSV field: either quoted (inner quotes doubled) or free of quotes and commas.
# Possessive quantifiers keep matching linear in the line length.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'

# A well-formed data line: exactly 41 fields.
EXPORT_LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{{N_FIELDS - 1}}}$"

# Each match is one field followed by the comma that ends it (or the end of line).
_FIELD_WITH_SEPARATOR = r'("(?:[^"]|"")*+"|[^",]*+)(?:,|$)'

# Export time layout MM/dd/yyyy hh:mm:ss AM|PM: 12-hour clock, calendar year.
TIME_PATTERN = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{4}) (0[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) (AM|PM)$"
)

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Reasons a data line is quarantined.
REASON_NO_HEADER = "no_header"
REASON_SHAPE = "malformed_csv"
REASON_TIME = "bad_timestamp"
REASON_NUMBER = "bad_number"

# Headers are joined to their lines by broadcast when a load has at most this many files.
MAX_BROADCAST_HEADERS = 100_000


def _unquote(field: Column) -> Column:
    """A raw CSV field without its enclosing quotes and with doubled quotes undone."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_csv_fields(text: str | Column) -> Column:
    """The 41 fields of a well-formed export line as written, quotes still on.

    Only meaningful where ``text`` matches :data:`EXPORT_LINE_PATTERN`.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.slice(F.regexp_extract_all(text, F.lit(_FIELD_WITH_SEPARATOR), 1), 1, N_FIELDS)


def split_csv_fields(text: str | Column) -> Column:
    """The 41 fields of a well-formed export line as an array of strings, unquoted."""
    return F.transform(raw_csv_fields(text), _unquote)


def parse_export_time(text: str | Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM`` text to ``TIMESTAMP_NTZ``; null unless it is a real time.

    The layout has fixed widths, so once the text matches it the parts are plain
    substrings. The time is built with ``try_make_timestamp_ntz``, so the session time
    zone plays no part and impossible dates such as 02/30 give null, not an error.
    """
    text = F.col(text) if isinstance(text, str) else text

    def num(pos: int, length: int) -> Column:
        return text.substr(pos, length).try_cast("int")

    hour24 = F.pmod(num(12, 2), F.lit(12)) + F.when(text.substr(21, 2) == "PM", F.lit(12)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(num(7, 4), num(1, 2), num(4, 2), hour24, num(15, 2), num(18, 2))
    return F.when(text.rlike(TIME_PATTERN), made)


def header_names(header_text: str | Column) -> Column:
    """Normalised column names of a header line (``X Coordinate (State Plane)`` to ``x_coordinate``)."""
    header_text = F.col(header_text) if isinstance(header_text, str) else header_text
    return F.transform(
        split_csv_fields(header_text),
        lambda h: F.regexp_replace(F.trim(F.lower(F.regexp_replace(h, r"\([^)]*\)", " "))), r"\s+", "_"),
    )


def without_carriage_return(line: Column) -> Column:
    """``line`` without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def check_export_lines(lines: DataFrame, broadcast_headers: bool | None = None) -> DataFrame:
    """Type and check every data line; ``_reason`` is null for valid lines.

    Returns the 41 typed request columns plus ``file_name``, ``line_no``, ``line`` and
    ``_reason``. Use :func:`split_checked` (ideally on a persisted result, since both
    outputs read it) or :func:`parse_export_lines`.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Returns ``(rows, quarantine)``:

    - ``rows``: one row per valid data line (repeated lines stay repeated) with the 41
      request columns, plus ``file_name`` and ``line_no`` for lineage. Empty fields
      are null; all other text is kept exactly as written.
    - ``quarantine``: ``file_name, line_no, line, reason`` for every invalid data line.

    The checked lines behind both results are persisted (memory, then disk); lost
    blocks are recomputed from the lines.

    A data line is valid when it has exactly 41 fields with correct quoting, each time
    field is empty or a real ``MM/dd/yyyy hh:mm:ss AM`` time, and each coordinate field
    is empty or a number. One trailing carriage return is ignored, empty lines are
    skipped, and line 1 of every file is that file's header.

    Each line is joined to its file's header. The header side has one row per file;
    it is broadcast when its measured size is at most :data:`MAX_BROADCAST_HEADERS`
    files (``broadcast_headers=None``), otherwise both sides are shuffled by file.
    """
    base = lines.select("file_name", "line_no", "line", without_carriage_return(F.col("line")).alias("_text"))
    # Header names are parsed once per file, then looked up once per declared column.
    names = base.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_header_file"), header_names("_text").alias("_names")
    )
    positions = F.array(*[F.array_position(F.col("_names"), F.lit(name)).cast("int") for name, _ in REQUEST_COLUMNS])
    headers = names.select("_header_file", positions.alias("_positions"))
    if broadcast_headers is None:
        broadcast_headers = headers.count() <= MAX_BROADCAST_HEADERS
    if broadcast_headers:
        headers = F.broadcast(headers)
    data = base.where((F.col("line_no") != 1) & (F.col("_text") != ""))
    data = data.join(headers, data["file_name"] == headers["_header_file"], "left").drop("_header_file")

    # The split fields are referenced by every column below, so Spark computes them
    # once per line instead of inlining the regular expression into each column.
    well_formed = F.col("_text").rlike(EXPORT_LINE_PATTERN)
    data = data.select(
        "file_name",
        "line_no",
        "line",
        "_positions",
        F.col("_positions").isNull().alias("_no_header"),
        well_formed.alias("_shape_ok"),
        F.when(well_formed, split_csv_fields("_text")).alias("_fields"),
    )
    values = []
    for index, (name, _) in enumerate(REQUEST_COLUMNS):
        position = F.element_at(F.col("_positions"), index + 1)
        # A header may name more columns than a line has fields; such values are missing.
        raw = F.try_element_at(F.col("_fields"), F.greatest(position, F.lit(1)))
        values.append(F.when(position > 0, F.nullif(raw, F.lit(""))).alias(f"_v{index}"))
    data = data.select("file_name", "line_no", "line", "_no_header", "_shape_ok", *values)

    typed: list[Column] = []
    time_ok: list[Column] = []
    number_ok: list[Column] = []
    for index, (name, _) in enumerate(REQUEST_COLUMNS):
        value = F.col(f"_v{index}")
        if name in TIMESTAMP_COLUMNS:
            parsed = parse_export_time(value)
            time_ok.append(value.isNull() | parsed.isNotNull())
            typed.append(parsed.alias(name))
        elif name in DOUBLE_COLUMNS:
            is_number = value.rlike(NUMBER_PATTERN)
            number_ok.append(value.isNull() | is_number)
            typed.append(F.when(is_number, value.try_cast("double")).alias(name))
        else:
            typed.append(value.alias(name))

    def all_of(checks: list[Column]) -> Column:
        out = checks[0]
        for c in checks[1:]:
            out = out & c
        return out

    reason = (
        F.when(F.col("_no_header"), F.lit(REASON_NO_HEADER))
        .when(~F.col("_shape_ok"), F.lit(REASON_SHAPE))
        .when(~all_of(time_ok), F.lit(REASON_TIME))
        .when(~all_of(number_ok), F.lit(REASON_NUMBER))
    )
    return data.select("file_name", "line_no", "line", *typed, reason.alias("_reason"))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from checked lines.

    Persist ``checked`` first: both outputs read it, and a persisted input also keeps
    the filters from re-expanding the whole parse into their conditions.
    """
    rows = checked.where(F.col("_reason").isNull()).select(*[name for name, _ in REQUEST_COLUMNS], "file_name", "line_no")
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return rows, quarantine


def parse_export_lines(lines: DataFrame, broadcast_headers: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Split export lines into typed request rows and quarantined lines.

    ``rows`` has the 41 request columns plus ``file_name`` and ``line_no``;
    ``quarantine`` has ``file_name, line_no, line, reason``. The checked lines behind
    both are persisted; callers that run long (streams) should use
    :func:`check_export_lines` and release the cache themselves.
    """
    return split_checked(check_export_lines(lines, broadcast_headers).persist())
