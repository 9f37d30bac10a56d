"""Export-line parsing against Python's csv module, and the batch export jobs."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from civicpulse.plans import jobs
from civicpulse.schema import DOUBLE_COLUMNS, EXPORT_LINE_SCHEMA, REQUEST_COLUMN_NAMES, TIMESTAMP_COLUMNS
from civicpulse.sources.csv_files import csv_to_parquet, read_csv
from civicpulse.sources.exports import parse_export_lines

HEADER = (
    "Unique Key,Created Date,Closed Date,Agency,Agency Name,Complaint Type,Descriptor,Location Type,Incident Zip,"
    "Incident Address,Street Name,Cross Street 1,Cross Street 2,Intersection Street 1,Intersection Street 2,"
    "Address Type,City,Landmark,Facility Type,Status,Due Date,Resolution Description,Resolution Action Updated Date,"
    "Community Board,BBL,Borough,X Coordinate (State Plane),Y Coordinate (State Plane),Open Data Channel Type,"
    "Park Facility Name,Park Borough,Vehicle Type,Taxi Company Borough,Taxi Pick Up Location,Bridge Highway Name,"
    "Bridge Highway Direction,Road Ramp,Bridge Highway Segment,Latitude,Longitude,Location"
)
TIME = re.compile(r"^(0[1-9]|1[0-2])/(0[1-9]|[12]\d|3[01])/(\d{4}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d) (AM|PM)$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
STRICT_FIELD = re.compile(r'^("(?:[^"]|"")*"|[^",]*)$')


def brute_force(lines):
    """Parse ``(file, no, line)`` triples one by one with plain Python."""
    rows, bad = [], []
    for file_name, no, line in lines:
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        raw = _split(text)
        if raw is None or len(raw) != 41:
            bad.append((file_name, no))
            continue
        values = dict(zip(REQUEST_COLUMN_NAMES, [v if v != "" else None for v in raw]))
        ok = True
        for c in TIMESTAMP_COLUMNS:
            v = values[c]
            if v is None:
                continue
            m = TIME.match(v)
            try:
                hour = int(m.group(4)) % 12 + (12 if m.group(7) == "PM" else 0)
                values[c] = dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), hour, int(m.group(5)), int(m.group(6)))
            except (AttributeError, ValueError):
                ok = False
        for c in DOUBLE_COLUMNS:
            v = values[c]
            if v is None:
                continue
            if NUMBER.match(v):
                values[c] = float(v)
            else:
                ok = False
        if ok:
            rows.append(tuple(values[c] for c in REQUEST_COLUMN_NAMES))
        else:
            bad.append((file_name, no))
    return rows, bad


def _split(text):
    """Fields of a line if every field is well quoted, else None."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            field_end = k + 1
        else:
            k = i
            while k < n and text[k] not in ',"':
                k += 1
            if k < n and text[k] == '"':
                return None
            field_end = k
        fields.append(text[i:field_end])
        if field_end == n:
            break
        if text[field_end] != ",":
            return None
        i = field_end + 1
        if i == n:
            fields.append("")
            break
    out = []
    for f in fields:
        if not STRICT_FIELD.match(f):
            return None
        out.append(f[1:-1].replace('""', '"') if f.startswith('"') else f)
    return out


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def _line(values):
    buf = []
    writer = csv.writer(_Collect(buf), lineterminator="")
    writer.writerow(values)
    return buf[0]


class _Collect:
    def __init__(self, buf):
        self.buf = buf

    def write(self, s):
        self.buf.append(s)


def _values(**given):
    v = [""] * 41
    v[0] = "42000001"
    v[1] = "01/11/2023 08:55:58 AM"
    for name, value in given.items():
        v[REQUEST_COLUMN_NAMES.index(name)] = value
    return v


def made_up_lines():
    """Invented export lines for the test, each with one kind of dirt."""
    good = _line(_values(resolution_description='A 6" pipe, left, open', x_coordinate="1007013", latitude="44.8"))
    return [
        ("f1.csv", 1, HEADER),
        ("f1.csv", 2, good),
        ("f1.csv", 3, good + "\r"),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, good[:-10]),
        ("f1.csv", 6, _line(_values(created_date="02/30/2023 08:00:00 AM"))),
        ("f1.csv", 7, _line(_values(created_date="2023-01-01 08:00:00"))),
        ("f1.csv", 8, _line(_values(x_coordinate="12a"))),
        ("f1.csv", 9, good.replace('"A 6"" pipe', '"A 6" pipe')),
        ("f1.csv", 10, good + ',"unterminated'),
        ("f1.csv", 11, _line(_values(closed_date="12/31/2019 12:00:00 AM", descriptor=""))),
        ("f1.csv", 12, good + ","),
        ("f2.csv", 1, HEADER),
        ("f2.csv", 2, good),
        ("f3.csv", 2, good),
    ]


def test_parse_matches_brute_force_on_made_up_lines(spark):
    lines = made_up_lines()
    df = spark.createDataFrame([(i, f, n, l) for i, (f, n, l) in enumerate(lines)], EXPORT_LINE_SCHEMA)
    rows, quarantine = parse_export_lines(df)
    want_rows, want_bad = brute_force([(f, n, l) for f, n, l in lines if f != "f3.csv"])
    got = sorted((tuple(r)[:41] for r in rows.collect()), key=_order)
    assert got == sorted(want_rows, key=_order)
    got_bad = sorted((r.file_name, r.line_no) for r in quarantine.collect())
    assert got_bad == sorted(want_bad + [("f3.csv", 2)])
    midnight = [r for r in rows.collect() if r.closed_date is not None]
    assert midnight[0].closed_date == dt.datetime(2019, 12, 31, 0, 0, 0)


def test_parse_matches_brute_force_on_export_tables(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        lines = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(os.path.join(folder, "request_export_lines.parquet"))
        rows, quarantine = parse_export_lines(lines)
        raw = [(r.file_name, r.line_no, r.line) for r in lines.orderBy("file_name", "line_no").collect()]
        want_rows, want_bad = brute_force(raw)
        assert sorted((tuple(r)[:41] for r in rows.collect()), key=_order) == sorted(want_rows, key=_order)
        assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == sorted(want_bad)


def test_convert_job_overwrites_on_rerun(spark, small_dir, scratch):
    src = os.path.join(small_dir, "request_export_lines.parquet")
    first = jobs.convert_export_to_parquet(spark, src, scratch).count()
    second = jobs.convert_export_to_parquet(spark, src, scratch).count()
    assert first == second > 0
    from civicpulse.workspace import read_published

    assert read_published(spark, scratch + "/quarantine").count() > 0


def test_csv_reader_keeps_doubled_quotes_in_one_field(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "\n")
        fh.write(_line(_values(resolution_description='A 6" pipe, left, open', open_data_channel_type="PHONE")) + "\n")
    row = read_csv(spark, path).first()
    assert row.resolution_description == 'A 6" pipe, left, open'
    assert row.open_data_channel_type == "PHONE"
    assert row.created_date == dt.datetime(2023, 1, 11, 8, 55, 58)


def test_csv_reader_keeps_malformed_lines(spark, scratch):
    # Made-up files for the test, each with its own order of columns; one is read in many small parts.
    names, good = HEADER.split(","), made_up_lines()[1][2]
    lines = [line for name, no, line in made_up_lines() if name == "f1.csv" and no > 1]
    lines += [" ", HEADER, ",", '"' + good, good, *[good] * 300]
    folder = os.path.join(scratch, "exports")
    os.mkdir(folder)
    with open(os.path.join(folder, "long.csv"), "w", newline="") as file:
        file.write("\n".join([HEADER, *lines]))
    with open(os.path.join(folder, "swapped.csv"), "w", newline="") as file:
        file.write(",".join([names[3], *names[1:3], names[0], *names[4:]]) + "\n" + _line(["DEP", *_values()[1:3], "7", *_values()[4:]]) + "\n")
    open(os.path.join(folder, "empty.csv"), "w").close()

    want_rows, want_bad = brute_force([("long.csv", no, line) for no, line in enumerate([HEADER, *lines], 1)])
    bad_text = [lines[no - 2].removesuffix("\r") for _, no in want_bad]
    small_parts = spark.newSession()
    small_parts.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    small_parts.conf.set("spark.sql.files.openCostInBytes", "0")
    for session in (spark, small_parts):
        rows = read_csv(session, folder).collect()
        valid = [tuple(r)[:41] for r in rows if r.malformed_line is None]
        swapped = [r for r in valid if r[0] == "7"]
        assert len(swapped) == 1 and swapped[0][3] == "DEP"
        assert sorted((r for r in valid if r[0] != "7"), key=_order) == sorted(want_rows, key=_order)
        malformed = [r for r in rows if r.malformed_line is not None]
        assert sorted(r.malformed_line for r in malformed) == sorted(bad_text)
        assert all(set(tuple(r)[:41]) == {None} for r in malformed)


@pytest.mark.parametrize("text,ok", [("12/31/2019 12:00:00 AM", True), ("13/01/2019 01:00:00 AM", False), ("02/29/2021 01:00:00 PM", False)])
def test_time_rule(spark, text, ok):
    from civicpulse.sources.exports import parse_export_time

    got = spark.createDataFrame([(text,)], "t string").select(parse_export_time("t")).first()[0]
    assert (got is not None) == ok


def test_quarantine_summary_counts_rejected_lines(spark, odd_dir):
    from civicpulse.plans.catalog import export_quarantine_summary

    lines = spark.read.schema(EXPORT_LINE_SCHEMA).parquet(os.path.join(odd_dir, "request_export_lines.parquet"))
    raw = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    _, bad = brute_force(raw)
    out = export_quarantine_summary(spark, odd_dir).collect()
    assert sum(r.lines for r in out) == len(bad)
    per_file: dict = {}
    for f, _ in bad:
        per_file[f] = per_file.get(f, 0) + 1
    assert {r.file_name: 0 for r in out}.keys() == per_file.keys()
    assert all(0 < r.share_of_file <= 1 for r in out)


def test_csv_round_trip_returns_the_table(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from civicpulse.schema import REQUEST_SCHEMA, TIMESTAMP_COLUMNS
    raw = spark.read.schema(REQUEST_SCHEMA).parquet(os.path.join(odd_dir, "service_requests.parquet"))
    # The export layout keeps whole seconds only.
    whole = raw.select(
        *[
            F.expr(f"make_timestamp_ntz(year({c}), month({c}), day({c}), hour({c}), minute({c}), floor(second({c})))").alias(c)
            if c in TIMESTAMP_COLUMNS
            else F.col(c)
            for c in raw.columns
        ]
    )
    csv_dir = os.path.join(scratch, "export")
    (
        whole.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "MM/dd/yyyy hh:mm:ss a")
        .csv(csv_dir)
    )
    back = csv_to_parquet(spark, csv_dir, os.path.join(scratch, "table"))
    assert back.columns == [*raw.columns, "malformed_line"] and back.where("malformed_line is not null").isEmpty()
    assert sorted(map(tuple, back.drop("malformed_line").collect()), key=_order) == sorted(map(tuple, whole.collect()), key=_order)


def test_reordered_and_wider_headers(spark):
    # Made-up export files for the test: one with its columns in another order, one whose
    # header names an extra column that no line carries.
    names = HEADER.split(",")
    order = list(range(41))
    order[0], order[3] = order[3], order[0]
    values = _values(agency="DEP", open_data_channel_type="PHONE")
    reordered = [values[i] for i in order]
    lines = [
        ("a.csv", 1, ",".join(names[i] for i in order)),
        ("a.csv", 2, _line(reordered)),
        ("b.csv", 1, "Extra Column," + HEADER),
        ("b.csv", 2, _line(values)),
    ]
    df = spark.createDataFrame([(i, f, n, l) for i, (f, n, l) in enumerate(lines)], EXPORT_LINE_SCHEMA)
    rows, quarantine = parse_export_lines(df)
    got = {r.file_name: r for r in rows.collect()}
    assert (got["a.csv"].unique_key, got["a.csv"].agency) == ("42000001", "DEP")
    assert got["a.csv"].open_data_channel_type == "PHONE"
    # The wider header shifts every value by one place: the line fails its checks and is
    # quarantined instead of failing the job.
    assert [(r.file_name, r.reason) for r in quarantine.collect()] == [("b.csv", "bad_timestamp")]
