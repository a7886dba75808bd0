"""Pure Python reference parsers for the source formats, used to verify the Spark readers."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta

from askmart.schemas import Dataset, CsvField
from tests.support import query_duckdb


class MalformedLine(Exception):
    """A parse error whose arguments are the reason and the invalid field's header, if any."""


def parse_line(line: str, dataset: Dataset) -> tuple:
    raw_values = _split_fields(line)
    if len(raw_values) != len(dataset.fields):
        raise MalformedLine("field_count", None)
    return tuple(map(_parse_value, raw_values, dataset.fields))


def read_lines(
    data_dir: str, table: str, dataset: Dataset
) -> tuple[list[tuple], list[tuple]]:
    """Return the parsed rows with their positions and the rejected lines with their errors."""
    valid_rows, rejected_rows = [], []
    for position, file_name, line in query_duckdb(data_dir, f"FROM {table}"):
        if line not in ("", dataset.header):
            try:
                valid_rows.append((position, *parse_line(line, dataset)))
            except MalformedLine as error:
                rejected_rows.append((position, file_name, line, *error.args))
    return valid_rows, rejected_rows


def read_archives(data_dir: str, table: str, dataset: Dataset) -> list[tuple]:
    """Return ``(archive_path, row_no, *values)`` tuples in file order."""
    rows = []
    for path, payload in sorted(query_duckdb(data_dir, f"FROM {table}")):
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            lines = re.split("\r?\n", archive.read(archive.namelist()[0]).decode())
        data_lines = [line for line in lines if line not in ("", dataset.header)]
        rows += [
            (path, row_no, *parse_line(line, dataset))
            for row_no, line in enumerate(data_lines)
        ]
    return rows


def derive_status(closed: datetime | None, deleted: datetime | None) -> str:
    return "Closed" if closed else "Deleted" if deleted else "Open"


def _split_fields(line: str) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            raise MalformedLine("quoting", None)
        else:
            fields[-1] += character
            state = "bare"
    if state == "quoted":
        raise MalformedLine("quoting", None)
    return fields


def _parse_value(text: str, field: CsvField) -> object:
    if field.sql_type == "string":
        return text or None
    if text in ("", "NA"):
        if field.required:
            raise MalformedLine("missing_value", field.header)
        return None
    if field.sql_type == "timestamp":
        return _parse_timestamp(text, field)
    limit = 2**31 if field.sql_type == "int" else 2**63
    if not re.fullmatch("-?[0-9]+", text) or not -limit <= int(text) < limit:
        raise MalformedLine("bad_integer", field.header)
    return int(text)


def _parse_timestamp(text: str, field: CsvField) -> datetime:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text, re.ASCII
    ):
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            timestamp = None
        if timestamp and abs(timestamp.utcoffset()) <= timedelta(hours=18):
            return timestamp
    raise MalformedLine("bad_time", field.header)
