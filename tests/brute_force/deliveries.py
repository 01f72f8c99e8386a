"""Reference queries for loading and cleaning delivered files and for exporting postings."""

import csv
import io
import tempfile

from lokerlens.functions.postings import NULL_MARKERS
from lokerlens.schemas import CLEANED_FIELDS, POSTING_FIELDS
from tests.brute_force import common
from tests.support import run_reference_sql, make_posting, read_rows, write_tables


def load_csv_exports(folder):
    rows = []
    for file_id, body in _read_file_bodies(folder, "csv"):
        records = []
        try:
            for record in csv.reader(io.StringIO(body, newline=""), strict=True):
                records += [record] if record else []
        except csv.Error:
            records.append([])
        header, *records = records or [[]]
        if "job_title" not in header:
            rows.append(_make_record(file_id, 0, "bad_file", {}))
            continue
        for record_no, record in enumerate(records, 1):
            values = {
                name: value
                for name, value in zip(header, record)
                if value not in NULL_MARKERS
            }
            parse_result = (
                ("ok", values) if len(record) == len(header) else ("bad_record", {})
            )
            rows.append(_make_record(file_id, record_no, *parse_result))
    return rows


def load_json_exports(folder):
    rows = []
    for file_id, body in _read_file_bodies(folder, "json"):
        elements = common.parse(body)
        if type(elements) is not list:
            rows.append(_make_record(file_id, 0, "bad_file", {}))
        for record_no, element in enumerate(common.list_or_empty(elements), 1):
            status, fields = (
                ("ok", element) if type(element) is dict else ("bad_record", {})
            )
            values = {
                name: str(v) for name, v in fields.items() if type(v) in (str, int)
            }
            rows.append(_make_record(file_id, record_no, status, values))
    return rows


def export_postings_roundtrip(folder):
    postings = common.select_columns(read_rows(folder, "raw_postings"), *POSTING_FIELDS)
    csv_rows = [
        {name: value or None for name, value in row.items()} for row in postings
    ]
    return [{"file_format": "json", **row} for row in postings] + [
        {"file_format": "csv", **row} for row in csv_rows
    ]


def clean_delivered_files(folder):
    valid_rows = [row for row in load_csv_exports(folder) if row["status"] == "ok"]
    cleaned_rows = [
        {**valid_rows[row["row_id"]], **row} for row in _cleaned(valid_rows)
    ]
    return common.select_columns(cleaned_rows, "file_id", "record_no", *CLEANED_FIELDS)


def _cleaned(rows):
    """Clean ``rows`` with the reference SQL, using each row's index as its ``row_id``."""
    postings = [
        make_posting(i, **fields)
        for i, fields in enumerate(common.select_columns(rows, *POSTING_FIELDS))
    ]
    with tempfile.TemporaryDirectory() as tmp_dir:
        return run_reference_sql(
            write_tables(tmp_dir, raw_postings=postings), "described_postings"
        ).to_pylist()


def _read_file_bodies(folder, file_format):
    return sorted(
        (row["file_id"], (row["body"] or "").removeprefix("\N{BOM}"))
        for row in read_rows(folder, "export_files")
        if row["file_format"] == file_format
    )


def _make_record(file_id, record_no, status, values):
    fields = {name: values.get(name) for name in POSTING_FIELDS}
    return {"file_id": file_id, "record_no": record_no, "status": status, **fields}
