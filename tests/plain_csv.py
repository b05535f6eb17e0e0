"""Reference implementation of CSV ingestion using Python's ``csv``, to verify the Spark code."""

from __future__ import annotations

import csv
import io
import math
import re
from fractions import Fraction

from quayside.functions.parsing import NULL_TOKENS
from quayside.sources.tables import RAW_TABLES
from tests.support import read_rows

REQUIRED_COLUMNS = {table.name: table.file_columns for table in RAW_TABLES}


def is_number(text):
    return bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip())
    )


def is_integer(text):
    return (
        bool(re.fullmatch(r"[+-]?[0-9]+", text.strip()))
        and -(2**63) <= int(text) < 2**63
    )


def cast_value(text, data_type):
    if text is None or data_type == "string":
        return text
    if not is_number(text) or not math.isfinite(float(text)):
        return None
    if data_type == "double":
        return float(text)
    value = Fraction(text.strip())
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


class Delivery:
    """A parsed CSV delivery file."""

    def __init__(self, file_id, dataset, content):
        self.file_id, self.dataset = file_id, dataset
        reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        raw_header, *records = [record for record in reader if record] or [[]]
        self.header = [name.strip().lower().replace(" ", "_") for name in raw_header]
        self.missing = sorted(set(REQUIRED_COLUMNS.get(dataset, ())) - set(self.header))
        self.overlong = [
            i for i, record in enumerate(records, 1) if len(record) > len(raw_header)
        ]
        self.records = {
            i: [None if cell in NULL_TOKENS else cell for cell in record]
            + [None] * (len(raw_header) - len(record))
            for i, record in enumerate(records, 1)
            if len(record) <= len(raw_header)
        }

    @property
    def status(self):
        if self.dataset not in REQUIRED_COLUMNS:
            return "unknown_dataset"
        if not self.header:
            return "empty"
        if len(set(self.header)) < len(self.header):
            return "duplicate_column"
        return "missing_column" if self.missing else "ok"

    def typed_records(self, *optional_columns):
        schema = {
            **REQUIRED_COLUMNS[self.dataset],
            **dict.fromkeys(optional_columns, "string"),
        }
        for record_no, record in self.records.items() if self.status == "ok" else ():
            cells = dict(zip(self.header, record))
            values = {
                name: cast_value(cells.get(name), data_type)
                for name, data_type in schema.items()
            }
            yield {"file_id": self.file_id, "record_no": record_no, **values}

    def quarantined(self):
        if self.status != "ok":
            return [{"file_id": self.file_id, "record_no": None, "reason": self.status}]
        return [
            {"file_id": self.file_id, "record_no": i, "reason": "overlong_record"}
            for i in self.overlong
        ]


def read_deliveries(data_dir, dataset=None):
    files = [Delivery(**row) for row in read_rows(data_dir, "csv_deliveries")]
    matching_files = [file for file in files if dataset in (None, file.dataset)]
    return sorted(matching_files, key=lambda file: file.file_id)


def records(data_dir, dataset, *optional_columns):
    return [
        row
        for file in read_deliveries(data_dir, dataset)
        for row in file.typed_records(*optional_columns)
    ]


def get_quarantined_rows(data_dir, dataset):
    return [
        row for file in read_deliveries(data_dir, dataset) for row in file.quarantined()
    ]
