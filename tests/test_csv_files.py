"""Headed CSV files, written by Python's csv module with values made up for the tests."""

import csv

import pytest
from cohortlens.sources import csv_files

COLUMNS = {
    "id": [2 ** 53 + 1, -2 ** 63, 7, 2 ** 63 - 1, ""],
    "too big": [2 ** 63, 1, 2, 3, "NA"],
    "amount": ["1.5", "-.5", "1e3", "-inf", "n/a"],
    "whole and part": ["1", "2", "3.0", "", "null"],
    "flag": ["true", "FALSE", "True", "", "false"],
    "note": ["a\nb, \"c\"", " edge ", "\n", "12", "x\r\ny"],
    "nothing": ["", "NaN", "NULL", "<NA>", "None"],
    "day": ["2026-01-01"] * 5,
    "a.b": ["true", "1", "", "", ""],
}
TYPES = ["bigint", "double", "double", "double", "boolean", "string", "double", "string", "string"]
MISSING = [1, 1, 1, 2, 1, 0, 5, 0, 3]


def write(folder, parts, columns=COLUMNS):
    rows = list(zip(*columns.values()))
    folder.mkdir()
    for i in range(parts):
        with open(folder / f"{i}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow(columns)
            out.writerows(rows[i::parts])
    return str(folder)


def test_files_without_line_breaks_in_fields_are_split(spark, tmp_path):
    kept = {k: v for k, v in COLUMNS.items() if k != "note"}
    assert not csv_files._has_line_breaks(spark, write(tmp_path / "in", 2, kept))
    assert csv_files.read_text_fields(spark, str(tmp_path / "in")).count() == 5
