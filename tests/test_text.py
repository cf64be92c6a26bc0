"""Strict edge-list parsing, dataset verdicts, quarantine, typed ingest and text runs."""

from __future__ import annotations

import os

import pytest
from trikit.plans import text_runs

GOOD = {
    "1,2": (1, 2),
    "1,2\r": (1, 2),
    " 3 , 4 ": (3, 4),
    "\t5,\t6\t": (5, 6),
    "+5,-6": (5, -6),
    "007,8": (7, 8),
    "-0,0": (0, 0),
    "9223372036854775807,-9223372036854775808": (2**63 - 1, -(2**63)),
}
# Made-up malformed lines, one per kind of defect.
BAD = [
    "", " ", "a,b", "# note", "src,dst", "1,", ",2", "1.0,2", "1 2", "1;2", '"1","2"', "7", "1,2,3",
    "0x1,2", "--1,2", "+-1,2", "1_000,2", "9223372036854775808,1", "1,-9223372036854775809",
    "１,2", "١,2", " 1,2", "1,2\n", "1,2 x", "x" * 5000,
]


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path STRING, line_no BIGINT, line STRING")


FILES = {
    "/in/good/a.txt": ["1,2", "2,3\r", "3,1", "1,2", "4,4"],
    "/in/good/b.txt": [" 3 , 4", "4,1", "2,1"],
    "/in/bad/a.txt": ["1,2", "header", "2,3"],
    "/in/bad/b.txt": ["", "3,1"],
    "/in/tiny/x.txt": ["5,5"],
}


def test_text_runs(spark):
    lines = _lines(spark, FILES)
    exact = {r["dataset"]: r for r in text_runs.exact_text_report(lines).collect()}
    assert set(exact) == {"/in/good", "/in/tiny"}
    assert exact["/in/good"]["num_edges"] == 8 and exact["/in/good"]["triangles"] == 2.0
    assert exact["/in/tiny"]["triangles"] == 0.0 and exact["/in/tiny"]["method"] == "exact"
    swapped = {r["dataset"]: r["triangles"] for r in text_runs.exact_text_report(lines, swap=True).collect()}
    assert swapped == {k: r["triangles"] for k, r in exact.items()}
    colorings = spark.createDataFrame([(0, 1, 0)], "trial INT, a BIGINT, b BIGINT")
    approx = {r["dataset"]: r for r in text_runs.approx_text_report(lines, colorings, 1, 1).collect()}
    assert approx["/in/good"]["triangles"] == 2.0 and approx["/in/good"]["method"] == "approx"


@pytest.mark.parametrize("params", [(0, 1, 1), (4, 0, 1), (4, 1, 2), (-1, 1, 0)])
def test_run_parameters_are_checked_before_reading(params):
    with pytest.raises(ValueError):
        text_runs.check_run_params(*params)
