"""Tests for reading a list of line-delimited files in byte ranges."""

import pytest

from gondola.sources.line_ranges import read_lines
from tests.support.rows import collect_rows

FILES = {
    "a.txt": "\ufeffone\nañil\r\n\n" + "long" * 9 + "\nunended",
    "b.txt": "",
    "c.txt": "\n",
    "d.txt": "x\ny\n",
}


@pytest.mark.parametrize("range_bytes", [1, 7, 1_000])
def test_each_line_is_read_once_regardless_of_range_boundaries(
    spark, tmp_path, range_bytes
):
    file_sizes = [
        (name, (tmp_path / name).write_bytes(text.encode()))
        for name, text in FILES.items()
    ]
    ranges = collect_rows(
        read_lines(
            spark.createDataFrame(file_sizes, "path string, size bigint"),
            str(tmp_path),
            range_bytes,
        )
    )
    expected = {
        "a.txt": ["one", "añil", "", "long" * 9, "unended"],
        "c.txt": [""],
        "d.txt": ["x", "y"],
    }
    actual = [(row["path"], line) for row in ranges for line in row["lines"]]
    assert sorted(actual) == sorted(
        (name, line) for name, lines in expected.items() for line in lines
    )
