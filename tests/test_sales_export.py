"""The CSV sales export: file sizes and the way back."""

from __future__ import annotations

import glob
import tempfile

from shelfwise.sources.csv_export import read_sales_csv, write_sales_csv
from tests.conftest import assert_same_rows
from tests.rows import raw_lines


def test_an_export_written_by_one_task_is_split_into_files(spark):
    raw = raw_lines(spark, [{"invoice_no": str(n), "description": "TIN,\n\"RED\""} for n in range(25)]).coalesce(1)
    path = tempfile.mkdtemp() + "/export"
    write_sales_csv(raw, path, lines_per_file=10)
    assert len(glob.glob(f"{path}/*.csv")) == 3
    assert_same_rows(read_sales_csv(spark, path).toPandas(), raw.toPandas())
