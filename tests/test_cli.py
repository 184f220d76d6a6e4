"""The command line lists every report and runs one into a folder."""

import os

from windlytics.__main__ import main


def test_report_writes_parquet(spark, small_tables, scratch):
    out = os.path.join(scratch, "layouts")
    main(["report", "archive_file_layouts", small_tables, out])
    assert spark.read.parquet(out).count() > 0
