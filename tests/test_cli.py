"""The command line stores a report by month."""

import os
import tempfile

from casebook.__main__ import main
from casebook.sources.store import read_monthly


def test_report_command_stores_by_month(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="casebook-cli-"), "backlog")
    main(["report", "month_end_backlog", "--tables", small_dir, "--out", out, "--cores", "4"])
    stored = read_monthly(spark, out)
    assert stored.columns == ["month", "n_opened", "n_closed", "backlog"]
    assert stored.count() == stored.select("month").distinct().count() > 0
