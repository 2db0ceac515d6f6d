"""Tables written as CSV come back as they were."""

from __future__ import annotations

import datetime

from conftest import scale_dir
from tillroll.plans import jobs

# Made up for the test: text that CSV readers often change.
ODD_TEXTS = [
    None, "", " ", " padded\t", "a,b", 'say ""hi""', '"', '""', "back\\slash\\", "<null>", "\\N", "\\\\N", "\\", '\\"', "two\nlines", "cr\rlf\r\nend\n",
    "\ttab", "Nan", "None", "Null", "NA", "00123", "Crème 🙂", "#note", "x" * 100_000,
]


def test_cleaned_lines_survive(spark):
    folder = scale_dir("odd")
    lines, back = jobs.clean_invoice_lines(spark, folder), jobs.cleaned_csv_reload(spark, folder)
    assert back.dtypes == lines.dtypes and back.count() == lines.count()
    assert back.exceptAll(lines).isEmpty()
