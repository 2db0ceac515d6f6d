"""A landing folder whose files arrive out of order, over restarts, against a plain count."""

from __future__ import annotations

import os

import duckdb
from tillroll import schema as S
from tillroll.streaming import ingest, landing

# Made up for the test.
A, B = "1,A,MUG,1,1/5/2022 8:00,2.5,7,EIRE", "2,B,CUP,1,not a date,2.5,,EIRE"


def _land(folder, name, lines, time):
    path = folder / name
    path.write_bytes("\r\n".join([S.CSV_HEADER, *lines]).encode("latin-1"))
    os.utime(path, (time, time))


def _take_in(spark, folder, root):
    for query in landing.start_folder_load(ingest.landing_folder_stream(spark, str(folder), max_files=1), root):
        query.awaitTermination()
    return {os.path.basename(r.path): tuple(r)[1:] for r in landing.folder_report(spark, root).collect()}


def test_a_late_earlier_file_takes_over_its_rows(spark, tmp_path):
    inbox, root = tmp_path / "inbox", str(tmp_path / "state")
    inbox.mkdir()
    _land(inbox, "b.csv", [A, A, B, "too,short"], 2_000)
    _land(inbox, "empty.csv", [], 2_500)
    assert _take_in(spark, inbox, root) == {"b.csv": (4, 1, 1, 2), "empty.csv": (0, 0, 0, 0)}
    _land(inbox, "c.csv", [B], 1_000)
    _land(inbox, "a.csv", [A, B], 2_000)
    want = {"c.csv": (1, 0, 0, 1), "a.csv": (2, 0, 1, 1), "b.csv": (4, 1, 3, 0), "empty.csv": (0, 0, 0, 0)}
    assert _take_in(spark, inbox, root) == want
    assert [r.raw_line for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["too,short"]
