"""Export files cleaned one by one. The files here are made up for the test."""

from __future__ import annotations

from tillroll import schema as S
from tillroll.plans import exports

MUG = "1,A,mug ,2,1/13/2021 16:37,1.5,7.0,France"
JUG = "2,B,Jug,1,1/14/2021 9:00,2,8.0,France"


def _write(folder, name, *lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join([S.CSV_HEADER, *lines]).encode("latin-1"))


def _found(spark, root):
    return sorted((r.source_path, r.invoice, r.description) for r in exports.read_converted(spark, root).collect())


def test_each_file_keeps_a_result_of_its_own(spark, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "out")
    _write(folder, "a/one.csv", MUG, MUG, "too,short", JUG)
    _write(folder, "two.csv", MUG)
    _write(folder, "bad.csv", "3,C,Cup,0,1/13/2021 16:37,1,7.0,France")
    exports.convert_exports(spark, exports.export_files(spark, str(folder)), root)
    first = [("/a/one.csv", "1", "Mug"), ("/a/one.csv", "2", "Jug"), ("/two.csv", "1", "Mug")]
    assert _found(spark, root) == first
    assert [tuple(r) for r in exports.read_unreadable(spark, root).collect()] == [("/a/one.csv", 4, "too,short", "field_count")]

    # A file that changes replaces its own result only, also when nothing is left of it.
    _write(folder, "a/one.csv", "C9,A,Mug,-1,1/15/2021 9:00,1.5,7.0,France")
    exports.convert_exports(spark, exports.export_files(spark, str(folder), "one.csv"), root)
    assert _found(spark, root) == [("/a/one.csv", "C9", "Mug"), first[2]]
    _write(folder, "a/one.csv")
    exports.convert_exports(spark, exports.export_files(spark, str(folder), "one.csv"), root)
    assert _found(spark, root) == first[2:] and exports.read_unreadable(spark, root).isEmpty()
