"""Dealer upload parsing and re-encoding.

The file contents below are made up for the test.
"""

import datetime as dt
import glob
import os

from lotflow.session import new_work_dir
from lotflow.sources import uploads as U

CONTENT = ('Stock #;VIN;Zip;Notes;VIN\r\n'
           '"007";ab1;00501;"line one\r\nline two";dup\r\n'
           'S2;;"";"say ""hi""; ok";\\path\r\n'
           'S3;c\xe9;NA;plain;x^y\r\n').encode("iso-8859-1")


def uploads(spark, content=CONTENT, delimiter=";"):
    return spark.createDataFrame(
        [(1, "D1", "inventory.csv", delimiter, dt.datetime(2024, 1, 1), bytearray(content))],
        "upload_id bigint, dealer_id string, file_name string, delimiter string, "
        "received_at timestamp_ntz, content binary")


def test_split_records_edges():
    assert U.split_records("a,b\r\n1,2\r\n", ",") == [["a", "b"], ["1", "2"]]
    assert U.split_records("a,b\n1,2", ",") == [["a", "b"], ["1", "2"]]
    assert U.split_records('h\n"x\r\ny",z\n', ",") == [["h"], ["x\r\ny", "z"]]
    assert U.split_records('h\n"a""b",\n', ",") == [["h"], ['a"b', ""]]
    assert U.split_records("h\na\rb\n", ",") == [["h"], ["a\rb"]]
    assert U.split_records("", ",") == []


def test_upload_csv_scan(spark):
    got = {(r.record_no, r.col_no): (r.col_name, r.value) for r in U.upload_csv_scan(uploads(spark)).collect()}
    assert got[(1, 1)] == ("Stock #", "007")
    assert got[(1, 3)] == ("Zip", "00501")
    assert got[(1, 4)] == ("Notes", "line one\r\nline two")
    assert got[(1, 5)] == ("VIN", "dup")
    assert got[(2, 2)] == ("VIN", None)
    assert got[(2, 3)] == ("Zip", None)
    assert got[(2, 4)] == ("Notes", 'say "hi"; ok')
    assert got[(3, 2)] == ("VIN", "c\xe9")
    assert max(r for r, _ in got) == 3


def test_null_tokens_and_duplicate_columns(spark):
    cells = U.upload_csv_scan(uploads(spark))
    tokens = {(r.record_no, r.col_no): r.value for r in U.apply_null_tokens(cells).collect()}
    assert tokens[(3, 3)] is None and tokens[(1, 3)] == "00501"
    firsts = U.drop_duplicate_columns(cells).collect()
    assert sorted({r.col_name for r in firsts}) == ["Notes", "Stock #", "VIN", "Zip"]
    assert {r.value for r in firsts if r.col_name == "VIN" and r.record_no == 1} == {"ab1"}


def test_transcode_writes_utf8_caret_files(spark):
    cells = U.transcode_cells(uploads(spark))
    got = {(r.record_no, r.col_no): r.value for r in cells.collect()}
    assert got[(0, 1)] == "Stock #" and got[(1, 4)] == "line one  line two"
    assert got[(2, 5)] == " path" and got[(3, 5)] == "x_y" and got[(2, 3)] == ""
    path = new_work_dir(spark, "test-transcode")
    U.write_transcoded(cells, path)
    files = [f for f in glob.glob(os.path.join(path, "upload_id=1", "*.txt")) if os.path.getsize(f)]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Stock #^VIN^Zip^Notes^VIN"
    assert lines[3] == "S3^c\xe9^NA^plain^x_y"
