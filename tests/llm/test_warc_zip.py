"""Archives read back as they were written, and ZIP directories of other writers."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedsmith.llm import warc_zip
from feedsmith.llm.warc_zip import read_archives, stored_members, write_archives


@pytest.fixture
def folder(scratch_dir):
    return f"file:{scratch_dir}/archives"


def test_round_trip(spark, folder, monkeypatch):
    monkeypatch.setattr(warc_zip, "READ_BYTES", 500)
    monkeypatch.setattr(warc_zip, "STRETCH_BYTES", 300)
    long, longer = "é<p>\r\n\r\n" * 20, "x" * 300_000
    html = {5: long, 3: long, 9: long, 4: "short", 2: "short", 7: None, 8: "", 1: longer, 6: longer + "y"}
    rows = [(k, "http://a.b/c d\r\nX: 1" if k % 2 else None, h, "clash") for k, h in html.items()]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, digest string")
    archives = write_archives(pages.repartition(3), folder)
    records = read_archives(archives)
    assert records.where("page_id is not null").groupBy(F.spark_partition_id()).count().count() > 1
    found = records.collect()
    assert sorted(row.page_id for row in found) == sorted([*html, 5])
    for row in found:
        payload = (html[row.page_id] or "").encode()
        revisit = row.page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload) and row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()


def test_empty_table(spark, folder):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, folder)).count() == 0


@pytest.mark.parametrize("members", [1, 70_000])
def test_directories(members):
    """More than 65,535 members need the ZIP64 directory."""
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for k in range(members):
            archive.writestr(f"member {k}", b"%d" % k)
        archive.comment = b"a comment"
    file = pa.PythonFile(io.BytesIO(target.getvalue()), "r")
    found = stored_members(file)
    assert len(found) == members
    member = found[f"member {members - 1}"]
    assert file.read_at(member.size, member.start) == b"%d" % (members - 1)
