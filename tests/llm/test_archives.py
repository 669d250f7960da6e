"""Pages come back from web archives as they went in."""

import io
import zipfile

import pytest

from landspark.llm.warc import read_archives, write_archives
from landspark.llm.zip_reader import members, read_at


def test_round_trip(spark, tmp_path):
    rows = [
        (3, "http://a.example/", "<p>ä</p>"),
        (1, "http://b.example/x y\r\nInjected: 1", "<p>ä</p>"),
        (2, None, None),
        (4, "http://c.example/", ""),
        (None, "http://d.example/", "no id"),
        (5, "http://e.example/", "long " * 50_000),
        (5, "http://e.example/", "long " * 50_000),
    ]
    pages = spark.createDataFrame([(*r, "kept out") for r in rows], "page_id long, url string, html string, digest string")
    found = read_archives(write_archives(pages, f"file://{tmp_path}/all")).collect()
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in found)
    page = "urn:page:"
    assert got == [
        (page, "response", None, 5, "no id"),
        (page + "1", "response", None, 9, "<p>ä</p>"),
        (page + "2", "response", None, 0, ""),
        (page + "3", "revisit", page + "1", 9, None),
        (page + "4", "revisit", page + "2", 0, None),
        (page + "5", "response", None, 250_000, "long " * 50_000),
        (page + "5", "response", None, 250_000, "long " * 50_000),
    ]
    assert {r.target_uri for r in found if r.record_id == page + "1"} == {"http://b.example/x%20y%0D%0AInjected:%201"}
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_members_of_plain_and_zip64_packages():
    for wide in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            with package.open("a/b", "w", force_zip64=wide) as member:
                member.write(b"12345")
            for i in range(70_000 if wide else 1):  # more entries than the plain end record can count
                package.writestr(f"c{i}", b"")
        found = members(file, len(file.getvalue()))
        assert read_at(file, found["a/b"].start, found["a/b"].size) == b"12345"
        assert len(found) == (70_001 if wide else 2)


def test_damaged_packages_raise():
    with pytest.raises(ValueError, match="not a ZIP"):
        members(io.BytesIO(b"x" * 100), 100)
