"""Packaged web archives: the reader against zipfile's packages, and pages written and read."""

from __future__ import annotations

import hashlib
import io
import zipfile

from dealflow.llm import warc


def test_directory_of_plain_and_wide_packages():
    for wide in (False, True):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as package:
            with package.open("a/one", "w", force_zip64=wide) as member:
                member.write(b"first")
            package.writestr("two", b"second" * 99, zipfile.ZIP_DEFLATED)
            package.comment = b"a comment"
        members = warc.zip_directory(data, len(data.getvalue()))
        assert list(members) == ["a/one", "two"] and not members["two"].stored
        start = warc.member_start(data, members["a/one"])
        assert data.getvalue()[start : start + members["a/one"].size] == b"first"


def test_wide_values_replace_only_overflowing_ones():
    extra = b"\x99\x99\x01\0x" + b"\1\0\x10\0" + (5 << 32).to_bytes(8, "little") + (6 << 32).to_bytes(8, "little")
    assert warc._wide_values(extra, warc.MAX_32, 7, warc.MAX_32) == [5 << 32, 7, 6 << 32]


def test_pages_survive_the_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 50
    rows = [(4, "http://a/\n", long, "x"), (2, None, long, "x"), (2, None, long, "x"), (None, "u", long, "x"),
            (5, "u", "short", None), (6, "u", "short", "x"), (7, "u", None, "x"), (8, "u", "", "x"),
            (9, "u", "a\r\n\r\nb" * 9, "x"), (10, "u", "z" * 100, "x"), (11, "u", "z" * 100, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    assert len(got) == len(rows)
    for row in got:
        assert row.payload_bytes == len(payloads[row.page_id])
        assert row.payload_digest == hashlib.sha256(payloads[row.page_id]).hexdigest()
        assert row.payload is None or bytes(row.payload) == payloads[row.page_id]
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(4, 2), (None, 2), (11, 10)}
    assert all(r.refers_to is None for r in got if r.record_type == "response")
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path))).count() == 0
