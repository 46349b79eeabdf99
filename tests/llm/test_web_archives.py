"""Tests for web archive I/O. All pages and records are synthetic, and some archives are deliberately corrupted."""

import gzip
import io
import json
import shutil
import zipfile
from base64 import b32encode
from datetime import datetime
from hashlib import sha1, sha256
from http.client import parse_headers
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from hopledger.llm.warc_records import parse_record
from hopledger.llm.web_archives import locate_records, read_records, write_packages
from hopledger.llm.zip_directory import ArchiveError, iter_members
from tests.llm.corpus import make_df, with_colliding_columns
from tests.support.datasets import to_multiset, collect_sorted, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 2)
CONTENTS = {"a.txt": b"first", "ünï/b.bin": b"PK\x05\x06" * 500_000, "empty": b""}


def make_zip(contents, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_external_record(body, *http_headers):
    block = b"\r\n".join([b"HTTP/1.1 200 OK", *http_headers, b"", body])
    warc_header = (
        b"WARC/1.0\r\nWARC-Type: response\r\ncontent-type: application/http\r\nContent-Length: %d"
        % len(block)
    )
    return b"\r\n\r\n".join([warc_header, block, b""])


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = make_zip(
        CONTENTS, comment=b"PK\x05\x06" + b"\x01" * 30, deflated=["ünï/b.bin"]
    )
    file = pa.BufferReader(data)
    assert (b"PK\x06\x06" in data) == zip64
    assert {
        member.name: b"".join(member.chunks(file)) for member in iter_members(file)
    } == CONTENTS


@pytest.mark.parametrize(
    "damage", [lambda data: b"", lambda data: data[:-1], lambda data: data[9:]]
)
def test_corrupt_package_or_record_raises_archive_error(damage):
    with pytest.raises(ArchiveError):
        list(iter_members(pa.BufferReader(damage(make_zip(CONTENTS)))))
    with pytest.raises(ArchiveError):
        parse_record(damage(gzip.compress(make_external_record(b"text"))))


def test_edge_case_pages_round_trip_exactly(spark, out):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = "".join(map(str, range(500_000)))
    rows = [
        (5, "http://a.example/x y\r\n", warc_like_html),
        (2, None, warc_like_html),
        (2, None, warc_like_html),
        (None, "", warc_like_html),
    ]
    rows += [
        (7, "http://b.example/", None),
        (8, "http://b.example/", ""),
        (9, "http://c.example/", long_html),
    ]
    packages_df = write_packages(
        with_colliding_columns(make_df(spark, rows, PAGE_SCHEMA), "digest", "original"),
        out,
        CAPTURED_AT,
        0,
        2,
    )
    records_df = read_records(locate_records(packages_df), range_bytes=500)

    def expected_record(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        return (
            page_id,
            url,
            "2026-01-02T00:00:00Z",
            record_type,
            refers_to,
            len(payload),
            digest,
            stored_payload,
        )

    assert to_multiset(collect_rows(records_df)) == to_multiset(
        [
            expected_record(5, "http://a.example/x%20y%0D%0A", warc_like_html, 2),
            *[expected_record(2, "about:blank", warc_like_html)] * 2,
            expected_record(None, "about:blank", warc_like_html, 2),
            expected_record(7, "http://b.example/", ""),
            expected_record(8, "http://b.example/", "", 7),
            expected_record(*rows[-1]),
        ]
    )
    for package_path, n_records in collect_rows(packages_df):
        with zipfile.ZipFile(package_path) as archive:
            assert (
                archive.testzip() is None
                and len(archive.read("indexes/index.cdxj").splitlines())
                == n_records
                <= 2
            )
            assert gzip.decompress(archive.read("archive/pages.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(archive.read(resource['path'])).hexdigest()}"
                )


def extract_records(package_path):
    """Yield every record in a package, reading it sequentially with the standard library and ignoring the index."""
    with zipfile.ZipFile(package_path) as archive, gzip.open(
        archive.open("archive/pages.warc.gz")
    ) as stream:
        while stream.readline():
            headers = parse_headers(stream)
            payload = stream.read(int(headers["Content-Length"])).partition(
                b"\r\n\r\n"
            )[2]
            assert stream.read(4) == b"\r\n\r\n"
            refers_to = headers["Refers-To-Page-ID"]
            content = (int(refers_to), None) if refers_to else (None, payload)
            yield int(headers["Page-ID"]), headers["WARC-Target-URI"], headers[
                "WARC-Type"
            ], *content


def test_range_reads_match_full_extraction(spark, out):
    rng, first_id_by_html = Random(8), {}
    bodies = [
        "".join(
            rng.choices(["<p>", "é", "\r\n\r\n", "PK\x05\x06"], k=rng.randrange(400))
        )
        for _ in range(150)
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", rng.choice(bodies))
        for page_id in range(400)
    ]
    expected = []
    for page_id, url, html in rows:
        first_id = first_id_by_html.setdefault(html, page_id)
        content = (
            ("response", None, html.encode())
            if first_id == page_id
            else ("revisit", first_id, None)
        )
        expected.append((page_id, url, *content))

    packages_df = write_packages(
        make_df(spark, rng.sample(rows, len(rows)), PAGE_SCHEMA),
        out,
        CAPTURED_AT,
        package_records=30,
    )
    records_df = read_records(locate_records(packages_df), range_bytes=2000)
    extracted = sorted(
        record
        for package_path, _ in collect_rows(packages_df)
        for record in extract_records(package_path)
    )
    assert (
        collect_sorted(
            records_df, "page_id", "url", "record_type", "refers_to", "payload"
        )
        == extracted
        == expected
    )


def test_small_payloads_are_not_deduplicated_and_orphaned_packages_are_ignored(
    spark, out
):
    payloads = ["ab", "ab", "abc", "abc"]
    pages_df = make_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(payloads)
        ],
        PAGE_SCHEMA,
    )
    packages_df = write_packages(pages_df, out, CAPTURED_AT, min_revisit_bytes=3)
    shutil.copy(packages_df.first().package, f"{out}/left-by-a-lost-executor.wacz")
    locations_df = locate_records(packages_df)
    assert collect_sorted(read_records(locations_df), "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]
    assert collect_rows(
        read_records(locations_df.filter("url LIKE '%/2'")), "payload"
    ) == [(b"abc",)]


def test_reads_third_party_package_in_place(spark, tmp_path):
    uncompressed_record = make_external_record(
        b"2;note\r\nab\r\n1\r\nc\r\n0\r\n\r\n", b"Transfer-Encoding: chunked"
    )
    gzipped_record = gzip.compress(
        make_external_record(gzip.compress(b"xyz"), b"Content-Encoding: gzip")
    )
    index_entries = [
        dict(filename="a.warc", offset="4", length=len(uncompressed_record)),
        dict(filename="b.warc.gz", offset=0, length=len(gzipped_record)),
    ]
    lines = [
        "!meta 0 {}\n",
        *(f"example)/ 2020 {json.dumps(entry)}\n" for entry in index_entries),
    ]
    index = b"".join(gzip.compress(line.encode()) for line in lines)
    contents = {
        "archive/a.warc": b"skip" + uncompressed_record,
        "archive/b.warc.gz": gzipped_record,
        "indexes/index.cdx.gz": index,
    }
    package_path = tmp_path / "foreign.wacz"
    locations_df = locate_records(
        make_df(
            spark,
            [(str(package_path),), (str(package_path),), (None,)],
            "package string",
        )
    )

    package_path.write_bytes(make_zip(contents, deflated=["indexes/index.cdx.gz"]))
    assert collect_sorted(read_records(locations_df), "payload", "page_id") == [
        (b"abc", None),
        (b"xyz", None),
    ]
    package_path.write_bytes(make_zip(contents, deflated=["archive/a.warc"]))
    with pytest.raises(PythonException, match="a.warc plainly"):
        locations_df.count()


def test_handles_empty_input(spark, out):
    assert read_records(
        locate_records(
            write_packages(make_df(spark, [], PAGE_SCHEMA), out, CAPTURED_AT)
        )
    ).isEmpty()
