"""Test WARC processing. All records are synthetic, and some are intentionally malformed."""

import gzip
import hashlib
import io
import json
import random

import pytest
from pyarrow.fs import LocalFileSystem

from tests.llm.samples import generate_text, make_df, sort_rows
from wattloom.llm.warc import (
    build_derivatives,
    derive_records,
    read_archives,
    write_archives,
)
from wattloom.llm.warc_records import (
    read_archive_records,
    compute_digest,
    format_record,
    parse_record,
)

PAGE = "<title>Tea</title><meta name=a content=b><p>Caf\xe9 <a href='/m?a=1&copy=2&amp;b'>menu</a>"


def make_response_record(
    body: bytes, *http_headers: str, name="1", status="200 OK", digest=None
) -> bytes:
    headers = "".join(
        f"{line}\r\n" for line in http_headers or ["Content-Type: text/html"]
    )
    block = f"HTTP/1.1 {status}\r\n{headers}\r\n".encode() + body
    fields = [
        ("warc-type", "response"),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2026-02-03T04:05:06Z"),
        ("WARC-Target-URI", f"<http://shop.test/{name}>"),
        ("WARC-Block-Digest", compute_digest(block)),
        ("WARC-Payload-Digest", digest or "unknown:0"),
    ]
    return format_record(fields, block)


def test_derivatives_reference_source_and_preserve_headers_and_digests():
    digest = "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
    http_headers = ["Content-Type: text/html", "Vary: a", "Vary: b,\r\n c"]
    source = make_response_record(PAGE.encode(), *http_headers, digest=digest)
    metadata, conversion = derive_records(source)
    for derivative in (metadata, conversion):
        record = parse_record(derivative.record)
        fields = record.fields()
        assert fields["warc-type"] == derivative.record_type
        assert fields["warc-refers-to"] == derivative.refers_to == "<urn:test:1>"
        assert fields["warc-target-uri"] == "http://shop.test/1"
        assert fields["warc-date"] == "2026-02-03T04:05:06Z"
        assert fields["warc-block-digest"] == compute_digest(record.body)
        assert (
            fields["source-payload-digest"] == digest
            and derivative.source_digests_match
        )
    assert (
        parse_record(metadata.record).fields()["warc-concurrent-to"]
        == conversion.record_id
    )
    assert parse_record(conversion.record).body.decode() == "Café menu"
    metadata_body = json.loads(parse_record(metadata.record).body)
    assert metadata_body["warc_headers"] == list(
        map(list, parse_record(source).headers)
    )
    assert metadata_body["http_headers"][1:] == [["Vary", "a"], ["Vary", "b, c"]]
    assert (metadata_body["title"], metadata_body["links"]) == (
        "Tea",
        ["/m?a=1&copy=2&b"],
    )


def encode_chunked(data: bytes) -> bytes:
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (data[:9], data[9:], b"")
    )


@pytest.mark.parametrize(
    "source",
    [
        make_response_record(
            PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        make_response_record(f"<meta charset='cp1252'>{PAGE}".encode("cp1252")),
        make_response_record(PAGE.encode("utf-16")),
        make_response_record(
            PAGE.encode(), "Content-Type: text/html; charset=nonsense"
        ),
        make_response_record("Café menu".encode(), "Content-Type: text/plain"),
        make_response_record(
            encode_chunked(gzip.compress(PAGE.encode())),
            "Content-Type: text/html",
            "Content-Encoding: gzip",
            "Transfer-Encoding: chunked",
        ),
    ],
    ids=["header", "meta", "mark", "unknown", "plain", "chunked"],
)
def test_decodes_response_body(source):
    assert parse_record(derive_records(source)[1].record).body.decode() == "Café menu"


def test_handles_malformed_and_edge_case_records(spark):
    long_text = generate_text(1, 200_000)
    records = [
        None,
        b"",
        make_response_record(b"text")[:-9],
        format_record([("WARC-Type", "response")], b""),
        format_record([("WARC-Type", "request")], b"GET /"),
        format_record(
            [("WARC-Type", "response"), ("WARC-Record-ID", "<a>")], b"10.0.0.1"
        ),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"gone", status="404 Not Found"),
        make_response_record(
            b"\xff\xff", "Content-Type: text/html", "Content-Encoding: gzip"
        ),
        make_response_record(b"", digest="sha1:AAAA"),
    ]
    rows = [
        *enumerate(records),
        *[(None, make_response_record(long_text.encode()))] * 2,
    ]
    derivatives = build_derivatives(
        make_df(spark, rows, "n long, record binary"), ("n",)
    ).collect()
    outcomes = [
        (row.n, row.record_type, row.problem, row.source_digests_match)
        for row in derivatives
    ]
    assert outcomes == [
        (0, "rejected", "not_warc", None),
        (1, "rejected", "not_warc", None),
        (2, "rejected", "cut_short", None),
        (3, "rejected", "no_record_id", None),
        (5, "metadata", "not_http", None),
        (6, "metadata", None, True),
        (7, "metadata", None, True),
        (8, "metadata", "undecodable_body", True),
        (9, "metadata", None, False),
        (9, "conversion", None, False),
        *[(None, "metadata", None, True), (None, "conversion", None, True)] * 2,
    ]
    assert derivatives[-1] == derivatives[-3]
    assert (
        parse_record(bytes(derivatives[-1].record)).body.split()
        == long_text.encode().split()
    )
    assert build_derivatives(make_df(spark, [], "record binary")).collect() == []


@pytest.mark.parametrize("damaged", range(3))
@pytest.mark.parametrize("patch", [b"", bytes(20)], ids=["cut", "overwritten"])
def test_corrupt_gzip_member_does_not_affect_other_records(damaged, patch):
    sources = [
        make_response_record(generate_text(n, 200).encode(), name=str(n))
        for n in range(3)
    ]
    members = [gzip.compress(source, mtime=0) for source in sources]
    members[damaged] = members[damaged][:-30] + patch + members[damaged][-10:]
    records = list(read_archive_records(b"".join(members)))
    assert b"" in records
    assert [record for record in records if record in sources] == sources[
        :damaged
    ] + sources[damaged + 1 :]


@pytest.mark.parametrize("member_bytes", [1_000, 70_000, 10**7])
def test_reads_records_spanning_gzip_members(member_bytes):
    bodies = [generate_text(1, 40_000).encode(), b"", bytes(10**6), b"last"]
    sources = [make_response_record(body, name=str(n)) for n, body in enumerate(bodies)]
    archive = b"".join(sources)
    chunks = [
        archive[offset : offset + member_bytes]
        for offset in range(0, len(archive), member_bytes)
    ]
    assert (
        list(read_archive_records(b"".join(map(gzip.compress, chunks)) + bytes(9)))
        == sources
    )


def test_oversized_content_length_is_reported_as_truncated():
    archive = gzip.compress(b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort")
    assert [
        derive_records(record)[0].problem for record in read_archive_records(archive)
    ] == ["cut_short"]


def test_reads_stream_lazily():
    sources = [
        make_response_record(random.Random(n).randbytes(50_000), name=str(n))
        for n in range(40)
    ]
    stream = io.BytesIO(bytes(40_000).join(map(gzip.compress, sources)))
    records = read_archive_records(stream)
    assert next(records) == sources[0] and stream.tell() < 150_000
    assert list(records) == sources[1:]


@pytest.mark.parametrize("store", [None, LocalFileSystem()], ids=["whole", "streamed"])
def test_reads_archives_and_writes_derivatives_end_to_end(spark, tmp_path, store):
    sources = [
        make_response_record(f"<p>{n}\r\n\r\nWARC/1.1\r\n".encode(), name=str(n))
        for n in range(5)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a 100%.warc").write_bytes(
        sources[0] + b"stray bytes\r\n" + sources[1]
    )
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources[2:]))[:-40]
    )
    derivatives_df = build_derivatives(
        read_archives(spark, str(tmp_path / "in"), store)
    )
    write_archives(derivatives_df, str(tmp_path / "out"))

    assert derivatives_df.filter("record_type = 'rejected'").count() == 2
    written_rows = read_archives(spark, str(tmp_path / "out"), store).collect()
    expected = [
        (derivative.record,)
        for source in sources[:4]
        for derivative in derive_records(source)
    ]
    assert sort_rows((bytes(row.record),) for row in written_rows) == sort_rows(
        expected
    )
