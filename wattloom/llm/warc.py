"""Derive a metadata record and a plain-text record from each response in a web archive.

Both reference the source response by record ID, target URI and date. The metadata retains all WARC
and HTTP headers of the source, and source digests are copied and verified. New record IDs are
deterministic, so a retried task writes the same bytes. No step requires a shuffle.
"""

import io
import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, octet_length, substring

from wattloom.llm.batches import batched_udf
from wattloom.llm.markup import parse_page
from wattloom.llm.warc_records import (
    MalformedMessage,
    Message,
    read_archive_records,
    decode_body_text,
    digest_matches,
    compute_digest,
    format_record,
    parse_record,
    parse_response,
    decode_chunked_body,
)

_DERIVATIVES = (
    "array<struct<record_type string, record_id string, refers_to string, target_uri string, "
    "block_digest string, source_payload_digest string, source_digests_match boolean, "
    "problem string, record binary>>"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BYTES_PER_BATCH = 1 << 22


class Derivative(NamedTuple):
    """A derived record with its main headers, or the reason a source record was rejected."""

    record_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    source_digests_match: bool | None = None
    problem: str | None = None
    record: bytes | None = None


class _ParsedResponse:
    """A parsed response record. ``text`` is None unless page text could be extracted."""

    def __init__(self, source: Message):
        self.fields = source.fields()
        self.text = self.problem = None
        self.payload_digest = self.fields.get("warc-payload-digest")
        self.description = {
            "warc_version": source.first_line,
            "warc_headers": source.headers,
        }
        self._matches = [
            digest_matches(self.fields.get("warc-block-digest"), source.body)
        ]
        try:
            self._read(parse_response(source.body))
        except MalformedMessage as exc:
            self.problem = str(exc)
        digest_results = [match for match in self._matches if match is not None]
        self.digests_match = all(digest_results) if digest_results else None

    def _read(self, response: Message) -> None:
        payload = decode_chunked_body(response)
        declared = self.payload_digest
        # Crawlers differ on whether the payload digest includes the chunked encoding framing.
        is_valid = digest_matches(declared, payload) or digest_matches(
            declared, response.body
        )
        self._matches.append(is_valid)
        self.payload_digest = declared or compute_digest(payload)
        self.description |= {
            "http_status_line": response.first_line,
            "http_headers": response.headers,
            "payload_digest": self.payload_digest,
            "payload_length": len(payload),
        }
        content_type = response.fields().get("content-type") or self.fields.get(
            "warc-identified-payload-type", ""
        )
        media_type = content_type.partition(";")[0].strip().lower()
        if not response.first_line.partition(" ")[2].startswith("2"):
            return
        if media_type in _HTML_TYPES:
            page = parse_page(decode_body_text(response))
            self.description |= {
                "title": page.title,
                "metas": page.metas,
                "links": page.links,
            }
            self.text = "\n".join(block.text for block in page.blocks)
        elif media_type == "text/plain":
            self.text = decode_body_text(response)

    def derivative(
        self, kind: str, content_type: str, block: bytes, *extra: tuple
    ) -> Derivative:
        source_id = self.fields["warc-record-id"]
        date = self.fields.get("warc-date")
        target_uri = self.fields.get("warc-target-uri", "").strip("<>") or None
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{kind}').urn}>"
        digest = compute_digest(block)
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", source_id),
            *extra,
            ("WARC-Block-Digest", digest),
            ("Source-Block-Digest", self.fields.get("warc-block-digest")),
            ("Source-Payload-Digest", self.payload_digest),
            ("Content-Type", content_type),
        ]
        record = format_record(
            [header for header in headers if header[1] is not None], block
        )
        source_info = self.payload_digest, self.digests_match, self.problem
        return Derivative(
            kind, record_id, source_id, target_uri, digest, *source_info, record
        )


def derive_records(record: bytes) -> list[Derivative]:
    """Return the derivatives of one WARC record, metadata first."""
    try:
        source = parse_record(record)
    except MalformedMessage as exc:
        return [Derivative("rejected", problem=str(exc))]
    fields = source.fields()
    if fields.get("warc-type") != "response":
        return []
    if not fields.get("warc-record-id"):
        return [Derivative("rejected", problem="no_record_id")]

    response = _ParsedResponse(source)
    conversions = []
    if response.text is not None:
        text = response.text.encode()
        conversions.append(
            response.derivative("conversion", "text/plain; charset=utf-8", text)
        )
    extra_headers = [
        ("WARC-Concurrent-To", conversion.record_id) for conversion in conversions
    ]
    metadata_json = json.dumps(response.description).encode()
    metadata = response.derivative(
        "metadata", "application/json", metadata_json, *extra_headers
    )
    return [metadata, *conversions]


def build_derivatives(records: DataFrame, keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Return one row per derivative of the binary ``record`` column, with ``keep_cols`` first.

    Every response produces a JSON ``metadata`` record. A successful HTML or plain-text response
    also produces a ``conversion`` record with all its visible text, even if that is empty. Other
    record types are skipped. A digest mismatch does not prevent conversion; it is reported in
    ``source_digests_match``. An unreadable body produces only metadata, with ``problem`` set.

    A null, empty or malformed record produces one ``rejected`` row. Duplicate records produce
    identical derivatives. Other columns are ignored, and empty input returns an empty result.
    """
    derive_udf = batched_udf(
        lambda batch: [derive_records(record or b"") for record in batch.to_pylist()],
        _DERIVATIVES,
    )
    return records.select(*keep_cols, inline(derive_udf(col("record"))))


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Batch records by total bytes, since record sizes vary widely."""
    batch, size = [], 0
    for record in records:
        batch.append(record)
        if (size := size + len(record)) >= _BYTES_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _stream_records(fs: FileSystem, uri: str) -> Iterator[bytes]:
    """Stream a file's records. Arrow paths omit the scheme and HDFS NameNode but keep buckets."""
    prefix = r"^\w+://[^/]*" if fs.type_name == "hdfs" else r"^\w+:(//)?"
    input_file = fs.open_input_file(re.sub(prefix, "", uri))
    with io.BufferedReader(input_file, _BYTES_PER_BATCH) as file:
        yield from read_archive_records(file)


def read_archives(
    spark: SparkSession, path: str, fs: FileSystem | None = None
) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its file ``path``.

    Spark's built-in reader loads each file whole into a task, up to 2 GB. For large files, pass
    their Arrow file system as ``fs`` so that tasks stream them a few megabytes at a time.
    A corrupt or truncated gzip member yields an empty record; later members are still read.
    """

    def iter_records(file: dict) -> Iterator[bytes]:
        return (
            _stream_records(fs, file["path"])
            if fs
            else read_archive_records(file["content"])
        )

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for records in _batch_records(iter_records(file)):
                yield pa.record_batch(
                    {"path": [file["path"]] * len(records), "record": records}
                )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    input_cols = ["path"] if fs else ["path", "content"]
    return files.select(input_cols).mapInArrow(
        split_archives, "path string, record binary"
    )


def write_archives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new path, partitioned by ``record_type``."""
    # The text writer passes bytes through unchanged and appends each record's final CRLF.
    unterminated = substring("record", lit(1), octet_length("record") - 2).cast(
        "string"
    )
    records = derivatives.filter("record IS NOT NULL").select(
        "record_type", unterminated
    )
    records.write.partitionBy("record_type").text(
        path, compression="gzip", lineSep="\r\n"
    )
