"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_LENGTH = re.compile(r"[0-9]{1,10}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = zlib.MAX_WBITS | 16
_READ_BUFFER_BYTES = 1 << 14
# Guard against decompression bombs. A body over this limit is reported, not converted.
_MAX_INFLATED_BYTES = 1 << 28


class MalformedMessage(ValueError):
    """Raised when data does not match its headers. The message is a short error code."""


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered headers including duplicates, and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def _parse_message(data: bytes, protocol: str) -> Message:
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(f"{protocol}/".encode()):
        raise MalformedMessage(f"not_{protocol.lower()}")
    try:
        header_text = data[: separator.start()].decode()
    except UnicodeDecodeError:
        header_text = data[: separator.start()].decode("latin-1")
    first_line, *lines = (
        _HEADER_FOLD.sub(" ", header_text).replace("\r", "").split("\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, _, value in fields]
    return Message(first_line, headers, data[separator.end() :])


def _content_length(record: Message) -> int:
    declared = record.fields().get("content-length", "")
    if not _LENGTH.fullmatch(declared):
        raise MalformedMessage("no_length")
    return int(declared)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming the body to the declared Content-Length."""
    record = _parse_message(data, "WARC")
    if len(record.body) < (length := _content_length(record)):
        raise MalformedMessage("cut_short")
    return record._replace(body=record.body[:length])


def format_record(headers: Sequence[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, adding the Content-Length header."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers)
    header_text = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def _read_block_chunks(archive: BinaryIO, length: int) -> Iterator[bytes]:
    """Read in chunks so that an incorrect length cannot allocate more than the archive holds."""
    while chunk := archive.read(min(length, _READ_BUFFER_BYTES)):
        length -= len(chunk)
        yield chunk


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records. Unparseable bytes are yielded separately, not dropped."""
    lines = []
    for line in archive:
        if line.startswith(b"WARC/") and lines:
            yield b"".join(lines)
            lines = []
        if lines or line.strip():
            lines.append(line)
        if lines and not line.strip():
            header_bytes, lines = b"".join(lines), []
            try:
                length = _content_length(_parse_message(header_bytes, "WARC"))
                yield b"".join(
                    [header_bytes, *_read_block_chunks(archive, length), b"\r\n\r\n"]
                )
            except MalformedMessage:
                yield header_bytes
    if lines:
        yield b"".join(lines)


class _GzipMemberReader(io.RawIOBase):
    """Read gzip members as one stream. Unlike ``gzip.open``, track the current member's offset."""

    def __init__(self, file: BinaryIO):
        self._file, self._unread = file, b""
        self._begin_member()

    def _begin_member(self) -> None:
        self.member_start = self._file.tell() - len(self._unread)
        self._inflater = zlib.decompressobj(_GZIP_FRAMING)

    def _skip_padding(self) -> bool:
        """Skip the zero padding after a member and return whether more data follows."""
        self._unread = self._unread.lstrip(b"\0")
        while not self._unread and (chunk := self._file.read(_READ_BUFFER_BYTES)):
            self._unread = chunk.lstrip(b"\0")
        return bool(self._unread)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._inflater.eof:
                if not self._skip_padding():
                    break
                self._begin_member()
            inflater = self._inflater
            chunk = self._unread or self._file.read(_READ_BUFFER_BYTES)
            data = inflater.decompress(chunk, len(buffer))
            if not (chunk or data or inflater.eof):
                raise EOFError("The file ends inside a gzip member")
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        buffer[: len(data)] = data
        return len(data)


def _seek_member(file: BinaryIO, offset: int) -> bool:
    """Seek to the first gzip member at or after ``offset`` and return whether one was found."""
    file.seek(offset)
    window = b""
    while chunk := file.read(_READ_BUFFER_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            file.seek(file.tell() - len(window) + magic_index)
            return True
    return False


def read_archive_records(archive: bytes | BinaryIO) -> Iterator[bytes]:
    """Yield an archive's records. On a corrupt gzip member, yield an empty record and continue."""
    file = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        file.seek(0)
        yield from split_records(file)
        return
    offset = 0
    while _seek_member(file, offset):
        reader = _GzipMemberReader(file)
        try:
            yield from split_records(io.BufferedReader(reader))
            return
        except (EOFError, zlib.error):
            yield b""
            offset = reader.member_start + 1


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32 SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared: str | None, data: bytes) -> bool | None:
    """Verify a prefixed hex, Base32 or Base64 digest. Return None if missing or unsupported."""
    label, _, value = (declared or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    value = value.rstrip("=")
    return (
        value.lower() == actual.hex()
        or value.upper() == base64.b32encode(actual).decode().rstrip("=")
        or value == base64.b64encode(actual).decode().rstrip("=")
    )


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body."""
    return _parse_message(block, "HTTP")


def decode_chunked_body(response: Message) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk the body but keep the header."""
    body, position, chunks = response.body, 0, []
    if "chunked" not in response.fields().get("transfer-encoding", "").lower():
        return body
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedMessage("unknown_content_encoding")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        inflater = zlib.decompressobj(wbits)
        try:
            content = inflater.decompress(payload, _MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if inflater.eof:
            return content
    raise MalformedMessage("undecodable_body")


def decode_body_text(response: Message) -> str:
    """Decode the body using the charset from its BOM, header or markup, falling back to UTF-8."""
    fields = response.fields()
    content = _decompress(
        decode_chunked_body(response), fields.get("content-encoding", "").lower()
    )
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declarations = map(
        _CHARSET.search, (fields.get("content-type", "").encode(), content[:1024])
    )
    for charset in bom_charsets or (
        match[1].decode() for match in declarations if match
    ):
        try:
            # Some codecs produce lone surrogates, which cannot be encoded as UTF-8.
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")
