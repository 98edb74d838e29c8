"""Convert between chunk rows and WARC 1.1 records, holding one chunk in memory at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

GZIP_LEVEL = 1
MAX_HEADER_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_RECORD_END = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is corrupt or chunks do not match their record's length or digest."""


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _escape_uri(text: str | None, template: str = "{}") -> str | None:
    """Percent-encode a URI so that it is safe to use in a header line."""
    return None if text is None else template.format(quote(text, _URI_SAFE_CHARS))


def _serialize_record(rows: Iterator[dict]) -> Iterator[bytes]:
    record = next(rows)
    is_revisit = record["record_type"] == "revisit"
    size = record["payload_bytes"]
    content_type = " ".join((record["content_type"] or "").split()) or None
    http = _format_header(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": size}
    )
    yield _format_header(
        "WARC/1.1",
        {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _escape_uri(record["record_id"], "<{}>"),
            "WARC-Date": _escape_uri(record["date"]),
            "WARC-Target-URI": _escape_uri(record["url"]),
            "WARC-Payload-Digest": _format_digest(record["payload_digest"]),
            "WARC-Refers-To": _escape_uri(record["refers_to"], "<{}>"),
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            "Page-ID": record["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (0 if is_revisit else size),
        },
    )
    yield http
    if not is_revisit:
        digest = hashlib.sha1()
        for row in chain([record], rows):
            digest.update(row["chunk"])
            size -= len(row["chunk"])
            yield row["chunk"]
        if size or record["payload_digest"] not in (None, digest.hexdigest()):
            raise WarcError(
                f"The chunks of {record['record_id']} do not add up to its payload"
            )
    yield _RECORD_END


def write_record(file: BinaryIO, rows: Iterator[dict]) -> None:
    """Append one record, given as ordered chunk rows, as a separate gzip member."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=31)
    for part in _serialize_record(rows):
        file.write(compressor.compress(part))
    file.write(compressor.flush())


def _format_digest(digest: str | None) -> str | None:
    return digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _parse_digest(header_value: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to lowercase hex; return None if not SHA-1."""
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _read_fields(file: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to an empty line or ``max_bytes``.

    Returns the fields, keyed by lowercase name, and the number of bytes read.
    """
    fields, bytes_read, name = {}, 0, ""
    while line := file.readline(min(max_bytes, MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if bytes_read >= MAX_HEADER_BYTES:
        raise WarcError("A header has no end")
    return fields, bytes_read


def _read_record(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_fields(file, MAX_HEADER_BYTES)
    remaining = _parse_int(fields.get("content-length"))
    headers = fields
    if remaining is None or remaining < 0:
        raise WarcError("A record has no length")
    if fields.get("content-type", "").startswith("application/http"):
        headers, bytes_read = _read_fields(file, remaining)
        remaining -= bytes_read
    is_revisit = fields.get("warc-type") == "revisit"
    uris = {
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    record = {
        **{
            column: fields[name].strip("<>")
            for column, name in uris.items()
            if name in fields
        },
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("page-id")),
        "date": fields.get("warc-date"),
        "content_type": headers.get("content-type"),
        "payload_bytes": (
            _parse_int(headers.get("content-length")) if is_revisit else remaining
        ),
        "payload_digest": _parse_digest(fields.get("warc-payload-digest", "")),
    }
    digest, total = hashlib.sha1(), remaining
    for chunk_no in count():
        chunk = file.read(min(remaining, chunk_bytes))
        if len(chunk) < min(remaining, chunk_bytes):
            raise WarcError("A record is cut off")
        digest.update(chunk)
        remaining -= len(chunk)
        if not remaining and file.read(len(_RECORD_END)) != _RECORD_END:
            raise WarcError("A record does not end where its length says")
        progress = {
            "bytes_so_far": total - remaining,
            "digest_so_far": digest.hexdigest(),
        }
        yield record | progress | {
            "chunk_no": chunk_no,
            "chunk": chunk,
            "is_last": not remaining,
        }
        if not remaining:
            return


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of all records in an uncompressed stream."""
    while line := file.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(file, chunk_bytes)
        elif line.strip():
            raise WarcError("A record does not start with a version line")
