"""Writes and parses WARC 1.1 records (ISO 28500), with one gzip member per record."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["record_type", "record_id", "url", "warc_date", "payload_digest"], "string"
    )
    | dict.fromkeys(["payload_bytes", "page_id", "refers_to"], "int64")
    | {"payload": "binary", "file": "string", "offset": "int64", "length": "int64"}
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_WBITS = 31
READ_CHUNK_BYTES = 1 << 16


def write_records(
    stream: pa.NativeFile, pages: Iterable[dict], gzip_level: int
) -> tuple[int, int]:
    """Write one record per page, and return the number of records and bytes written.

    A page with an ``original`` is written as a revisit unless it is the first row with the
    original's ``capture`` key. Rows with the same key must be adjacent.
    """
    n_records = n_bytes = occurrence = 0
    prev_capture = None
    for page in pages:
        occurrence = occurrence + 1 if page["capture"] == prev_capture else 0
        prev_capture = page["capture"]
        n_records += 1
        n_bytes += stream.write(
            zlib.compress(_serialize_record(page, occurrence), gzip_level, GZIP_WBITS)
        )
    return n_records, n_bytes


def members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(READ_CHUNK_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            length += len(buffer)
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def parse_record(record: bytes, with_payload: bool) -> tuple | None:
    """Return the leading ``RECORD_SCHEMA`` fields of a response or revisit, otherwise None.

    A response's payload is verified against its declared SHA-256. A revisit reports the digest and
    size of the payload it refers to; a digest from another algorithm keeps its prefix.
    """
    headers, body = _split_headers(record)
    if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    declared_digest = headers.get("warc-payload-digest", "")
    digest = declared_digest.removeprefix("sha256:") or None
    size = http_headers.get("content-length")
    if record_type == "response":
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if (
            re.fullmatch("sha256:[0-9a-f]{64}", declared_digest)
            and declared_digest != f"sha256:{digest}"
        ):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    str_fields = map(headers.get, ("warc-record-id", "warc-target-uri", "warc-date"))
    int_fields = size, headers.get("page-id"), headers.get("refers-to-page-id")
    int_fields = (None if value is None else int(value) for value in int_fields)
    return (
        record_type,
        *str_fields,
        digest,
        *int_fields,
        payload if with_payload and record_type == "response" else None,
    )


def _serialize_record(page: dict, occurrence: int) -> bytes:
    original = page["original"]
    block = HTTP_HEADER_TEMPLATE % len(page["payload"])
    is_revisit = original is not None and (
        occurrence > 0 or original["capture"] != page["capture"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["capture"], occurrence),
        "WARC-Date": page["warc_date"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["capture"], 0),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["warc_date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += page["payload"]
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block)


def _make_record_id(capture_key: str, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_key}/{occurrence}').urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body
