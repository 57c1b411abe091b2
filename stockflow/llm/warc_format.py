"""Serialisation of Zstandard-compressed WARC files: a dictionary frame, then one frame per WARC 1.1 record."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# The magic number of the skippable frame that holds an archive's dictionary.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or corrupted."""


class Record(NamedTuple):
    """A WARC record's header fields and content block. Parsed records have lower-case field names."""

    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
        return (
            "\r\n".join(lines).encode()
            + _HEADER_TERMINATOR
            + self.block
            + _HEADER_TERMINATOR
        )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def read_records(archive: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream records from the start of an archive or from the frame at ``offset``, raising on corrupt data."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(archive))
    if offset is not None:
        archive.seek(offset)
    buffer = b""
    while buffer := buffer or archive.read(io.DEFAULT_BUFFER_SIZE):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := archive.read(io.DEFAULT_BUFFER_SIZE)):
                raise CorruptArchiveError("the archive ends inside a record")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        if data := b"".join(parts):
            yield _parse_record(data)


def split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers (keyed by lower-case name) and body, skipping the start line."""
    header, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(data: bytes) -> Record:
    fields, body = split_message(data)
    length = int(fields.get("content-length", 0))
    if not data.startswith(b"WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise CorruptArchiveError("a frame does not hold exactly one WARC record")
    return Record(fields, body[:length])


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    if archive.read(4) != _DICTIONARY_MAGIC:
        archive.seek(0)
        return None
    dictionary = archive.read(int.from_bytes(archive.read(4), "little"))
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdCompressionDict(dictionary)
