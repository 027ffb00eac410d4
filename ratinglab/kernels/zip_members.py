"""Stream lines from zip members, holding only one decompressed chunk in memory at a time."""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

LINE_SCHEMA = "archive STRING, member STRING, line_no BIGINT, raw_line BINARY"
CHUNK_BYTES = 4 << 20

# In an archive this small, locating the central directory could seek before the start of the file.
SMALL_ARCHIVE_BYTES = 128

# Maps Hadoop URI schemes to Arrow schemes for the file systems that tasks can seek in.
SEEKABLE_SCHEMES = {
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}


def member_lines(
    batches: Iterator[pa.RecordBatch], member: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of lines from `member` in each archive, read from its `content` or `path`."""
    for entry in (row for batch in batches for row in batch.to_pylist()):
        try:
            with _open_archive(entry) as archive_file, zipfile.ZipFile(
                archive_file
            ) as archive:
                if member in archive.namelist():
                    with archive.open(member) as stream:
                        yield from _read_line_batches(
                            stream, entry["path"].rpartition("/")[2], member
                        )
        except zipfile.BadZipFile as exc:
            raise zipfile.BadZipFile(f"{entry['path']} is damaged: {exc}") from exc


def iter_line_chunks(
    stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of lines, stripping line endings (LF, CR or CRLF) and any leading UTF-8 BOM."""
    pending = [stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)]
    while chunk := stream.read(chunk_bytes):
        # A trailing CR may be the first half of a CRLF.
        split_at = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if split_at:
            yield b"".join([*pending, chunk[:split_at]]).splitlines()
            pending = []
        pending.append(chunk[split_at:])
    yield b"".join(pending).splitlines()


def _open_archive(entry: dict) -> BinaryIO:
    if "content" in entry:
        return io.BytesIO(entry["content"])
    scheme, _, location = entry["path"].partition(":")
    file_system, path = FileSystem.from_uri(
        f"{SEEKABLE_SCHEMES[scheme]}:{quote(location, '/:@')}"
    )
    archive_file = file_system.open_input_file(path)
    if archive_file.size() > SMALL_ARCHIVE_BYTES:
        return archive_file
    with archive_file:
        return io.BytesIO(archive_file.read())


def _read_line_batches(
    stream: BinaryIO, archive_name: str, member: str
) -> Iterator[pa.RecordBatch]:
    first_line_no = 1
    for lines in iter_line_chunks(stream):
        columns = {
            "archive": pa.repeat(archive_name, len(lines)),
            "member": pa.repeat(member, len(lines)),
            "line_no": np.arange(first_line_no, first_line_no + len(lines)),
            "raw_line": pa.array(lines, pa.binary()),
        }
        yield pa.record_batch(columns)
        first_line_no += len(lines)
