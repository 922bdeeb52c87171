"""List, read and write whole files inside Spark tasks, for use with `mapInArrow`.

Spark's built-in file sources cannot set output file names, and they skip empty files and names starting
with `_` on read. The landing zone needs support for all three.
"""

import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File names come from data. Percent-encode characters that would allow path traversal, break a Hadoop path or hide
# a file from Spark's readers. Names over the file system's length limit are split across nested directories.
_UNSAFE_CHARS = re.compile(r"[%:\x00]|^[._]")
_CONTINUATION_MARKER = "%+/"
_ESCAPES = {
    _CONTINUATION_MARKER: "",
    "%3A": ":",
    "%00": "\x00",
    "%2E": ".",
    "%5F": "_",
    "%25": "%",
}

_MAX_NAME_BYTES = 255
_SEGMENT_LENGTH = 60

_PENDING_PREFIX = ".pending-"
_BATCH_BYTES = 32 << 20
_BATCH_FILES = 10_000

LISTING_SCHEMA = (
    "file_path string, stored_path string, size_bytes long, modified_ns long"
)


def _escape(name: str) -> str:
    return _UNSAFE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _encode_name(name: str) -> str:
    if len(_escape(name).encode()) <= _MAX_NAME_BYTES:
        return _escape(name)
    # Split from the end to keep the file extension intact.
    segment_ends = reversed(range(len(name), 0, -_SEGMENT_LENGTH))
    return _CONTINUATION_MARKER.join(
        _escape(name[max(end - _SEGMENT_LENGTH, 0) : end]) for end in segment_ends
    )


def _encode(path: str) -> str:
    return "/".join(map(_encode_name, path.split("/")))


def _decode(path: str) -> str:
    return re.sub(
        "|".join(map(re.escape, _ESCAPES)), lambda match: _ESCAPES[match[0]], path
    )


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))


def entries(
    root: str, folder: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the root-relative stored path and file info of each entry in `folder`, skipping incomplete writes."""
    file_system, base_path = open_root(root)
    selector = fs.FileSelector(
        f"{base_path}/{folder}", allow_not_found=True, recursive=recursive
    )
    for info in file_system.get_file_info(selector):
        if not info.base_name.startswith(_PENDING_PREFIX):
            yield info.path[len(base_path) :].lstrip("/"), info


def list_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files for each `(folder, recursive)` row as `LISTING_SCHEMA` rows. Other tools store names unencoded."""
    files = (
        {
            "file_path": _decode(path),
            "stored_path": path,
            "size_bytes": info.size,
            "modified_ns": info.mtime_ns,
        }
        for batch in batches
        for row in batch.to_pylist()
        for path, info in entries(root, row["folder"], row["recursive"])
        if info.is_file
    )
    while chunk := list(islice(files, _BATCH_FILES)):
        yield pa.RecordBatch.from_pylist(chunk)


def _read_content(
    file_system: fs.FileSystem, path: str, entry: dict, skip_changed: bool
) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            body = stream.read()
    except FileNotFoundError:
        if skip_changed:
            return None
        raise
    if skip_changed:
        current_info = file_system.get_file_info(path)
        return (
            body
            if (current_info.size, current_info.mtime_ns)
            == (entry["size_bytes"], entry["modified_ns"])
            else None
        )
    return body


def read_files(
    root: str, skip_changed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the file for each `LISTING_SCHEMA` row and yield `(file_path, body)` batches of bounded size.

    If `skip_changed` is set, skip files that were modified or deleted after they were listed.
    """
    file_system, base_path = open_root(root)
    files, buffered_bytes = [], 0
    for entry in (row for batch in batches for row in batch.to_pylist()):
        body = _read_content(
            file_system, f"{base_path}/{entry['stored_path']}", entry, skip_changed
        )
        if body is not None:
            files.append({"file_path": entry["file_path"], "body": body})
            buffered_bytes += len(body)
        if buffered_bytes >= _BATCH_BYTES or len(files) >= _BATCH_FILES:
            yield pa.RecordBatch.from_pylist(files)
            files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each `body` with a non-null `file_path`, and yield all rows without the `body` column.

    Each file is written to a temporary path and renamed when complete, so task failures and retries are safe.
    """
    file_system, base_path = open_root(root)
    created_dirs = set()
    for batch in batches:
        for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            if path is None:
                continue
            target_path = f"{base_path}/{_encode(path)}"
            parent_dir = posixpath.dirname(target_path)
            if parent_dir not in created_dirs:
                file_system.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            temp_path = f"{parent_dir}/{_PENDING_PREFIX}{uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, target_path)
        yield batch.drop_columns("body")
