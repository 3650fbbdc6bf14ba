"""File I/O helpers for tasks that read from and write to the cluster's shared storage."""

import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType


def write_file_atomically[T](uri: str, write_fn: Callable[[pa.NativeFile], T]) -> T:
    """Call ``write_fn`` on a hidden temporary file, then move the completed file to ``uri``.

    A failed task leaves no partial file at the destination. All attempts of a task must write
    the same bytes, because the output of the first attempt to finish is kept.
    """
    file_system, path = resolve_uri(uri)
    directory, _, file_name = path.rpartition("/")
    temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        result = write_fn(stream)
    if file_system.get_file_info(path).type == FileType.NotFound:
        file_system.move(temp_path, path)
    else:
        file_system.delete_file(temp_path)
    return result


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path.

    Hadoop leaves paths unescaped and uses the ``s3a`` scheme for S3, so both are converted.
    """
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
