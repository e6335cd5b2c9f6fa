"""Executor-side file access for cases Spark's readers do not support: reading only a footer, or a hidden file.

Tasks use Arrow's file systems, which support local and mounted directories, HDFS and the common object stores.
"""

import re
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

_URI = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path, which is not percent-encoded."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    fs, root = _get_file_system(_ARROW_SCHEMES.get(scheme, scheme), authority)
    return fs, root.rstrip("/") + path


def path_of(uri: str) -> str:
    """Strip the scheme and authority from a fully qualified Hadoop path."""
    return _URI.fullmatch(uri)[3]


def tasks_can_open(uri: str) -> bool:
    """Return whether Arrow can also find this existing file, given its scheme and the available credentials."""
    try:
        fs, path = resolve_uri(uri)
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")
