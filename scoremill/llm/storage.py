"""Shared storage access for Python tasks, which cannot use Spark's own filesystems."""

import os
from urllib.parse import urlparse

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI (file, hdfs, s3, gs) to an Arrow filesystem and a path within it."""
    scheme = urlparse(location).scheme
    if scheme in ("", "file"):
        path = location.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri("s3" + location[3:] if scheme == "s3a" else location)
