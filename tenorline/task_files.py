"""Executor-side file I/O for the many small, fixed-name files that feeds exchange.

Spark's built-in writers generate their own file names, use one header for all files and commit every
folder from the driver. Its readers index all files on the driver and skip empty ones. Tasks therefore
list, read and write these files directly through Arrow file systems (mounts, HDFS, S3, GCS and Azure).
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tenorline.paths import SharedPath


def get_executor_uri(spark: SparkSession, folder: str) -> str:
    """Return a URI for ``folder`` that every executor can open with Arrow."""
    scheme, _, rest = SharedPath(spark, folder).uri.partition(":")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at ``uri``."""
    file_system, root = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(root, file_system)


@contextmanager
def drafted(
    target: fs.SubTreeFileSystem, path: str, replace: bool = True
) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file that is renamed to ``path`` on success and deleted on failure."""
    parent = posixpath.dirname(path)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.draft")
    target.base_fs.create_dir(target.base_path + parent)
    stream = target.open_output_stream(temp_path, compression=None, buffer_size=1 << 16)
    with ExitStack() as cleanup:
        cleanup.callback(target.delete_file, temp_path)
        with stream:
            yield stream
        if replace or not target.get_file_info(path).is_file:
            target.move(temp_path, path)
            cleanup.pop_all()
        elif not _has_same_content(target, temp_path, path):
            raise FileExistsError(f"{path} already exists with other content")


def _has_same_content(target: fs.FileSystem, left_path: str, right_path: str) -> bool:
    with target.open_input_file(left_path) as left_file, target.open_input_file(
        right_path
    ) as right_file:
        while (chunk := left_file.read(1 << 20)) == right_file.read(1 << 20):
            if not chunk:
                return True
    return False
