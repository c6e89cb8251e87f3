"""Replace a published CSV dataset at multiple destinations with part files staged by Spark."""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tenorline.task_files import drafted, open_folder, get_executor_uri

# Captures a part file's directory and task number, plus the counter Spark adds when a task writes multiple files.
_PART_FILE_PATTERN = r"(.*/part-\d+)(?:-.*[-.]c(?:000|(\d+))|\.\d+)?\.csv"


def install_parts(
    spark: SparkSession,
    staged: str,
    targets: Sequence[str],
    blanks: Mapping[str, bytes],
) -> None:
    """Copy the part files in ``staged`` to every target, for each subdirectory listed in ``blanks``.

    Tasks first copy every file to a hidden temporary path, so the existing parts stay readable if a copy
    fails. The copies are then renamed to their stable names. Files from earlier runs are never deleted:
    a stale part with no replacement is overwritten with its subdirectory's empty-file content from ``blanks``.
    """
    source_uri = get_executor_uri(spark, staged)
    target_uris = [get_executor_uri(spark, target) for target in targets]
    run_id = uuid.uuid4().hex
    final_names = {
        path: _stable_part_name(path)
        for folder in blanks
        for path in _parts(open_folder(source_uri), folder)
    }

    def get_temp_path(name: str) -> str:
        return posixpath.join(
            posixpath.dirname(name), f".{posixpath.basename(name)}.{run_id}"
        )

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, path, name in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_folder(source_uri).open_input_file(path) as src, drafted(
                open_folder(uri), get_temp_path(name)
            ) as dst:
                shutil.copyfileobj(src, dst, 1 << 22)
        yield from ()

    filesystems = {uri: open_folder(uri) for uri in target_uris}
    copy_tasks = [
        {"uri": uri, "path": path, "name": name}
        for uri in filesystems
        for path, name in final_names.items()
    ]
    try:
        if copy_tasks:
            tasks_df = spark.createDataFrame(pa.Table.from_pylist(copy_tasks))
            tasks_df.mapInArrow(copy_parts, "path string").write.save(
                format="noop", mode="append"
            )
    except Exception:
        for task in copy_tasks:
            with suppress(OSError):
                filesystems[task["uri"]].delete_file(get_temp_path(task["name"]))
        raise
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda task: filesystems[task["uri"]].move(
                    get_temp_path(task["name"]), task["name"]
                ),
                copy_tasks,
            )
        )
    for target_fs in filesystems.values():
        for folder, empty_content in blanks.items():
            for stale_path in set(_parts(target_fs, folder)).difference(
                final_names.values()
            ):
                with drafted(target_fs, stale_path) as dst:
                    dst.write(empty_content)


def _parts(root: fs.FileSystem, folder: str) -> list[str]:
    entries = root.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return [
        entry.path
        for entry in entries
        if entry.is_file and re.fullmatch(_PART_FILE_PATTERN, entry.path)
    ]


def _stable_part_name(path: str) -> str:
    return ".".join(
        [*filter(None, re.fullmatch(_PART_FILE_PATTERN, path).groups()), "csv"]
    )
