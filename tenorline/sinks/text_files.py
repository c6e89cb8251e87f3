"""Write text files with exact file names in parallel from the executors."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.csv_text import to_record
from tenorline.operators.columns import quoted_col
from tenorline.task_files import drafted, open_folder, get_executor_uri


def to_csv_lines(
    df: DataFrame, position_col: str, columns: Sequence[str], header: bool = True
) -> DataFrame:
    """Serialize ``columns`` as CSV lines for ``write_text_files``. ``df`` must have a ``path`` column."""
    record = to_record(
        F.array(*(quoted_col(column).cast("string") for column in columns))
    )
    lines = df.select("path", position_col, record).toDF("path", "position", "text")
    if not header:
        return lines
    header_record = to_record(F.lit(list(columns)))
    return lines.union(
        df.select("path").distinct().select("path", F.lit(None), header_record)
    )


def write_text_files(
    pieces: DataFrame,
    folders: Sequence[str],
    replace: bool = True,
    blanks: DataFrame | None = None,
) -> None:
    """Write ``(path, position, text)`` rows to each folder, as one UTF-8 file per ``path``.

    Rows are ordered by ``position``, nulls first. Each file is streamed rather than held in memory
    and only gets its final name once complete, so tasks are safe to retry. If ``replace`` is false,
    existing files are never modified and the job fails if their content differs.
    ``blanks`` holds ``(path, text)`` placeholder content for existing files with no rows in ``pieces``.
    """
    spark = pieces.sparkSession
    uris = [get_executor_uri(spark, folder) for folder in folders]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = [open_folder(uri) for uri in uris]
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in itertools.groupby(rows, itemgetter(0)):
            is_blank, content_rows = next(itertools.groupby(file_rows, itemgetter(1)))
            file_targets = [
                target
                for target in targets
                if not is_blank or target.get_file_info(path).is_file
            ]
            _write_file(file_targets, path, map(itemgetter(2), content_rows), replace)
        yield from ()

    pieces = pieces.withColumn("is_blank", F.lit(False))
    if blanks is not None:
        pieces = pieces.unionByName(
            blanks.withColumn("is_blank", F.lit(True)), allowMissingColumns=True
        )
    (
        pieces.repartition("path")
        .sortWithinPartitions("path", "is_blank", "position")
        .select("path", "is_blank", F.col("text").cast("binary"))
        .mapInArrow(write_partition, "path string")
        .write.save(format="noop", mode="append")
    )


def _write_file(
    targets: Sequence[fs.SubTreeFileSystem],
    path: str,
    chunks: Iterable[bytes],
    replace: bool,
) -> None:
    with ExitStack() as stack:
        streams = [
            stack.enter_context(drafted(target, path, replace)) for target in targets
        ]
        for chunk in chunks:
            for stream in streams:
                stream.write(chunk)
