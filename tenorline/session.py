"""SparkSession setup and helpers for caching and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tenorline.paths import SharedPath

PARSE_TASKS = "spark.tenorline.parseTasks"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small shuffle partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording the call site of every column expression would triple the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run dozens of short steps that reuse most of their generated code, including across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. All jobs also work with a user-supplied session."""
    builder = SparkSession.builder.appName("tenorline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenorline-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Scratch:
    """Context manager for temporary Parquet tables on shared storage, which are deleted on exit.

    Unlike cached data, these tables survive executor loss and give downstream steps accurate size statistics.
    """

    def __init__(self) -> None:
        self._folders: list[SharedPath] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        while self._folders:
            self._folders.pop().remove()

    def folder(self, spark: SparkSession) -> SharedPath:
        folder = SharedPath(spark, new_shared_folder(spark, "scratch"))
        self._folders.append(folder)
        return folder

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the result."""
        spark = rows.sparkSession
        folder = self.folder(spark)
        rows.write.parquet(str(folder))
        folder.remove_on_exit()
        return spark.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table kept until the application exits. Use for results a job returns."""
    return Scratch().table(rows)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_for_parsing(documents_df: DataFrame, id_col: str) -> DataFrame:
    """Repartition raw pages or files by a unique ID column into ``PARSE_TASKS`` partitions, if configured.

    Raw text compresses so well that a table with few row groups would be parsed by only one or two tasks.
    Large tables already have enough input splits and are faster without this shuffle.
    """
    num_tasks = documents_df.sparkSession.conf.get(PARSE_TASKS, None)
    return (
        documents_df.repartition(int(num_tasks), id_col) if num_tasks else documents_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(min(len(actions), 16)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
