"""Manage small metadata files and directories on any file system that Spark writes to."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_dir(self) -> bool:
        return self._fs.isDirectory(self._path)

    def children(self) -> list[str]:
        if not self.exists():
            return []
        # Join the paths in the JVM, because fetching them individually takes three Py4J round trips each.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined = (
            getattr(self._spark._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}")

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Use only for temporary data that the caller has just created."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)
