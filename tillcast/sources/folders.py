"""File operations using the Hadoop FileSystem API, for local, HDFS and cloud storage."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reader options that fail on corrupt or missing files, regardless of the session's settings.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A folder on the Hadoop-compatible file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._jvm = spark, spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def paths(self, pattern: str) -> DataFrame:
        """Return the ``path`` of each entry matching a glob pattern, or this path if it is a file.

        The listing stays in the JVM, so the number of Py4J calls does not depend on its size.
        """
        jvm = self._jvm
        is_file = self._fs.getFileStatus(self._path).isFile()
        statuses = (
            self._fs.listStatus(self._path) if is_file else self._matches(pattern)
        )
        collections = jvm.org.apache.commons.collections4
        file_util = jvm.org.apache.hadoop.fs.FileUtil
        paths = collections.IteratorUtils.arrayIterator(file_util.stat2Paths(statuses))
        to_string = collections.TransformerUtils.stringValueTransformer()
        path_strings = collections.CollectionUtils.collect(paths, to_string)
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        java_dataset = self._spark._jsparkSession.createDataset(path_strings, encoder)
        return DataFrame(java_dataset, self._spark).toDF("path")

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern) or ())

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {name} in {self.uri}")

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"Could not make the new folder {self.uri}")
        self._fs.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete this folder immediately if it was created by `create_temporary`."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path_class(literal_path(self.uri), pattern))

    def _child(self, name: str):
        return self._path_class(self._path, name)
