"""Folder operations on any file system Spark can access, using the Hadoop FileSystem API."""

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder identified by a path or URL. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def url(self) -> str:
        """Return the fully qualified URI, for tools that do not know Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def entries(self) -> DataFrame:
        """Return the `path` of each direct child. Unlike `subfolders`, this suits folders that grow with the data."""
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Join and split to convert all paths to strings in a constant number of Py4J calls.
        joined = _to_scala_seq(self.spark, paths).addString(
            jvm.scala.collection.mutable.StringBuilder(), "\0"
        )
        return _paths_to_df(
            self.spark, jvm.java.util.regex.Pattern.compile("\0").split(joined)
        ).filter("path != ''")

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path)
            if entry.isDirectory()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name` if it does not already exist."""
        self._files.createNewFile(self._path_of(self._path, name))

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_of(self._path, f"{name}.draft")
        target_path = self._path_of(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"Could not create {target_path}")


class NewFolder(Folder):
    """An output folder for the current run, which must not exist yet. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df` as a URL, including empty files that the scan skips."""
    return _paths_to_df(df.sparkSession, df._jdf.inputFiles())


def _paths_to_df(spark: SparkSession, paths: JavaArray) -> DataFrame:
    """Convert a Java array of paths to a DataFrame without copying them out of the JVM."""
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(_to_scala_seq(spark, paths), encoder).toDF(),
        spark,
    ).toDF("path")


def _to_scala_seq(spark: SparkSession, array: JavaArray) -> JavaObject:
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)
