"""Source for a directory that stores each raw table as `<name>.parquet`, either a single file or a directory of files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from galley.folders import Folder
from galley.operators.skew import spread
from galley.schemas import TableSpec
from galley.session import estimated_bytes
from galley.sources.interfaces import NO_FILE_AGE_LIMIT_OPTIONS, FILES_PER_BATCH


class ParquetFolder:
    """Reads raw tables with their declared schemas. `names` maps a table to another file, such as an older snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.names = names or {}

    def location(self, spec: TableSpec) -> str:
        return f"{self.path}/{self._file_name(spec)}"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.location(spec))

    def read_stream(
        self, spec: TableSpec, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream. With no limit, each micro-batch processes all available files."""
        limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        # A file stream rejects a single-file path, but accepts a glob that matches one file or even none.
        if not Folder(self.spark, self.path).has(self._file_name(spec)):
            raise FileNotFoundError(f"There is no table at {self.location(spec)}")
        path_glob = self.location(spec).removesuffix("parquet") + "{parquet}"
        return (
            self.spark.readStream.schema(spec.ddl)
            .options(**limit_options, **NO_FILE_AGE_LIMIT_OPTIONS)
            .parquet(path_glob)
        )

    def spread(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Repartition a batch or stream of the table's rows across all cores if the table is too small to use them all."""
        return spread(
            df, spec.key, estimated_bytes(self.read(spec)) if df.isStreaming else None
        )

    def _file_name(self, spec: TableSpec) -> str:
        return f"{self.names.get(spec.name, spec.name)}.parquet"
