"""Parquet tables, grouped into layers and registered in the Spark catalog."""

from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from galley.folders import Folder, NewFolder
from galley.operators.merge import (
    null_safe_semi_join,
    require_unique,
    null_safe_anti_join,
    upsert_with_schema_evolution,
)
from galley.schemas import TableSpec
from galley.session import limit_listing_parallelism, materialize, scratch_folder
from galley.sources.interfaces import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    FILES_PER_BATCH,
    LoadMode,
)
from galley.sources.versions import VersionedFolder, version_number

# In a partition folder, this marker soft-deletes the partition. At the table root, it signals that markers may exist.
_RETIRED = "_retired"


class SchemaMismatchError(ValueError):
    """Raised when incoming rows do not match the table's schema."""


class WriterConflictError(ValueError):
    """Raised on a write to a table owned by another job, which would lose or duplicate rows."""


class _TableFiles(NamedTuple):
    location: str
    schema: StructType
    partition_by: Sequence[str]
    streamed_from: str | None


class Table:
    """A table defined entirely by its files, so a job can resume in a session with an empty catalog."""

    def __init__(self, layer: "Layer", name: str):
        self.spark = layer.spark
        self.layer = layer
        self.name = name
        self.catalog_name = f"{layer.database}.{name}"
        self.folder = VersionedFolder(self.spark, f"{layer.path}/{name}", layer.made)
        self.stream_checkpoint = f"{self.folder.path}/stream_checkpoint"

    def exists(self) -> bool:
        return self.folder.current() is not None

    def read(self) -> DataFrame:
        files = self._files()
        with limit_listing_parallelism(self.spark):
            df = (
                self.spark.read.schema(files.schema)
                .parquet(files.location)
                .select(*files.schema.names)
            )
        return self._without_retired(df, files)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the rows of a batch-written table whose first partition column is in `values`.

        Unlike a filter, this avoids listing the other partitions.
        """
        files = self._files()
        folder = Folder(self.spark, files.location)
        names = (f"{files.partition_by[0]}={value}" for value in values)
        paths = [f"{files.location}/{name}" for name in names if folder.has(name)]
        reader = self.spark.read.schema(files.schema).option("basePath", files.location)
        with limit_listing_parallelism(self.spark):
            return self._without_retired(
                reader.parquet(*paths).select(*files.schema.names), files
            )

    def read_stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream an append-only table's existing and future rows. With no file limit, each batch reads all new files.

        If an unpartitioned table has been replaced since the stream last ran, all its rows are reprocessed.
        """
        files = self._files()
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # This disables partition discovery, which rejects a checkpoint that references another version's files.
        options["recursiveFileLookup"] = not files.partition_by
        # Partition columns come last in each batch, even if the table had no partitions when the stream started.
        scan_schema = StructType(
            sorted(files.schema, key=lambda field: field.name in files.partition_by)
        )
        reader = self.spark.readStream.schema(scan_schema).options(
            **options, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(files.location).select(*files.schema.names)

    def create_if_absent(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        streamed_from: str | None = None,
    ) -> str:
        """Create an empty table if none exists, ensure it is registered in the catalog, and return its location.

        A streaming checkpoint tracks only its own source and sink. A table that a stream appends to therefore
        records its source as `streamed_from` and rejects any other writer.
        """
        if not self.exists():
            return self._publish(lambda _: None, schema, partition_by, streamed_from)
        files = self._files_to_extend(schema, streamed_from)
        self._refresh_catalog(files)
        return files.location

    def require_writer(self, streamed_from: str | None) -> None:
        """Raise `WriterConflictError` unless the table is absent or owned by that stream (by batch jobs if None)."""
        if self.exists():
            self._require_writer(self._files(), streamed_from)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        """Atomically overwrite the table. `df` may read from this table."""
        self.require_writer(streamed_from=None)
        self._publish(
            _writer(df, partition_by).parquet,
            df.schema,
            partition_by,
            streamed_from=None,
        )
        return self

    def replace_partitions(
        self, df: DataFrame, partitions: Mapping[str, Collection]
    ) -> Self:
        """Overwrite only the partitions present in `df`. `partitions` lists their values by partition column."""
        partition_by = list(partitions)
        if not self.exists():
            return self.replace(df, partition_by)
        files = self._files_to_extend(df.schema)
        _writer(df, partition_by).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(files.location)
        self._refresh_catalog(files)
        terms = (
            [f"{name} = {_quote_literal(str(value))}" for value in values]
            for name, values in partitions.items()
        )
        if clauses := " ".join(
            f"PARTITION ({', '.join(partition)})" for partition in product(*terms)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {clauses}"
            )
        return self

    def retire_partitions(self, values: Collection[str]) -> None:
        """Soft-delete the given partitions until they are rewritten. Requires exactly one partition column.

        No files are deleted: a marker hides each partition from `read`, and it is dropped from the catalog.
        """
        files = self._files()
        self._require_writer(files, streamed_from=None)
        [column], folder = files.partition_by, Folder(self.spark, files.location)
        for value in values:
            if folder.has(f"{column}={value}"):
                folder.mark(_RETIRED)
                folder.mark(f"{column}={value}/{_RETIRED}")
        self._refresh_catalog(files)
        self._forget_retired(files)

    def start_over(self) -> None:
        """Publish an empty version of a streaming append table, so that its stream reprocesses all input."""
        if self.exists():
            files = self._files()
            self._publish(
                lambda _: None, files.schema, files.partition_by, files.streamed_from
            )

    def checkpoint_for(self, location: str) -> str:
        """Return the checkpoint location of the stream that appends to this version of the table."""
        version = version_number(location)
        return (
            self.stream_checkpoint
            if version == 1
            else f"{self.stream_checkpoint}_{version}"
        )

    def append(self, df: DataFrame) -> Self:
        """Append rows to an unpartitioned table."""
        if not self.exists():
            return self.replace(df)
        files = self._files_to_extend(df.schema)
        df.write.mode("append").parquet(files.location)
        self._refresh_catalog(files)
        return self

    def append_unseen(
        self,
        snapshot: DataFrame,
        keys: Sequence[str],
        enrich_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Append only rows with new keys, turning repeated snapshots into an incremental feed for streams.

        `enrich_fn` may add columns. It receives only the new rows, with size statistics available.
        """
        if not self.exists():
            return self.replace(enrich_fn(snapshot) if enrich_fn else snapshot)
        # Compare keys only. Materializing the few new ones tells Spark their size, so the semi join avoids a shuffle.
        new_keys = materialize(
            null_safe_anti_join(snapshot.select(*keys), self.read(), keys)
        )
        if new_keys.isEmpty():
            return self
        new_rows = null_safe_semi_join(snapshot, new_keys, keys)
        return self.append(enrich_fn(materialize(new_rows)) if enrich_fn else new_rows)

    def upsert(
        self, source: DataFrame, keys: Sequence[str], known_unique: bool = False
    ) -> Self:
        """Atomically create the table or merge `source` into it. New source columns are added to the schema.

        A source with duplicate keys is rejected. The check costs an extra scan, which `known_unique` skips
        for a source that is already grouped by its keys.
        """
        if not known_unique:
            require_unique(source, keys)
        return self.replace(
            upsert_with_schema_evolution(self.read(), source, keys)
            if self.exists()
            else source
        )

    def partition_values(self) -> list[str]:
        """Return the values of the first partition column, excluding soft-deleted partitions."""
        files = self._files()
        return sorted(set(self._folder_values(files)) - set(self._retired(files)))

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions and soft-deleted partitions, which a retention job may delete."""
        files = self._files()
        retired_paths = (
            f"{files.location}/{files.partition_by[0]}={value}"
            for value in self._retired(files)
        )
        return [*self.folder.superseded(), *retired_paths]

    def _folder_values(self, files: _TableFiles) -> list[str]:
        prefix = f"{files.partition_by[0]}="
        names = Folder(self.spark, files.location).subfolders()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _retired(self, files: _TableFiles) -> list[str]:
        folder = Folder(self.spark, files.location)
        values = (
            self._folder_values(files)
            if files.partition_by and folder.has(_RETIRED)
            else []
        )
        return [
            value
            for value in values
            if folder.has(f"{files.partition_by[0]}={value}/{_RETIRED}")
        ]

    def _without_retired(self, df: DataFrame, files: _TableFiles) -> DataFrame:
        retired_values = self._retired(files)
        return (
            df.filter(~col(files.partition_by[0]).cast("string").isin(retired_values))
            if retired_values
            else df
        )

    def _forget_retired(self, files: _TableFiles) -> None:
        """Drop soft-deleted partitions from the catalog. The table is external, so no files are deleted."""
        clauses = [
            f"PARTITION ({files.partition_by[0]} = {_quote_literal(value)})"
            for value in self._retired(files)
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} DROP IF EXISTS {', '.join(clauses)}"
            )

    def _files(self) -> _TableFiles:
        location = self.folder.current()
        if location is None:
            raise FileNotFoundError(
                f"Table {self.catalog_name} has not been written to {self.folder.path}"
            )
        manifest = self.folder.manifest(location)
        schema = StructType.fromJson(manifest["schema"])
        return _TableFiles(
            location, schema, manifest["partition_by"], manifest["streamed_from"]
        )

    def _files_to_extend(
        self, schema: StructType, streamed_from: str | None = None
    ) -> _TableFiles:
        """Validate the writer and schema against the table, and return the current version's metadata."""
        files = self._files()
        self._require_writer(files, streamed_from)
        expected, actual = (
            {field.simpleString() for field in columns}
            for columns in (files.schema, schema)
        )
        if expected != actual:
            missing = sorted(expected - actual)
            unexpected = sorted(actual - expected)
            raise SchemaMismatchError(
                f"Rows for {self.catalog_name} lack {missing} and have {unexpected} instead"
            )
        return files

    def _require_writer(self, files: _TableFiles, streamed_from: str | None) -> None:
        if files.streamed_from != streamed_from:
            owner = (
                f"a stream from {files.streamed_from}"
                if files.streamed_from
                else "a batch job"
            )
            raise WriterConflictError(
                f"{self.catalog_name} is kept by {owner}; give this job another warehouse"
            )

    def _publish(
        self,
        write_fn: Callable[[str], None],
        schema: StructType,
        partition_by: Sequence[str],
        streamed_from: str | None,
    ) -> str:
        schema = schema.toNullable()
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "streamed_from": streamed_from,
        }
        location = self.folder.publish(write_fn, manifest)
        self._register(_TableFiles(location, schema, partition_by, streamed_from))
        return location

    def _refresh_catalog(self, files: _TableFiles) -> None:
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.refreshTable(self.catalog_name)
        else:
            self._register(files)

    def _catalog_schema(self) -> StructType | None:
        return (
            self.spark.table(self.catalog_name).schema
            if self.spark.catalog.tableExists(self.catalog_name)
            else None
        )

    def _register(self, files: _TableFiles) -> None:
        """Register these files as an external table, tagged with the layer's quality."""
        if not files.partition_by and self._catalog_schema() == files.schema:
            # Switch locations in a single statement, so that SQL users never find the table missing.
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} SET LOCATION {_quote_literal(files.location)}"
            )
            return
        # A streaming sink's metadata log tracks its files and partitions, so the catalog must not discover them.
        catalog_partition_columns = () if files.streamed_from else files.partition_by
        partition_clause = (
            f"PARTITIONED BY ({', '.join(catalog_partition_columns)})"
            if catalog_partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.layer.database} LOCATION {_quote_literal(self.layer.path)}"
        )
        # The table is external, so dropping it deletes no files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name}")
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name} ({files.schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(files.location)} TBLPROPERTIES ('quality' = '{self.layer.quality}')"
        )
        if catalog_partition_columns:
            self.spark.catalog.recoverPartitions(self.catalog_name)
            self._forget_retired(files)


class Layer:
    """One database of the warehouse. It can also be used in place of a relational source or target."""

    def __init__(self, spark: SparkSession, path: str, database: str, quality: str):
        self.spark = spark
        self.path = path
        self.database = database
        self.quality = quality
        self.made: dict[str, NewFolder] = {}

    def table(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        candidates = map(self.table, Folder(self.spark, self.path).subfolders())
        return [table for table in candidates if table.exists()]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec.name).read()

    def load(self, df: DataFrame, spec: TableSpec, mode: LoadMode) -> None:
        table = self.table(spec.name)
        write_fn = table.replace if LoadMode(mode) is LoadMode.REPLACE else table.append
        write_fn(df.select(*spec.columns))


class Warehouse:
    """The medallion layers under one root folder. Their databases are named `<name>_bronze` and so on.

    `staging` holds data read only by other jobs: append-only feeds and intermediate streaming tables.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "galley"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze, self.silver, self.gold, self.staging = (
            Layer(spark, f"{self.root}/{quality}", f"{name}_{quality}", quality)
            for quality in ("bronze", "silver", "gold", "staging")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared folder, for a one-off run."""
        root = scratch_folder(spark)
        return cls(spark, root, name=root.rsplit("/", 1)[-1])

    def tables(self) -> list[Table]:
        """Return every published table in the bronze, silver and gold layers."""
        return [
            table
            for layer in (self.bronze, self.silver, self.gold)
            for table in layer.tables()
        ]

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions and soft-deleted partitions, for a retention job to delete."""
        return [
            folder
            for table in (*self.tables(), *self.staging.tables())
            for folder in table.superseded()
        ]

    def artifact(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a non-table output, such as a trained model or an export."""
        return VersionedFolder(self.spark, f"{self.root}/artifacts/{name}")


def _writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return df.write.partitionBy(*partition_by) if partition_by else df.write


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
