"""CSV I/O for fixed-schema files written by this project and for uploads with per-file headers."""

import codecs
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    decode,
    expr,
    get,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    posexplode,
    substring_index,
    transform,
    when,
)

from galley.folders import Folder, input_files
from galley.functions.csv_text import unquote_field, split_fields, split_records
from galley.functions.times import ISO_PATTERN, parse_date, parse_timestamp
from galley.operators.columns import evaluate_once
from galley.schemas import TableSpec
from galley.session import limit_listing_parallelism, materialize

# Quotes are escaped by doubling, and quoted fields may span lines. Setting `lineSep` explicitly stops the parser
# from normalizing line breaks inside those fields.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
}
_TIMESTAMP_OPTIONS = {"timestampFormat": ISO_PATTERN, "timeZone": "UTC"}
_FILE_KEY = ["folder", "file_name"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers to a new directory. Strings are preserved exactly, except that empty ones become null."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        header=True,
        emptyValue="",
        **whitespace_options,
        **_DIALECT,
        **_TIMESTAMP_OPTIONS,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files that share a schema, such as `write_csv` output. Fail on a mismatched header or malformed value."""
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        **_DIALECT,
        **_TIMESTAMP_OPTIONS,
    }
    return (
        spark.read.schema(schema)
        .options(sep=separator, encoding=encoding, **options)
        .csv(path)
    )


class CsvUploads:
    """Reads files matching `file_names` in the subdirectories of `root`, parsing each with its own header.

    Spark's CSV reader assumes one schema and line separator for all files, limits the column count, and fails the
    whole job on one malformed file. Each upload is therefore loaded as a single value and parsed in the same row as
    its header, which avoids a join and keeps files independent. The trade-off is that each file must fit in task memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_names: Collection[str],
        renames: Mapping[str, str] | None = None,
        separator: str = ",",
        encoding: str = "UTF-8",
    ):
        self.spark = spark
        self.root = root
        self.separator = separator
        listing_options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"{{{','.join(file_names)}}}",
        }
        with limit_listing_parallelism(spark):
            self._scan = (
                spark.read.format("binaryFile").options(**listing_options).load(root)
            )
        decoded = self._scan.select(
            *_place("_metadata.file_path"),
            _decode_content(col("content"), encoding).alias("text"),
        )
        raw_header = split_fields(get("records", 0), separator)
        files = evaluate_once(
            decoded, "records", split_records(col("text"), separator)
        ).select(
            *_FILE_KEY,
            transform(
                raw_header,
                lambda name: _normalize_column_name(unquote_field(name), renames or {}),
            ).alias("header"),
            (array_size("records") - 1).cast("bigint").alias("record_count"),
            F.slice("records", 2, array_size("records")).alias("body"),
        )
        # Uploads arrive as many small files. Rebalance to avoid a small-files problem in the output tables.
        self._files = materialize(files.hint("rebalance", *_FILE_KEY))

    def folders(self) -> DataFrame:
        """Return the name of each entry under the root as `folder`, including empty directories."""
        return (
            Folder(self.spark, self.root)
            .entries()
            .select(substring_index("path", "/", -1).alias("folder"))
        )

    def listing(self) -> DataFrame:
        """Return the `folder` and `file_name` of each matching file, including empty files."""
        return input_files(self._scan).select(*_place("path"))

    def usable_files(self, file_name: str, spec: TableSpec) -> DataFrame:
        """Return the files named `file_name` whose header has all primary key columns, with their `record_count`."""
        has_key = array_size(array_except(lit(list(spec.key)), "header")) == 0
        return self._files.filter((col("file_name") == file_name) & has_key)

    def records(self, file_name: str, spec: TableSpec) -> DataFrame:
        """Parse the usable files into the table's schema, adding `folder` and each record's `position` within its file.

        Extra columns are dropped; missing, empty and unparseable values become null.
        """
        column_indices = transform(
            lit(spec.columns),
            lambda name: array_position("header", name).cast("int") - 1,
        )
        with_indices = self.usable_files(file_name, spec).withColumn(
            "places", column_indices
        )
        records = with_indices.select(
            "folder", "places", posexplode("body").alias("position", "record")
        )
        tokenized = evaluate_once(
            records, "fields", split_fields(col("record"), self.separator)
        )
        projected = evaluate_once(
            tokenized,
            "texts",
            transform("places", lambda index: unquote_field(get("fields", index))),
        )
        schema_fields = enumerate(spec.types.items())
        typed_columns = (
            _cast_text(col("texts")[index], data_type).alias(name)
            for index, (name, data_type) in schema_fields
        )
        return projected.select("folder", "position", *typed_columns)


def _place(url_column: str) -> list[Column]:
    """Extract the parent directory name and file name from the file URL in `url_column`."""
    parts = (
        expr(f"url_decode(replace(split_part({url_column}, '/', {index}), '+', '%2B'))")
        for index in (-2, -1)
    )
    return [part.alias(name) for part, name in zip(parts, _FILE_KEY)]


def _decode_content(content: Column, encoding: str) -> Column:
    """Decode file content and strip the byte order mark. Invalid UTF-8 sequences are replaced with U+FFFD."""
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    text = (
        make_valid_utf8(content.cast("string"))
        if is_utf8
        else decode(content, encoding)
    )
    return ltrim(text, lit("\ufeff"))


def _normalize_column_name(raw_name: Column, renames: Mapping[str, str]) -> Column:
    trimmed = btrim(raw_name, lit(" \t"))
    return coalesce(
        *(when(trimmed == old, new) for old, new in renames.items()), trimmed
    )


def _cast_text(text: Column, data_type: str) -> Column:
    match data_type:
        case "timestamp":
            return parse_timestamp(text)
        case "date":
            return parse_date(text)
        case "boolean":
            return when(lower(text).isin("true", "false"), text).cast("boolean")
        case _:
            return text.try_cast(data_type)
