"""Read, write and validate folders of raw CSV downloads.

Spark's CSV reader maps columns by position across files and cannot number lines. Column order
varies between downloads, and line order determines revision precedence, so files are read as text.
Lines are aggregated per file split to derive each split's file header and line offset, and that
metadata is joined back to the lines. Files of any size are read in parallel.

A file is either ``<folder>/<name>``, or a Spark-written ``folder_id=<folder>/file=<name>.parts/``
whose part files hold its lines in order. A folder's ID is its path relative to the root, such as
``north/2025``. The root uses its own name, and a subfolder with that same name uses ``./<name>``.
"""

import functools
import logging
import operator
import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)

from wattloom.functions.delimited import split_cells, unquote, strip_byte_order_mark
from wattloom.functions.measures import alias_columns
from wattloom.operators.distribution import Lookup
from wattloom.sources.specs import DatasetSpec
from wattloom.storage.folders import Folder
from wattloom.storage.workspace import materialize

_log = logging.getLogger(__name__)

# By default a file stream skips files a week older than the newest, but moved files keep their mtime.
UNLIMITED_FILE_AGE = "10000000d"

_MULTIPART_FILE_PATTERN = r"(?s)(/folder_id=([^/]*)/file=([^/]*)\.parts)/[^/]+\z"
_PLAIN_FILE_PATTERN = r"(?s)\A/(.+)/([^/]+)\z"
# Paths that Spark's file listing ignores, and the subset that are metadata files from its writers.
_HIDDEN_PATH_PATTERN = r"/\.|/_[^/=]*(/|\z)|\._COPYING_(/|\z)"
_WRITER_METADATA_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)\z"
_SPLIT_KEYS = ["path", "split_start"]


def write_raw_files(
    lines: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines to files under a new ``root``. Large files are written in parts.

    The ``.parts`` suffix stops Spark from ignoring names such as those ending in ``._COPYING_``.
    """
    partition_columns = [*partition_by, "folder_id", "file"]
    sort_columns = [*partition_columns, "line_no"]
    df = lines.withColumn("file", concat("file_name", lit(".parts")))
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(sort_columns)
    sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        partition_columns
    ).text(root)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _glob_base_path(folder: Folder) -> Column:
    """Return the folder's path up to the first segment that contains a wildcard."""
    return lit(re.sub(r"/[^/]*[*?[{].*|/$", "", folder.uri())).alias("root")


def scan_lines(spark: SparkSession, root: str, as_stream: bool = False) -> DataFrame:
    """Read every ``line`` under a folder with its file split metadata, as a batch or a stream."""
    reader = (
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if as_stream
        else spark.read
    )
    return reader.text(root, recursiveFileLookup=True).select(
        _glob_base_path(Folder(spark, root)),
        *alias_columns(
            line=col("value"),
            path=col("_metadata.file_path"),
            split_start=col("_metadata.file_block_start"),
            saved_at=col("_metadata.file_modification_time"),
        ),
    )


def _with_file_identity(df: DataFrame, path: Column) -> DataFrame:
    """Add ``file``, ``folder_id`` and ``file_name`` columns derived from an unescaped path.

    ``file`` is the relative path, found by dropping as many leading segments as ``root`` has.
    """
    segments = split(path, "/+")
    root_depth = size(split("root", "/+"))
    relative_path = concat_ws(
        "/", lit(""), F.slice(segments, root_depth + 1, size(segments))
    )
    is_part_file = col("file").rlike(_MULTIPART_FILE_PATTERN)

    def extract_partition_value(group: int) -> Column:
        return when(
            is_part_file,
            _percent_decode(regexp_extract("file", _MULTIPART_FILE_PATTERN, group)),
        )

    root_name = substring_index("root", "/", -1)
    subfolder = regexp_extract("file", _PLAIN_FILE_PATTERN, 1)
    folder_id = when(subfolder == "", root_name).when(
        subfolder == root_name, concat(lit("./"), subfolder)
    )
    return df.withColumn("file", relative_path).withColumns(
        {
            "file": regexp_replace("file", _MULTIPART_FILE_PATTERN, "$1"),
            "folder_id": extract_partition_value(2).otherwise(
                folder_id.otherwise(subfolder)
            ),
            "file_name": extract_partition_value(3).otherwise(
                substring_index(path, "/", -1)
            ),
        }
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all raw files under a folder, including empty ones and those flagged ``is_hidden``."""
    folder, path = Folder(spark, root), col("path")
    paths_df = (
        folder.all_files()
        .filter(~path.rlike(_WRITER_METADATA_PATTERN))
        .select(path, _glob_base_path(folder))
    )
    files_df = (
        _with_file_identity(paths_df, path)
        .select("file", "folder_id", "file_name")
        .distinct()
    )
    return files_df.withColumn("is_hidden", col("file").rlike(_HIDDEN_PATH_PATTERN))


def build_path_filter(specs: Sequence[DatasetSpec]) -> Column:
    """Build a cheap predicate on ``path`` that lets the scan prune most files of other datasets."""
    prefixes = [
        re.match(r"[A-Za-z0-9_.-]*", spec.file_pattern).group() for spec in specs
    ]
    return functools.reduce(
        operator.or_, map(col("path").contains, prefixes), lit(False)
    )


class RawFiles:
    """Parser for ``scan_lines`` output that reads each file using its dataset spec and own header."""

    def __init__(self, lines: DataFrame, specs: Sequence[DatasetSpec]):
        self._specs = sorted(specs, key=lambda spec: spec.series)
        # IDs are consecutive within a split. Materialize them so they are stable across retries.
        numbered_df = lines.filter("line != ''").withColumn(
            "id", monotonically_increasing_id()
        )
        self._lines = materialize(numbered_df)
        self._splits = materialize(self._describe_splits())

    def _matching_spec(self, get_field: Callable[[DatasetSpec], str]) -> Column:
        file_name = col("file_name")
        matches = [
            when(file_name.rlike(spec.name_regex), get_field(spec))
            for spec in self._specs
        ]
        return coalesce(*matches, lit(None).cast("string"))

    def _cells(self, line: Column) -> Column:
        separators = sorted({spec.field_sep for spec in self._specs})
        split_exprs = [
            when(col("field_sep") == sep, split_cells(line, sep)) for sep in separators
        ]
        return coalesce(*split_exprs, lit(None).cast("array<string>"))

    def _describe_splits(self) -> DataFrame:
        # Join in each split's first line, since aggregating strings would sort all lines. A valid
        # header must contain a time column name, so only those candidate lines are shuffled.
        split_stats_df = self._lines.groupBy("root", *_SPLIT_KEYS).agg(
            *alias_columns(
                lines=count("*"), first_id=F.min("id"), saved_at=F.max("saved_at")
            )
        )
        header_tokens = {
            max(spec.time_column.split('"'), key=len) for spec in self._specs
        }
        has_header_token = functools.reduce(
            operator.or_, map(col("line").contains, header_tokens), lit(False)
        )
        header_candidates_df = self._lines.filter(has_header_token).selectExpr(
            "id AS first_id", "line AS first_line"
        )
        splits_df = split_stats_df.join(header_candidates_df, "first_id", "left")
        file_window = Window.partitionBy("file").orderBy(length("path"), *_SPLIT_KEYS)
        line_offset = F.sum("lines").over(file_window) - col("lines")
        column_names = transform(
            self._cells(strip_byte_order_mark(col("header"))), unquote
        )

        def find_column_position(get_field: Callable[[DatasetSpec], str]) -> Column:
            return nullif(
                array_position("names", self._matching_spec(get_field)), lit(0)
            )

        return (
            _with_file_identity(splits_df, _percent_decode(col("path")))
            .withColumns(
                {
                    "header": first("first_line").over(file_window),
                    "header_id": col("first_id") - line_offset,
                    "series": self._matching_spec(lambda spec: spec.series),
                    "field_sep": self._matching_spec(lambda spec: spec.field_sep),
                }
            )
            .withColumn("names", column_names)
            .withColumns(
                {
                    "width": array_size("names"),
                    "time_cell": find_column_position(
                        lambda spec: spec.time_column
                    ).cast("int"),
                    "value_cell": find_column_position(
                        lambda spec: spec.value_column
                    ).cast("int"),
                }
            )
            .drop("root", "first_id", "first_line", "header", "names")
        )

    def _data_lines(self) -> DataFrame:
        """Return the data lines of files with a valid header, numbered from 1 and split into cells."""
        valid_splits_df = self._splits.dropna(subset=["time_cell", "value_cell"])
        return (
            Lookup(valid_splits_df, _SPLIT_KEYS, demand="lines")
            .join(self._lines, spread_by=["id"], how="inner")
            .withColumn("line_no", col("id") - col("header_id"))
            .filter(col("line_no") > 0)
            .withColumn("cells", self._cells(col("line")))
        )

    def check_patterns(self, optional_series: Collection[str] = ()) -> None:
        """Raise if a file pattern has no matches, or log a warning if its series is optional."""
        found_series = {
            row.series for row in self._splits.select("series").distinct().collect()
        }
        unmatched_specs = [
            spec for spec in self._specs if spec.series not in found_series
        ]
        if missing_required := [
            spec.file_pattern
            for spec in unmatched_specs
            if spec.series not in optional_series
        ]:
            raise FileNotFoundError(
                f"No raw file matches {' or '.join(missing_required)}"
            )
        for spec in unmatched_specs:
            _log.warning("No raw file matches %s", spec.file_pattern)

    def file_counts(self) -> DataFrame:
        """Count the ``files`` with a valid header and data lines per ``folder_id`` and ``series``."""
        valid_splits_df = self._splits.dropna(subset=["time_cell", "value_cell"])
        files_df = valid_splits_df.groupBy("folder_id", "series", "file").agg(
            F.sum("lines").alias("lines")
        )
        by_dataset = files_df.filter("lines > 1").groupBy("folder_id", "series")
        return by_dataset.agg(count("*").alias("files"))

    def readings(self) -> DataFrame:
        """Return raw rows keyed by ``folder_id`` and ``series``. Missing cells are null."""
        return self._data_lines().select(
            "folder_id",
            "series",
            "file_name",
            "line_no",
            unquote(try_element_at("cells", "time_cell")).alias("time_text"),
            unquote(try_element_at("cells", "value_cell")).alias("value_text"),
        )

    def downloads(self) -> DataFrame:
        """Return one row per non-empty dataset file, with its modification time as ``pulled_at``."""
        by_file = self._splits.dropna(subset=["series"]).groupBy(
            "folder_id", "series", "file_name"
        )
        return by_file.agg(F.max("saved_at").alias("pulled_at"))

    def validation(self, listing_df: DataFrame) -> DataFrame:
        """Report the ``status`` and data, short and long line counts of each file in ``list_files``."""
        cell_count = array_size("cells")
        header_width = col("width")
        malformed_counts_df = (
            self._data_lines()
            .groupBy("file")
            .agg(
                *alias_columns(
                    short=count_if(cell_count < header_width),
                    long=count_if(cell_count > header_width),
                )
            )
        )
        file_stats_df = self._splits.groupBy("file").agg(
            (F.sum("lines") - 1).alias("data_lines"),
            bool_or(isnotnull("time_cell") & isnotnull("value_cell")).alias("is_bound"),
        )
        files_df = (
            listing_df.withColumn(
                "series", self._matching_spec(lambda spec: spec.series)
            )
            .join(file_stats_df, "file", "left")
            .join(malformed_counts_df, "file", "left")
            .fillna({"data_lines": 0, "is_bound": False, "short": 0, "long": 0})
        )
        has_valid_header = col("is_bound")
        status = (
            when(col("is_hidden"), "hidden")
            .when(isnull("series"), "unmatched")
            .when(~has_valid_header, "bad_header")
            .when(col("data_lines") == 0, "no_rows")
            .otherwise("ok")
        )
        return files_df.select(
            "folder_id",
            "file_name",
            "series",
            status.alias("status"),
            "data_lines",
            when(has_valid_header, col("short")).alias("short_lines"),
            when(has_valid_header, col("long")).alias("long_lines"),
        )
