"""Readers for a feed's JSON Lines files, on a local filesystem or in an object store.

A feed consists of the `.json` files at any depth under its directory. Files whose names start with `.` or
`_` are treated as in-progress writes and skipped. Parsing is permissive: a type mismatch yields a null field,
a line that is not exactly one JSON object yields an all-null record, and a missing directory yields an empty feed.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from playlake.operators.frames import empty_frame
from playlake.schemas import TEXT, Feed
from playlake.session import estimate_task_count
from playlake.sources.listing import (
    HIDDEN_NAME_PATTERN,
    list_hidden_folders,
    list_files,
)
from playlake.storage.location import Location, escape_glob

FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "[^._]*.json",
    "lineSep": "\n",
}

# By default, Spark accepts single-quoted strings and NaN as valid JSON.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_END_MARKER = f"end_{uuid.uuid4().hex[:12]}"


def read_feed(
    spark: SparkSession,
    root: str,
    feed: Feed,
    *,
    fields: Sequence[str] | None = None,
    file_limit: int | None = None,
    with_path: bool = False,
) -> DataFrame:
    """Read the feed under `root`, one row per record. Files are listed eagerly and read lazily.

    `fields` limits parsing to the given fields. `file_limit` reads only the first files in path order, for trial
    loads. `with_path` prepends a `path` column with each record's source file, relative to `root`.
    """
    paths = (
        _list_input_folders(spark, root, feed)
        if file_limit is None
        else _list_first_files(spark, root, feed, file_limit)
    )
    lines = _scan_text_files(spark, root, paths)
    schema = StructType([feed.schema[name] for name in fields or feed.schema.names])
    return _parse_records(
        lines.select(_relative_path(spark, root), "value") if with_path else lines,
        schema,
    )


def list_feed_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """List the `path` of each file in the feed, relative to `root`."""
    if not feed_exists(spark, root, feed):
        return empty_frame(spark, StructType([StructField("path", TEXT)]))
    return (
        list_files(spark, root, feed.folder)
        .filter(is_feed_file("path", feed))
        .select("path")
    )


def read_files(
    spark: SparkSession, root: str, paths: Sequence[str], feed: Feed
) -> DataFrame:
    """Read one row per record from the given paths, as returned by `list_feed_files`."""
    return _parse_records(_scan_text_files(spark, root, paths), feed.schema)


def with_parsed_json(
    lines: DataFrame, line_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse `line_col` into the struct `output_col`, which is null unless the line is exactly one JSON object.

    Spark's parser stops after a line's first value. To detect trailing content, the line is wrapped in an array
    that ends with a marker. The marker is the second element only if the line contains exactly one value.
    """
    array_schema = ArrayType(StructType([*schema, StructField(_END_MARKER, TEXT)]))
    parsed = from_json(
        concat(lit("["), line_col, lit(f',{{"{_END_MARKER}":""}}]')),
        array_schema,
        JSON_OPTIONS,
    )
    record = when(get(output_col, 1)[_END_MARKER].isNotNull(), get(output_col, 0))
    # The explode blocks predicate pushdown, which would otherwise parse the line again in the filter.
    return lines.withColumn(output_col, parsed).withColumn(
        output_col, explode(array(record))
    )


def read_lines(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read the feed's raw lines, including blank ones, as `path`, `block_start` and `line`.

    Large files are split into blocks; `block_start` is the byte offset of the block containing the line.
    """
    return _scan_text_files(spark, root, _list_input_folders(spark, root, feed)).select(
        _relative_path(spark, root),
        col("_metadata.file_block_start").alias("block_start"),
        when(col("value").endswith("\r"), left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line"),
    )


def stream_feed(
    spark: SparkSession, root: str, feed: Feed, files_per_batch: int = 100_000
) -> DataFrame:
    """Read the feed as a stream that processes each new file once. The feed directory must exist.

    Spark keeps all file names in memory, and discovers new directories starting with `.` or `_` only when the
    stream restarts. `playlake.streaming.ledger` ingests files without either limitation.
    """
    folders = _list_input_folders(spark, root, feed) or [feed.folder]
    reader = spark.readStream.format("text").options(**FILE_OPTIONS)
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # A streaming source accepts a single path, so combine the directories into one glob pattern.
    return _parse_records(
        reader.load(
            escape_glob(root) + "/{" + ",".join(map(escape_glob, folders)) + "}"
        ),
        feed.schema,
    )


def feed_exists(spark: SparkSession, root: str, feed: Feed) -> bool:
    """Check whether the feed directory exists. Raise if `root` is missing, so a typo cannot wipe the star schema."""
    if not Location(spark, root).exists():
        raise FileNotFoundError(f"input root {root} does not exist")
    return Location(spark, f"{root}/{feed.folder}").exists()


def is_record(line_col: str) -> Column:
    """Match lines that contain more than JSON whitespace and therefore produce a row."""
    return col(line_col).rlike(r"[^ \t\r]")


def is_feed_file(path_col: str, feed: Feed) -> Column:
    """Match the paths, relative to the input root, that `read_feed` reads."""
    path = col(path_col)
    return (
        path.startswith(f"{feed.folder}/")
        & path.endswith(".json")
        & ~path.rlike(HIDDEN_NAME_PATTERN)
    )


def _list_input_folders(spark: SparkSession, root: str, feed: Feed) -> list[str]:
    """List the feed directory and its hidden subdirectories, which Spark reads only when passed explicitly."""
    return (
        [feed.folder, *list_hidden_folders(spark, root, feed.folder)]
        if feed_exists(spark, root, feed)
        else []
    )


def _list_first_files(
    spark: SparkSession, root: str, feed: Feed, limit: int
) -> list[str]:
    return [
        row.path
        for row in list_feed_files(spark, root, feed)
        .orderBy("path")
        .limit(limit)
        .collect()
    ]


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed = with_parsed_json(
        lines.filter(is_record("value")), "value", schema, "record"
    )
    return parsed.select(
        *lines.drop("value").columns, *(f"record.{name}" for name in schema.names)
    )


def _scan_text_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read the lines under `paths` as `value`, coalescing small-file partitions without a shuffle.

    Spark adds an open cost of a megabyte or more per file, so each task gets only a few files. With one song
    per file, the overhead of launching tasks and closing their output files would dominate.
    """
    reader = spark.read.format("text").schema("value string").options(**FILE_OPTIONS)
    lines = reader.load([escape_glob(f"{root}/{path}") for path in paths])
    return lines.coalesce(estimate_task_count(lines))


def _relative_path(spark: SparkSession, root: str) -> Column:
    prefix = Location(spark, root).qualified().rstrip("/") + "/"
    # Spark reports a URI in which "+" is literal, so escape it to stop url_decode turning it into a space.
    full_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return substr(full_path, lit(len(prefix) + 1)).alias("path")
