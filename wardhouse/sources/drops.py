"""The sites' daily CSV files: ``<site>/<yyyyMMdd>Visits.csv`` and ``...NewPatients.csv``.

Sites order their columns differently, and Spark's CSV source matches the columns of several files
by position, which would swap ids without any error. So files are taken as ``file_path`` and
``content`` rows, from a folder or from an archive table, and each is read by its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
)

from wardhouse.functions.cells import header_line, split_cells, split_lines
from wardhouse.functions.text import file_name, parent_folder
from wardhouse.operators.frames import with_columns_evaluated_once
from wardhouse.session import read_with_defaults
from wardhouse.sources.filesystems import to_arrow_uri
from wardhouse.sources.folders import Folder

# Characters 9 to 11 of the file name identify the feed.
FEED_CODES = {"visits": "Vis", "patients": "New"}

# Maps CSV header names to output column names for each feed.
FEED_HEADERS = {
    "visits": {
        "Time": "time_text",
        "Patient": "patient_text",
        "Doctor": "doctor_text",
        "Procedure": "procedure_text",
        "Charge": "charge_text",
    },
    "patients": {
        "FName": "first_name",
        "LName": "last_name",
        "Email": "email",
        "Address": "address",
        "City": "city",
        "State": "state",
        "ZipCode": "zip_code",
    },
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINES_PER_BLOCK = 1024

# Parallel listing launches a task per folder and per file in a batch just to return its metadata.
# That pays off on high-latency object stores, but these file systems list faster on the driver.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:", "viewfs:")
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}

# Spark's default open cost of 4 MB per file would create a task for every 32 site files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Marker file for a restored folder, in which names are escaped: ``%XX`` encodes a UTF-8 byte, and
# two extra escape codes mark an empty name and the continuation of an overlong one.
_RESTORED_MARKER = "_RESTORED"
_NO_NAME, _CONTINUED = "%-", "%~"
_MAX_NAME_LENGTH = 200


def read_drop_folder(
    spark: SparkSession, folder: str, feed: str | None = None, streaming: bool = False
) -> DataFrame:
    """Recursively read non-empty files as ``file_path``, ``landed_at`` and ``content`` rows.

    If ``feed`` is given, other files aren't opened. Paths are unescaped and relative to the folder.
    All subfolders are read, including hidden ones, but files whose names start with ``.`` or ``_``
    are skipped as in-progress uploads. A streaming read picks up unseen files regardless of age.
    """
    root = Folder(spark, folder)
    # Spark's file listing skips folders starting with . or _ unless the path matches them explicitly.
    hidden_globs = ",".join(
        f"{'/*' * level}/[._]*" for level in range(root.depth() + 1)
    )

    def load_files(session: SparkSession) -> DataFrame:
        return (session.readStream if streaming else session.read).load(
            f"{root.uri}{{,{hidden_globs}}}",
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter=f"{{*{FEED_CODES[feed]}*,{_CONTINUED}*}}" if feed else "*",
            maxFileAge="36500d",
        )

    listing_settings = (
        _DRIVER_LISTING_SETTINGS if root.uri.startswith(_FAST_LISTING_SCHEMES) else {}
    )
    files = read_with_defaults(
        spark, listing_settings | _SMALL_FILE_SETTINGS, load_files
    )
    path = substr("path", lit(len(root.uri) + 2))
    if root.holds(_RESTORED_MARKER):
        encoded_path = regexp_replace(path, f"{_NO_NAME}|/{_CONTINUED}", "")
        path = coalesce(
            try_url_decode(replace(encoded_path, lit("+"), lit("%2B"))), path
        )
    return files.select(
        path.alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string").alias("content"),
    )


def restore_drop_folder(files: DataFrame, folder: str) -> None:
    """Restore archived ``file_path`` and ``content`` rows to a directory tree.

    Files are written on the executors. Names are escaped to prevent path traversal, and each file
    is written under a temporary name and renamed once complete, so task retries are safe.
    """
    target = Folder(files.sparkSession, folder)
    root_uri = to_arrow_uri(target.uri)
    if not target.holds(_RESTORED_MARKER):
        target.add_text(_RESTORED_MARKER, "")

    # This function is self-contained so that executors don't have to import the library.
    def write_partition(rows):
        import functools
        import posixpath
        import re
        import uuid
        from urllib.parse import quote

        from pyarrow.fs import FileSystem

        def escape(name):
            name = re.sub(
                "^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=" +'()")
            )
            return (
                f"/{_CONTINUED}".join(re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", name))
                or _NO_NAME
            )

        file_system, base_path = FileSystem.from_uri(root_uri)
        ensure_dir = functools.cache(file_system.create_dir)
        for file_path, content in rows:
            path = posixpath.join(base_path, *map(escape, file_path.split("/")))
            temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
            ensure_dir(posixpath.dirname(path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.encode())
            file_system.move(temp_path, path)

    files.select("file_path", "content").foreachPartition(write_partition)


def route_files(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Filter to one or both feeds and derive ``feed``, ``site`` and ``file_date`` from the path."""
    name = file_name("file_path")
    feed_code = name.substr(9, 3)
    feeds = [feed] if feed else list(FEED_CODES)
    return files.filter(feed_code.isin([FEED_CODES[f] for f in feeds])).withColumns(
        {
            "feed": coalesce(*(when(feed_code == FEED_CODES[f], f) for f in feeds)),
            "site": parent_folder("file_path"),
            "file_date": name.substr(1, 8),
        }
    )


def read_lines(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Parse each non-empty data line into a row with source metadata and the feed's columns.

    Empty or missing cells are null. A line is flagged ``malformed``, with all its cells null, if it
    has more cells than its header or if either has invalid quoting.
    """
    feeds = [feed] if feed else list(FEED_HEADERS)
    column_mapping = {
        header: column for f in feeds for header, column in FEED_HEADERS[f].items()
    }
    metadata_cols = ["feed", "site", "file_date"]
    positions = ", ".join(
        f"int(array_position(_header, '{header}')) - 1" for header in column_mapping
    )
    lines_df = (
        route_files(files, feed)
        .withColumn("_header", split_cells(header_line("content")))
        .selectExpr(
            "*", "array_size(_header) AS _width", f"array({positions}) AS _positions"
        )
        .select("*", posexplode(split_lines("content")).alias("_index", "_line"))
        .filter("_index > 0 AND _line != ''")
        .selectExpr(
            "file_path",
            "_index + 1 AS line_no",
            *metadata_cols,
            "_width",
            "_positions",
            "_line",
        )
    )
    # Repartition by blocks of lines so that a huge file is parsed by many tasks, and thousands of
    # small files by only a few.
    repartitioned_df = lines_df.repartition(
        "file_path", expr(f"line_no div {_LINES_PER_BLOCK}")
    )
    well_formed = "array_size(_cells) <= _width"
    return with_columns_evaluated_once(
        repartitioned_df, _cells=split_cells("_line")
    ).selectExpr(
        "file_path",
        "line_no",
        *metadata_cols,
        f"({well_formed}) IS NOT TRUE AS malformed",
        *(
            f"CASE WHEN {well_formed} THEN nullif(get(_cells, _positions[{i}]), '') END AS {name}"
            for i, name in enumerate(column_mapping.values())
        ),
        "_line AS line",
    )
