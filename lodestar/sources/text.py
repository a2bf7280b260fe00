"""Folders of plain text files read back as one row per line.

Lines are split on ``\\n`` only, so carriage returns, tabs and blank lines
survive byte for byte.  Each row keeps the file it came from (relative to
the folder) and its 1-based line number in that file.

Every file of the folder is read, whatever its name.  Spark passes over names that
start with ``_`` or ``.``, so those files are listed and read one per row by the
tasks themselves.

Line numbers come from the scan itself: Spark reads every file split in
order within one task, so a row's index inside its split plus the number of
lines in the file's earlier splits is its line number.  Only the small table
of per-split counts (one row per split) is aggregated and joined back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Above this many file splits the per-split offsets are joined with a
# shuffle instead of being broadcast to every task.
MAX_BROADCAST_SPLITS = 200_000


def _root_marker(folder: str) -> str:
    if "://" in folder or folder.startswith("file:"):
        return folder.split(":", 1)[1].lstrip("/").rstrip("/")
    return os.path.abspath(folder).rstrip("/")


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Every file under ``folder``, in any store that Spark reaches: its path within the folder, and its uri."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    start = store.makeQualified(root).toString().rstrip("/") + "/"
    found, files = [], store.listFiles(root, True)
    while files.hasNext():
        uri = files.next().getPath().toString()
        found.append((uri[len(start):], uri))
    return sorted(found)


def passed_over(path: str) -> bool:
    """True if Spark's own readers skip a file, for its name or a folder's."""
    return any(name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)
               for name in path.split("/"))


def _lines(uri: str, any_end: bool, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """The lines of one file, in lists of those that end within a block."""
    scheme, _, path = uri.partition(":")
    store, path = ((pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")) if scheme == "file"
                   else pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@")))
    rest = b""
    with store.open_input_stream(path) as stream:
        while data := stream.read(block):
            data = rest + data
            if any_end:   # a return at the end may belong to a pair
                held = b"\r" if data.endswith(b"\r") else b""
                data = data[:len(data) - len(held)].replace(b"\r\n", b"\n").replace(b"\r", b"\n") + held
            *lines, rest = data.split(b"\n")
            yield lines
    if any_end and rest.endswith(b"\r"):
        rest = rest[:-1]
        yield [rest]
    elif rest:
        yield [rest]


def _read_hidden(spark: SparkSession, files: list[tuple[str, str]], any_end: bool) -> DataFrame:
    """The same columns as ``read_lines`` for the given files, each read by one task."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, source, uri in batch.itertuples(index=False):
                first = 1
                for lines in _lines(uri, any_end):
                    places = range(first, first + len(lines))
                    # Ids of the other files are never negative.
                    yield pd.DataFrame({"doc_id": [-(number << 40) - n for n in places], "source": source,
                                        "line_no": places, "text": [x.decode("utf-8", "replace") for x in lines]})
                    first += len(lines)

    rows = [(i, *file) for i, file in enumerate(files)]
    return (spark.createDataFrame(rows, "number long, source string, uri string").repartition(len(rows), "number")
            .mapInPandas(read, "doc_id long, source string, line_no long, text string"))


def read_lines(spark: SparkSession, folder: str, any_end: bool = False) -> DataFrame:
    """``doc_id, source, line_no, text`` for every line of every file under ``folder``.

    A file of m newline-terminated lines gives m rows; blank lines are kept.  With
    ``any_end``, lines also end at a carriage return, alone or before a newline.
    ``doc_id`` is unique over the output but its values are not fixed.
    """
    hidden = [file for file in list_files(spark, folder) if passed_over(file[0])]
    visible = _read_visible(spark, folder, any_end)
    return visible.unionByName(_read_hidden(spark, hidden, any_end)) if hidden else visible


def _read_visible(spark: SparkSession, folder: str, any_end: bool) -> DataFrame:
    marker = _root_marker(folder)
    reader = spark.read.schema("value string").option("recursiveFileLookup", "true")
    raw = ((reader if any_end else reader.option("lineSep", "\n")).text(folder)
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block")))
    tagged = (raw.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))

    splits = (tagged.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("_path").orderBy("_block")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_path", "_block", "_first", "_offset"))
    n_splits = splits.count()
    if n_splits <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    # File paths come percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    pos = F.instr(path, F.lit(marker))
    source = F.substr(path, pos + len(marker) + 1)
    return (tagged.join(splits, ["_path", "_block"])
            .select(F.col("_row").alias("doc_id"),
                    F.when(pos > 0, source).otherwise(path).alias("source"),
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1)
                    .cast("long").alias("line_no"),
                    "text"))
