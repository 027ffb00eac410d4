"""Read text files from zip archives without extracting them to disk.

Spark lists the archives and the executors open them. Compressed members are not splittable, so each
is read by one task and parallelism equals the number of archives. A task seeks to the member and
streams it, regardless of size. On file systems that only Spark's own readers can access, the task
receives the whole archive as binary content instead, which Spark limits to 2 GB.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.kernels.zip_members import LINE_SCHEMA, SEEKABLE_SCHEMES, member_lines
from ratinglab.sources.storage import resolve_hadoop_path

ARCHIVE_PATTERN = "*.[zZ][iI][pP]"


def read_member_lines(spark: SparkSession, location: str, member: str) -> DataFrame:
    """Read the UTF-8 file `member` from every archive at `location` (a file, directory or glob).

    Returns `archive` (the file name), `member`, a 1-based `line_no` and `raw_line`, which matches
    what `read_lines` would return for the extracted file. Archives without the member produce no
    rows. A corrupt archive fails the job with an error that names it.
    """
    archives_df = spark.read.format("binaryFile").load(
        str(location), pathGlobFilter=ARCHIVE_PATTERN
    )
    file_system, _ = resolve_hadoop_path(spark, str(location))
    is_seekable = file_system.getUri().getScheme() in SEEKABLE_SCHEMES
    input_df = (
        archives_df.select("path")
        if is_seekable
        else archives_df.select("path", "content")
    )
    lines = input_df.mapInArrow(partial(member_lines, member=member), LINE_SCHEMA)
    return lines.withColumn("raw_line", F.col("raw_line").cast("string"))


def with_delivery_line_ids(lines: DataFrame) -> DataFrame:
    """Add a `line_id` that sorts by archive (`part_9` before `part_10`), then by line number."""
    return lines.withColumn(
        "line_id", F.struct(F.length("archive"), "archive", "line_no")
    )
