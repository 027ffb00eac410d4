"""Job output directories, containing named tables that a rerun overwrites or reuses if complete."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ratinglab.runtime import run_concurrently
from ratinglab.sources.lines import read_lines
from ratinglab.sources.storage import (
    join_path,
    exists,
    resolve_hadoop_path,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
BYTE_ORDER_MARK = "\ufeff"

# Size of the id range that `monotonically_increasing_id` reserves for each partition.
_ROWS_PER_PARTITION = 1 << 33

# Jobs rely on the success marker to resume, so enable it even if the cluster disables it.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


@dataclass(frozen=True)
class Outputs:
    """A directory of named output tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, out_dir: str | None, *inputs: object
    ) -> Outputs:
        """Reserve `out_dir` for a job, or a new scratch directory if `out_dir` is None.

        The directory must be empty or already owned by the same job, so unrelated files are never
        overwritten. Resumable jobs pass the `inputs` that their saved state depends on, and a
        directory initialized with different inputs is also rejected.
        """
        folder = new_scratch_path(spark, job_name) if out_dir is None else str(out_dir)
        fingerprint = hashlib.sha256(repr(list(map(str, inputs))).encode()).hexdigest()[
            :12
        ]
        file_system, owner_marker = resolve_hadoop_path(
            spark, join_path(folder, f"_{job_name}-{fingerprint}")
        )
        if not file_system.exists(owner_marker):
            root_path = owner_marker.getParent()
            if file_system.exists(root_path) and len(file_system.listStatus(root_path)):
                raise FileExistsError(
                    f"{folder} holds files, but not of {job_name} with these inputs"
                )
            file_system.create(owner_marker).close()
        logger.info("%s writes to %s", job_name, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return join_path(self.folder, name)

    def within(self, name: str) -> Outputs:
        """Return an `Outputs` rooted at the subdirectory `name`."""
        return Outputs(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Check whether the output `name` has a success marker from this or a previous run."""
        return exists(self.spark, join_path(self.folder, name, SUCCESS_MARKER))

    def finished(self) -> list[str]:
        """Return the sorted names of all outputs that have a success marker."""
        file_system, root_path = resolve_hadoop_path(self.spark, self.folder)
        entries = (
            file_system.listStatus(root_path) if file_system.exists(root_path) else []
        )
        paths = (entry.getPath() for entry in entries)
        committed_paths = (
            path
            for path in paths
            if file_system.exists(path.suffix(f"/{SUCCESS_MARKER}"))
        )
        return sorted(path.getName() for path in committed_paths)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an output, inferring the schema from its files if `schema` is omitted."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet, overwriting any existing output, and read it back."""
        _writer(df).parquet(self.path(name), partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_text(self, name: str, lines: DataFrame) -> DataFrame:
        """Like `write`, but write the `raw_line` column as headerless UTF-8 text files.

        Readers strip a byte order mark (BOM) at the start of a file. If a file's first line starts
        with one, an extra BOM is prepended so that the line round-trips unchanged.
        """
        line = F.col("raw_line")
        is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        bom_prefix = F.when(
            is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
        ).otherwise("")
        prefixed_df = lines.select(F.concat(bom_prefix, line))
        _writer(prefixed_df).option("maxRecordsPerFile", 0).text(self.path(name))
        return read_lines(self.spark, self.path(name), line_end="\n")

    def write_all(self, **dataframes: DataFrame) -> list[DataFrame]:
        """Write independent outputs concurrently and read them back."""
        writes = (partial(self.write, name, df) for name, df in dataframes.items())
        return run_concurrently(self.spark, *writes)

    def once(
        self,
        name: str,
        build: Callable[[], DataFrame],
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build and write `name` unless it is already complete, so interrupted jobs can resume."""
        if self.has(name):
            logger.info("%s is finished already", self.path(name))
            return self.read(name, schema)
        return self.write(name, build(), partition_by)


def write_if_absent(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a location no job owns. Raise `FileExistsError` if it is not empty."""
    file_system, path = resolve_hadoop_path(df.sparkSession, str(location))
    if file_system.exists(path) and len(file_system.listStatus(path)):
        raise FileExistsError(f"{location} holds files, but no finished table")
    _writer(df).parquet(str(location), "append", list(partition_by))


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_WRITE_OPTIONS).mode("overwrite")
