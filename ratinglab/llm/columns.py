"""Shared column expressions for corpus operators, and helpers for adding result columns safely."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters.

    The result is empty if the URL has no `://`.
    """
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`, or an empty string if there is no `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def uniform_hash(*keys: Column) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def other_columns(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` whose lowercased names are not in `excluded`."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def passthrough_struct(df: DataFrame, *excluded: str) -> Column:
    """Wrap `other_columns` in a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*other_columns(df, *excluded)).alias("row")


def with_arrow_fields(
    df: DataFrame,
    kernel: Callable[..., pa.Array],
    fields: dict[str, str],
    *inputs: Column,
) -> DataFrame:
    """Run `kernel` on `inputs` as an Arrow UDF and add the struct `fields` it returns as columns.

    `fields` maps names to SQL types. Only `inputs` are serialized to Python. Expanding the struct
    with a generator blocks pushdown of later filters, which would run the kernel twice.
    """

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def compute(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    _limit_batch_bytes(df.sparkSession)
    return df.select(*other_columns(df, *fields), F.inline(F.array(compute(*inputs))))


def map_texts(
    docs_df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `kernel` to Arrow batches of `doc_id` and `text`."""
    _limit_batch_bytes(docs_df.sparkSession)
    return select_id_and_text(docs_df).mapInArrow(kernel, schema)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured for the session.

    Spark's default suits short rows. With whole documents, every task would hold several off-heap
    buffers of tens of megabytes, which no memory setting accounts for.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
