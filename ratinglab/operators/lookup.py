"""Skew-resistant joins from a fact table to dimension tables.

A `Dimension` is materialized once and its size is measured. If it is small, it is broadcast and the
fact table is not shuffled. Otherwise both sides are shuffled, and hot keys are salted across many
tasks, each of which gets its own copy of those keys' dimension rows.

Large dimensions on two different keys would shuffle the fact table twice, the second time with the
columns added by the first join. When it shuffles less data, a tiled join is used instead: each key
is hashed into bands, a fact row is sent once to the tile for its two bands, and a dimension row is
replicated to every tile in its band (Afrati and Ullman, 2010).

A large dimension that is joined to many batches can be persisted with `resident`. It is then
shuffled once, and later joins shuffle only the batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ratinglab.runtime import shuffle_partitions, task_slots
from ratinglab.sources.storage import kept_in_place, checkpoint_with_metrics

BROADCAST_BYTES_CONFIG_KEY = "spark.ratinglab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HASHED_BYTES = 64 * 1024 * 1024
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 4096
MIN_SALTS = 64
TILES_PER_SLOT = 2
WORD_BYTES = 8


@dataclass(frozen=True)
class Dimension:
    """A materialized lookup table of known size with one or a few rows per value of `keys`.

    A null key matches nothing unless `null_is_key` is set. `measures` holds any extra aggregates
    computed while the table was materialized.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    null_is_key: bool = False
    measures: Mapping[str, Any] = field(default_factory=dict)
    broadcast_limit: float = math.inf
    is_resident: bool = False

    @property
    def is_small(self) -> bool:
        """Whether broadcast joins are enabled and the measured size is within the threshold."""
        conf = self.frame.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        limit = int(conf.get(BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))
        return self.n_bytes <= min(limit, self.broadcast_limit)

    def broadcast_up_to(self, n_bytes: int) -> Dimension:
        """Return a copy that is never broadcast above `n_bytes`, even if the session allows it."""
        return replace(self, broadcast_limit=n_bytes)

    def select(self, *columns: Column | str) -> Dimension:
        """Select the keys plus `columns`, which must be existing columns or numeric expressions."""
        frame = self.frame.select(*self.keys, *columns)
        n_added = len(frame.columns) - len(self.frame.columns)
        return replace(
            self, frame=frame, n_bytes=self.n_bytes + n_added * WORD_BYTES * self.n_rows
        )

    def with_column(self, name: str, expression: Column) -> Dimension:
        """Return a copy with an additional numeric column."""
        value_columns = (
            column for column in self.frame.columns if column not in self.keys
        )
        return self.select(*value_columns, expression.alias(name))

    def keyed_by(self, *keys: str) -> Dimension:
        """Return a copy with different join keys."""
        return replace(self, keys=keys, is_resident=False)

    def renamed(self, **names: str) -> Dimension:
        """Return a copy with the given columns renamed, which may include join keys."""
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(self, frame=self.frame.withColumnsRenamed(names), keys=keys)

    def where(self, condition: Column | str) -> Dimension:
        """Filter the rows, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` with a match in this dimension (left semi join)."""
        return lookup(df, self.select(), how="left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` with no match in this dimension (left anti join)."""
        return lookup(df, self.select(), how="left_anti")


def dimension(
    frame: DataFrame, *keys: str, null_is_key: bool = False, **measures: Column
) -> Dimension:
    """Materialize `frame` for joins on `keys`, computing its size and any aggregate `measures`."""
    row_bytes = " + ".join([f"{WORD_BYTES}L", *map(_bytes_sql, frame.schema.fields)])
    size_metrics = {
        "n_rows": F.count("*"),
        "n_bytes": F.expr(f"coalesce(sum({row_bytes}), 0)"),
    }
    df, metrics = checkpoint_with_metrics(frame, **size_metrics, **measures)
    return Dimension(
        df, keys, metrics.pop("n_rows"), metrics.pop("n_bytes"), null_is_key, metrics
    )


@contextmanager
def resident(table: Dimension) -> Iterator[Dimension]:
    """Persist a large `table`, partitioned and sorted by its single numeric key, until exit."""
    if table.is_small:
        yield table
        return
    (key,), slots = table.keys, task_slots(table.frame.sparkSession)
    partitions = max(math.ceil(table.n_bytes / MAX_HASHED_BYTES), slots)
    with kept_in_place(
        table.frame.repartition(partitions, key).sortWithinPartitions(key)
    ) as df:
        yield replace(table, frame=df, is_resident=not table.null_is_key)


def lookup(df: DataFrame, *dimensions: Dimension, how: str = "left") -> DataFrame:
    """Join `df` to each dimension on its keys, all of which must be columns of `df`.

    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    large_tables = [table for table in dimensions if not table.is_small]
    n_rows, hot_key_filters = _sample_keys(df, large_tables)
    can_tile = how in ("left", "inner") and not any(
        table.is_resident for table in large_tables
    )
    if can_tile and (bands := _choose_band_counts(df, n_rows, large_tables)):
        return _tiled_join(
            df, dimensions, _build_tile_axes(bands, large_tables, hot_key_filters), how
        )
    joined, filter_iter = df, iter(hot_key_filters)
    for table in dimensions:
        if table.is_small:
            joined = _join(
                joined, F.broadcast(table.frame), table.keys, table.null_is_key, how
            )
        elif table.is_resident and how == "left":
            joined = _colocated_join(joined, table, next(filter_iter))
        else:
            joined = _salted_join(joined, table, next(filter_iter), how)
    return joined


def detect_hot_keys(df: DataFrame, *keys: str) -> tuple[float, Column]:
    """Sample `df` and return its estimated row count and a predicate for hot values of `keys`."""
    n_rows, (is_hot,) = _sample_keys(df, [Dimension(df, keys, n_rows=0, n_bytes=0)])
    return n_rows, is_hot


def _bytes_sql(column: StructField) -> str:
    """Return SQL for a value's stored size in bytes: one word plus any variable-length data."""
    dtype, value = column.dataType, f"`{column.name}`"
    if isinstance(dtype, StringType | BinaryType):
        return f"{WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"{WORD_BYTES} * (3 + coalesce(array_size({value}), 0))"
    if isinstance(dtype, ArrayType | MapType | StructType):
        raise TypeError(f"The size of {column.simpleString()} cannot be measured")
    return str(WORD_BYTES)


def _key_hash_sql(table: Dimension) -> str:
    # Cast so that both sides hash a key identically, even if one stores it in a narrower type.
    types = dict(table.frame.dtypes)
    keys = ", ".join(f"try_cast(`{key}` AS {types[key]})" for key in table.keys)
    return f"xxhash64({keys})"


def _sample_keys(
    df: DataFrame, tables: Sequence[Dimension]
) -> tuple[float, list[Column]]:
    """Sample `df` once and return its estimated row count and a hot key predicate per table.

    The sample affects only partitioning, not the join result.
    """
    if not tables:
        return 0, []

    # The trailing constant in the array counts all sampled rows.
    key_hashes = [_key_hash_sql(table) for table in tables]
    top_keys = (
        df.sample(HOT_KEY_SAMPLE, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(key_hashes)}, 0L)) AS (number, fingerprint)"
        )
        .groupBy("number", "fingerprint")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "fingerprint")
        .take(
            len(tables) * min(4 * shuffle_partitions(df.sparkSession), MAX_HOT_KEYS) + 1
        )
    )
    hot_key_filters = []
    for index, key_hash in enumerate(key_hashes):
        hot_hashes = ", ".join(
            f"{row.fingerprint}L" for row in top_keys if row.number == index
        )
        hot_key_filters.append(
            F.expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else F.lit(False)
        )
    n_sampled = sum(row["count"] for row in top_keys if row.number == len(tables))
    return n_sampled / HOT_KEY_SAMPLE, hot_key_filters


class _TileAxis(NamedTuple):
    """One join key's axis of the tile grid: its hash, hot key predicate, band count and stride."""

    fingerprint: Column
    is_hot: Column
    n_bands: int
    stride: int


def _choose_band_counts(
    df: DataFrame, n_rows: float, tables: Sequence[Dimension]
) -> dict:
    """Return the band count per join key, or an empty dict if tiling does not apply.

    Tiling requires exactly two distinct join keys and must save more bytes than it replicates.
    """
    keys = list(dict.fromkeys(table.keys for table in tables))
    if len(keys) != 2:
        return {}
    sizes = [
        max(sum(table.n_bytes for table in tables if table.keys == key), 1)
        for key in keys
    ]
    target_tiles = TILES_PER_SLOT * task_slots(df.sparkSession)
    balanced_bands = min(
        round(math.sqrt(target_tiles * sizes[0] / sizes[1])), target_tiles
    )
    height = max(balanced_bands, math.ceil(sizes[0] / MAX_HASHED_BYTES))
    width = max(
        math.ceil(target_tiles / height), math.ceil(sizes[1] / MAX_HASHED_BYTES)
    )
    replicated_bytes = sizes[0] * (width - 1) + sizes[1] * (height - 1)
    added_row_bytes = sum(table.n_bytes / max(table.n_rows, 1) for table in tables[:-1])
    saved_bytes = n_rows * (
        added_row_bytes + (len(tables) - 1) * WORD_BYTES * len(df.columns)
    )
    return (
        dict(zip(keys, (height, width), strict=True))
        if replicated_bytes < saved_bytes
        else {}
    )


def _build_tile_axes(
    bands: dict, tables: Sequence[Dimension], hot_key_filters: Sequence[Column]
) -> dict:
    keys = [table.keys for table in tables]
    axes = {}
    stride = 1
    for key, n_bands in bands.items():
        i = keys.index(key)
        axes[key] = _TileAxis(
            F.expr(_key_hash_sql(tables[i])), hot_key_filters[i], n_bands, stride
        )
        stride *= n_bands
    return axes


def _tiled_join(
    df: DataFrame, tables: Sequence[Dimension], axes: dict, how: str
) -> DataFrame:
    """Join all `tables` with a single shuffle of `df`, salting hot keys across all their bands."""
    n_tiles = math.prod(axis.n_bands for axis in axes.values())
    salt, tile = _salt(df, n_tiles), F.lit(0)
    for axis in axes.values():
        band_key = F.when(axis.is_hot, F.floor(salt / axis.stride)).otherwise(
            axis.fingerprint
        )
        tile += F.pmod(band_key, F.lit(axis.n_bands)) * axis.stride
    joined = df.withColumn("_tile", tile.cast("int")).repartitionById(n_tiles, "_tile")
    for table in tables:
        if table.is_small:
            joined = _join(
                joined, F.broadcast(table.frame), table.keys, table.null_is_key, how
            )
        else:
            replicated = (
                _replicate_per_tile(table, axes)
                .repartitionById(n_tiles, "_tile")
                .hint("shuffle_hash")
            )
            joined = _join(
                joined, replicated, (*table.keys, "_tile"), table.null_is_key, how
            )
    return joined.drop("_tile")


def _replicate_per_tile(table: Dimension, axes: dict) -> DataFrame:
    """Replicate each dimension row to every `_tile` that may contain matching fact rows."""
    replicated = table.frame.withColumn("_tile", F.lit(0))
    for key, axis in axes.items():
        bands = F.sequence(F.lit(0), F.lit(axis.n_bands - 1))
        if key == table.keys:
            hash_band = F.pmod(axis.fingerprint, F.lit(axis.n_bands)).cast("int")
            bands = F.when(axis.is_hot, bands).otherwise(F.array(hash_band))
        tile = F.col("_tile") + F.col("_band") * axis.stride
        replicated = replicated.withColumn("_band", F.explode(bands)).withColumn(
            "_tile", tile
        )
    return replicated.drop("_band")


def _salt(df: DataFrame, n_salts: int) -> Column:
    # Hash the row's ids and its source partition id. The partition id spreads out exact duplicates,
    # and unlike a random number, both are stable across task retries.
    id_columns = [name for name in df.columns if name.endswith("_id")]
    return F.pmod(F.hash(F.spark_partition_id(), *id_columns), F.lit(n_salts))


def _salted_join(
    df: DataFrame, table: Dimension, is_hot: Column, how: str
) -> DataFrame:
    partitions = shuffle_partitions(df.sparkSession)
    n_salts = max(partitions, MIN_SALTS)
    salt = _salt(df, n_salts)
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    replicated = table.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    if table.n_bytes / partitions <= MAX_HASHED_BYTES:
        # Each dimension partition fits in memory, so use a hash join to avoid sorting.
        replicated = replicated.hint("shuffle_hash")
    return _join(
        salted, replicated, (*table.keys, "_salt"), table.null_is_key, how
    ).drop("_salt")


def _colocated_join(df: DataFrame, table: Dimension, is_hot: Column) -> DataFrame:
    """Left join without shuffling `table`. Hot keys are salted and matched by a broadcast join."""
    (key,) = table.keys
    partition_key = F.when(is_hot, _salt(df, MAX_HOT_KEYS)).otherwise(F.col(key))
    salted = df.withColumns({"_is_hot": is_hot, "_place": partition_key})
    dimension_df = table.frame.withColumnRenamed(key, "_key").hint("merge")
    joined = salted.join(dimension_df, F.expr("_place = _key AND NOT _is_hot"), "left")
    hot_aliases = {name: f"_hot_{name}" for name in table.frame.columns if name != key}
    hot_dimension_df = F.broadcast(
        table.frame.where(is_hot).withColumnsRenamed(hot_aliases)
    )
    return (
        _join(joined, hot_dimension_df, table.keys, table.null_is_key, "left")
        .withColumns(
            {name: F.coalesce(name, alias) for name, alias in hot_aliases.items()}
        )
        .drop("_is_hot", "_place", "_key", *hot_aliases.values())
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, ...],
    null_is_key: bool,
    how: str,
) -> DataFrame:
    names = {key: f"_key_{key}" for key in keys}
    # A null-safe comparison on `_tile` would make Spark shuffle the rows again.
    operators = dict.fromkeys(keys, "<=>" if null_is_key else "=") | {"_tile": "="}
    condition = " AND ".join(
        f"`{key}` {operators[key]} `{name}`" for key, name in names.items()
    )
    return left.join(right.withColumnsRenamed(names), F.expr(condition), how).drop(
        *names.values()
    )
