"""Many-to-one joins that handle skewed join keys.

Spark's built-in skew handling only splits a join that reads its shuffles directly. The lookup side
here is nearly always an aggregate, which rules that out, so hot keys are salted explicitly.
A side is broadcast only after its size has been measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from partyframe.functions.columns import (
    column,
    to_columns,
    hash_sql,
    literal_sql,
    quoted,
)
from partyframe.plans.storage import checkpoint_with_metrics
from partyframe.session import get_shuffle_partitions

# Approximate row count at which a key is hot. Such a key appears about 100 times in the detection sample.
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLE_HITS = 100

# Only the most frequent keys are salted. Any other key has less than 1/4096 of the rows and joins as usual.
MAX_SALTED_KEYS = 4096

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame with its row count and a conservative estimate of its hash table size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def as_join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def measured(frame: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        frame, n_rows=count("*"), n_bytes=estimate_size_in_bytes(frame.schema)
    )
    return SizedFrame(checkpointed_df, **metrics)


def estimate_size_in_bytes(schema: StructType) -> Column:
    """Build the aggregate expression that computes `SizedFrame.n_bytes` for this schema."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)
    row_bytes = " + ".join(
        [literal_sql(fixed_bytes), *filter(None, map(_variable_bytes_sql, schema))]
    )
    return expr(f"coalesce(sum({row_bytes}), 0)")


def first_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order`. Spark prunes each partition before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*to_columns(keys)).orderBy(*order)
    )
    return frame.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a `lookup_df` of any size that has one row per key.

    The rows of a hot key are salted across all shuffle partitions and its lookup row is replicated
    for each salt. Hot key detection affects only load balance, never the result. `how` is `inner`,
    `left`, `left_semi` or `left_anti`.
    """
    hot_hashes = _hot_key_hashes(rows, keys)
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    n_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = f"{hash_sql(keys)} in ({', '.join(map(literal_sql, hot_hashes))})"
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", expr(f"if({is_hot}, spark_partition_id() % {n_salts}, 0)")
    )
    # Cast the join keys, since equal values only hash the same if their types match.
    cast_lookup_df = lookup_df.withColumns(
        {key: column(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def dimension_join(
    rows: DataFrame, dimension: SizedFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if `dimension` is small enough, otherwise fall back to `lookup_join`."""
    if dimension.fits_broadcast:
        return rows.join(dimension.as_join_side(), list(keys), how)
    return lookup_join(rows, dimension.frame, keys, how)


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS)
    sample = rows.selectExpr(f"{hash_sql(keys)} as hash").sample(fraction, seed=0)
    hot_key_counts = (
        sample.groupBy("hash").count().filter(f"count >= {HOT_KEY_ROWS * fraction}")
    )
    return [
        row["hash"]
        for row in hot_key_counts.orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    ]


def _variable_bytes_sql(field: StructField) -> str | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # A small element takes about four times its JSON-encoded size.
        return f"coalesce(4L * octet_length(to_json({quoted(field.name)})), 0)"
    return None
