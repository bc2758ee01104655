"""DataFrame helpers and column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from partyframe.functions.columns import quoted
from partyframe.plans.storage import new_work_dir
from partyframe.session import session_settings, get_shuffle_partitions

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def word_count(col_name: str = "text") -> Column:
    """Count the words in a text column."""
    return regexp_count(text_or_empty(col_name), lit(WORD))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def pack_rows(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `helper_cols` can be added without name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_cols.items()],
    )


def unpack_rows(df: DataFrame, *helper_cols: str) -> DataFrame:
    """Flatten the `row` struct from `pack_rows` and append `helper_cols`, replacing fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in helper_cols
    ]
    return df.selectExpr(
        *[f"row.{quoted(name)}" for name in original_cols], *helper_cols
    )


def row_identity_hash(docs: DataFrame) -> Column:
    """Hash `doc_id` and, if present, `text`. Including the text avoids skew from null or duplicate ids."""
    return xxhash64("doc_id", "text") if "text" in docs.columns else xxhash64("doc_id")


def tie_breaker(df: DataFrame) -> Column:
    """Hash the `row` struct from `pack_rows`, as a final sort key that keeps task retries deterministic."""
    unhashable = ("map<", "variant")
    types = {
        field.name: field.dataType.simpleString() for field in df.schema["row"].dataType
    }
    return xxhash64(
        *[
            col("row")[name]
            for name in types
            if not any(dtype in types[name] for dtype in unhashable)
        ]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to handle skewed groups.

    Each aggregate is `(F.sum, F.min or F.max, value)`, and keys must be non-null. Groups are split into
    buckets by a hash of `salt_col`, so only one partial aggregate per bucket enters the group's window.
    """
    salted_df = df.withColumn(
        "_cell", pmod(xxhash64(salt_col), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_keys = [*keys, "_cell"]
    partial_df = salted_df.groupBy(*salted_keys).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, salted_keys).drop("_cell")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    spark = df.sparkSession
    path = new_work_dir(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
