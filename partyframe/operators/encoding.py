"""Label and one-hot encoding.

Values are compared as exact strings and sorted by code point. Missing values are converted to the
string `nan`, so they share a class with that literal string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from partyframe.functions.columns import (
    array_sql,
    literal_sql,
    quoted,
    require_columns,
    select_columns,
)
from partyframe.functions.numbers import null_if_missing_sql
from partyframe.plans.joins import (
    SizedFrame,
    dimension_join,
    measured,
    estimate_size_in_bytes,
)
from partyframe.plans.ordering import sort_with_row_index
from partyframe.plans.storage import checkpoint_frame
from partyframe.session import map_concurrently, local_frame

MISSING_CLASS = "nan"
DROP_STRATEGIES = (None, "first", "if_binary")
MAX_INDICATOR_COLUMNS = 10_000
ONE_HOT_SUFFIX = "_hot"

# Class lists up to this size (about 100 short values) use an inline array lookup instead of a join.
MAX_INLINE_BYTES = 8 << 10

_CLASSES_SCHEMA = (
    "column_name string, class_value string, code bigint, n_classes bigint"
)


@dataclass(frozen=True)
class LabelEncoder:
    """Replaces each value with its class index. Classes not seen during fitting are encoded as null.

    Low-cardinality columns store their classes in `listed`. Other columns use a distributed lookup
    table of `_class_text` and `_class_code`, so they can have as many classes as rows.
    """

    spark: SparkSession
    listed: Mapping[str, Sequence[str]]
    tables: Mapping[str, SizedFrame]

    @property
    def classes(self) -> DataFrame:
        """The fitted classes as `column_name`, `class_value`, `code` and the column's `n_classes`."""
        inline_rows = [
            (name, label, code, len(labels))
            for name, labels in self.listed.items()
            for code, label in enumerate(labels)
        ]
        lookup_frames = [
            table.frame.selectExpr(
                literal_sql(name),
                "_class_text",
                "_class_code",
                literal_sql(table.n_rows),
            )
            for name, table in self.tables.items()
        ]
        return reduce(
            DataFrame.union,
            lookup_frames,
            local_frame(self.spark, inline_rows, _CLASSES_SCHEMA),
        )

    def transform(self, frame: DataFrame) -> DataFrame:
        index_exprs = {
            name: _class_index_sql(frame, name, self.listed[name])
            for name in frame.columns
            if name in self.listed
        }
        encoded = frame.withColumns(
            {
                name: F.expr(f"nullif({expr}, 0) - 1")
                for name, expr in index_exprs.items()
            }
        )
        for name in [name for name in frame.columns if name in self.tables]:
            with_join_key = encoded.withColumn(
                "_class_text", F.expr(_class_sql(frame, name))
            )
            joined = dimension_join(
                with_join_key, self.tables[name], ["_class_text"], "left"
            )
            encoded = select_columns(
                joined.withColumn(name, col("_class_code")), frame.columns
            )
        return encoded


@dataclass(frozen=True)
class OneHotEncoder:
    """Drops each encoded column and appends a 0.0/1.0 indicator column `<column>_<category>` per category."""

    categories: Mapping[str, Sequence[str]]

    def indicator_names(self, name: str) -> list[str]:
        """Return the indicator column names for an encoded column, in category order."""
        return [f"{name}_{category}" for category in self.categories[name]]

    def transform(self, frame: DataFrame) -> DataFrame:
        encoded_columns = [name for name in self.categories if name in frame.columns]
        passthrough = [name for name in frame.columns if name not in self.categories]
        index_exprs, indicators = {}, {}
        for index, name in enumerate(encoded_columns):
            index_exprs[f"_place{index}"] = F.expr(
                _class_index_sql(frame, name, self.categories[name])
            )
            for category_index, indicator in enumerate(
                self.indicator_names(name), start=1
            ):
                indicators[indicator] = f"double(_place{index} = {category_index})"
        return (
            frame.withColumns(index_exprs)
            .selectExpr(*map(quoted, passthrough), *indicators.values())
            .toDF(*passthrough, *indicators)
        )


@dataclass(frozen=True)
class SparseOneHotEncoder:
    """Replaces each encoded column with `<column>_hot`, the index of its active indicator.

    The index is null for dropped or unseen categories. `indicators` holds each indicator's `number`,
    `name`, source `column_name` and `category`. It stays distributed, so cardinality is not limited.
    """

    indicators: DataFrame
    _numbers: LabelEncoder

    def transform(self, frame: DataFrame) -> DataFrame:
        names = [
            f"{name}{ONE_HOT_SUFFIX}" if name in self._numbers.tables else name
            for name in frame.columns
        ]
        return self._numbers.transform(frame).toDF(*names)


def build_label_encoder(classes: DataFrame, columns: Sequence[str]) -> LabelEncoder:
    """Build an encoder for `columns` from a `classes` table of `column_name`, `class_value` and `code`."""

    def build_lookup_table(name: str) -> SizedFrame:
        column_classes = classes.filter(col("column_name") == name)
        return measured(
            column_classes.selectExpr(
                "class_value as _class_text", "code as _class_code"
            )
        )

    return LabelEncoder(
        classes.sparkSession,
        {},
        map_concurrently(classes.sparkSession, columns, build_lookup_table),
    )


def fit_label_encoder(frame: DataFrame, columns: Sequence[str]) -> LabelEncoder:
    """Assign zero-based codes to each column's classes. The table is scanned once for all columns."""
    spark = frame.sparkSession
    classes = checkpoint_frame(_distinct_classes(frame, columns))
    sizes = (
        classes.groupBy("column_no")
        .agg(F.count("*"), estimate_size_in_bytes(classes.schema))
        .collect()
    )
    lookup_sizes = {
        index: (n_rows, n_bytes)
        for index, n_rows, n_bytes in sizes
        if n_bytes > MAX_INLINE_BYTES
    }

    inline_classes = {
        name: [] for index, name in enumerate(columns) if index not in lookup_sizes
    }
    for index, label in sorted(
        classes.filter(~col("column_no").isin(*lookup_sizes)).collect()
    ):
        inline_classes[columns[index]].append(label)

    def build_lookup_table(name: str) -> SizedFrame:
        column_classes = classes.filter(f"column_no = {columns.index(name)}").select(
            "_class_text"
        )
        return SizedFrame(
            sort_with_row_index(column_classes, [col("_class_text")], "_class_code"),
            *lookup_sizes[columns.index(name)],
        )

    return LabelEncoder(
        spark,
        inline_classes,
        map_concurrently(
            spark, [columns[index] for index in lookup_sizes], build_lookup_table
        ),
    )


def fit_onehot_encoder(
    frame: DataFrame,
    columns: Sequence[str],
    drop: str | None = None,
    max_columns: int = MAX_INDICATOR_COLUMNS,
) -> OneHotEncoder:
    """Collect each column's categories, sorted with `nan` last.

    `drop` omits the first category of every column (`first`) or of columns with exactly two
    (`if_binary`). Categories become part of the schema, so exceeding `max_columns` raises a ValueError.
    `fit_sparse_onehot_encoder` has no such limit.
    """
    _check_drop_strategy(drop)
    classes = _distinct_classes(frame, columns).limit(max_columns + 1).collect()
    if len(classes) > max_columns:
        raise ValueError(
            f"columns {list(columns)} have more than {max_columns} categories; encode them as sparse"
        )

    categories = {name: [] for name in columns}
    for index, label in sorted(
        classes,
        key=lambda row: (row["_class_text"] == MISSING_CLASS, row["_class_text"]),
    ):
        categories[columns[index]].append(label)
    for name, labels in categories.items():
        if _should_drop_first(drop, len(labels)):
            categories[name] = labels[1:]

    encoder = OneHotEncoder(categories)
    name_counts = Counter(name for name in frame.columns if name not in categories)
    name_counts.update(
        indicator for name in columns for indicator in encoder.indicator_names(name)
    )
    collisions = [name for name, count in name_counts.items() if count > 1]
    if collisions:
        raise ValueError(
            f"one-hot encoding would give several columns the names {collisions}"
        )
    return encoder


def fit_sparse_onehot_encoder(
    frame: DataFrame, columns: Sequence[str], drop: str | None = None
) -> SparseOneHotEncoder:
    """Index the indicators from 0 in `fit_onehot_encoder` order, without collecting them to the driver."""
    _check_drop_strategy(drop)
    if collisions := [
        f"{name}{ONE_HOT_SUFFIX}"
        for name in columns
        if f"{name}{ONE_HOT_SUFFIX}" in frame.columns
    ]:
        raise ValueError(
            f"one-hot encoding would give several columns the names {collisions}"
        )
    classes = checkpoint_frame(_distinct_classes(frame, columns))
    sort_keys = [
        col("column_no"),
        col("_class_text") == MISSING_CLASS,
        col("_class_text"),
    ]
    if drop:
        class_stats = (
            classes.groupBy("column_no")
            .agg(F.count("*"), F.min(struct(*sort_keys)))
            .collect()
        )
        for index, n_classes, first in class_stats:
            if _should_drop_first(drop, n_classes):
                classes = classes.filter(
                    f"column_no != {index} or _class_text != {literal_sql(first['_class_text'])}"
                )
    indexed = sort_with_row_index(classes, sort_keys, "number").selectExpr(
        "number",
        f"{array_sql(columns, 'string')}[column_no] as column_name",
        "_class_text as category",
        "concat(column_name, '_', category) as name",
    )
    class_codes = indexed.selectExpr(
        "column_name", "category as class_value", "number as code"
    )
    indicators = indexed.select("number", "name", "column_name", "category")
    return SparseOneHotEncoder(indicators, build_label_encoder(class_codes, columns))


def _check_drop_strategy(drop: object) -> None:
    if drop not in DROP_STRATEGIES:
        raise ValueError(f"drop must be one of {DROP_STRATEGIES}, not {drop!r}")


def _should_drop_first(drop: str | None, n_categories: int) -> bool:
    return drop == "first" or (drop == "if_binary" and n_categories == 2)


def _class_sql(frame: DataFrame, name: str) -> str:
    return f"coalesce(string({null_if_missing_sql(frame, name)}), '{MISSING_CLASS}')"


def _class_index_sql(frame: DataFrame, name: str, classes: Sequence[str]) -> str:
    """Build SQL for the one-based index of a column's value in `classes`, or 0 if not found."""
    return f"array_position({array_sql(classes, 'string')}, {_class_sql(frame, name)})"


def _distinct_classes(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns or len(set(columns)) < len(columns):
        raise ValueError(
            f"encoding needs one or more different columns, not {list(columns)}"
        )
    require_columns(frame, columns)
    values_sql = ", ".join(_class_sql(frame, name) for name in columns)
    return frame.selectExpr(
        f"posexplode(array({values_sql})) as (column_no, _class_text)"
    ).distinct()
