"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of the shingles, the prefixes of two similar sets overlap. A pair is a
candidate only if this holds under each of several orderings (Rong et al., Efficient and scalable
processing of string similarity join, 2013). Each candidate is then verified against its shingle sets.

Candidate document pairs are never materialized. Documents are grouped into units by a blocking key,
and the prefix filters are first intersected for pairs of units. Each unit (the `host`) is then
compared with all its smaller candidate units (each a `guest`) at once, in tiles of bounded size.
Within a tile, the filters are intersected per document pair and the remaining pairs are verified.

When only connected components are needed, an initial sorted-neighbourhood pass links documents
that are close in anchor order. Each large component then becomes a single unit that is not compared
with itself, so the cost of a duplicate group is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from partyframe.llm.components import component_roots
from partyframe.llm.corpus import (
    pack_rows,
    materialize,
    unpack_rows,
    with_group_aggregates,
)
from partyframe.llm.shingles import (
    CLASS_WIDTHS,
    SimilarityParams,
    build_ordered_shingle_sets,
)
from partyframe.llm.tasks import slice_batches
from partyframe.llm.tiles import find_verified_pairs
from partyframe.plans.joins import dimension_join, lookup_join, measured

# Approximate size limits for each side of a tile, in shingles or sets, whichever is reached first.
TILE_SHINGLES = 1 << 17
TILE_SETS = 512

# Components of at least this size get their own unit.
LARGE_COMPONENT = 32

_PAIR_COLUMNS = ("node", "root", "n_common", "n_union")
_PAIR_SCHEMA = ", ".join(f"{name} long" for name in _PAIR_COLUMNS)
_TILE_COLUMNS = ("n_shingles", "shared", "prefixes")


@dataclass(frozen=True)
class SimilarityJoin:
    """The similarity graph of a corpus.

    Rows with identical shingle sets form an equivalence class, identified by its smallest id.

    `members` has one row per input row: `doc_id`, `n_shingles`, `class_id`, `class_size` and `n_links`
    (the number of other rows similar to it). `links` has one row per pair of similar classes:
    `first_id` (the smaller id), `second_id`, `n_common` and `n_union`.
    """

    members: DataFrame
    links: DataFrame


def similarity_components(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` per input row.

    `component_id` is the smallest id in the connected component. Null and empty texts have no shingles
    and remain singletons. Rows that share an id form one node with the edges of all their texts.
    A row with a null id has no edges and a null component.
    """
    sets_df = build_ordered_shingle_sets(docs, similarity)
    with_roots_df = sets_df.join(
        _find_component_roots(sets_df, similarity), col("doc_id") == col("node"), "left"
    )
    return with_roots_df.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its `similarity_components` cluster, with columns unchanged."""
    duplicate_ids = measured(
        _find_component_roots(
            build_ordered_shingle_sets(docs, similarity), similarity
        ).select("node")
    )
    return unpack_rows(
        pack_rows(docs, node=col("doc_id")).join(
            duplicate_ids.as_join_side(), "node", "left_anti"
        )
    )


def similarity_join(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> SimilarityJoin:
    """Find all similar pairs of distinct texts and each row's match count, without expanding duplicates into pairs.

    A row with no words or a null id forms a singleton class with no edges. Rows that share an id are
    counted separately, so two classes may have the same id. Empty input produces empty DataFrames.
    """
    sets_df = build_ordered_shingle_sets(docs, similarity)
    classes_df = materialize(_assign_equivalence_classes(sets_df))
    representatives_df = classes_df.filter("set_id = head").select(
        "head", "class_id", "class_size"
    )
    distinct_sets_df = _filter_linkable_sets(sets_df).join(
        representatives_df, col("set_id") == col("head"), "left_semi"
    )
    pairs_df = _distinct_pairs(distinct_sets_df, "set_id", similarity)
    for endpoint in ("node", "root"):
        class_lookup_df = representatives_df.selectExpr(
            f"head as {endpoint}", f"struct(class_id, class_size) as {endpoint}_class"
        )
        pairs_df = lookup_join(
            materialize(pairs_df), class_lookup_df, [endpoint], "inner"
        )
    pairs_df = materialize(pairs_df)

    endpoints_df = pairs_df.selectExpr(
        "stack(2, node, root_class.class_size, root, node_class.class_size) as (head, n_rows)"
    )
    cross_class_counts_df = endpoints_df.groupBy("head").agg(
        F.sum("n_rows").alias("n_outside")
    )
    members_df = lookup_join(
        classes_df, cross_class_counts_df, ["head"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "class_id",
        "class_size",
        "class_size - 1 + coalesce(n_outside, 0) as n_links",
    )
    id_cols = "node_class.class_id, root_class.class_id"
    links_df = pairs_df.selectExpr(
        f"least({id_cols}) as first_id",
        f"greatest({id_cols}) as second_id",
        "n_common",
        "n_union",
    )
    return SimilarityJoin(members_df, links_df)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return each pair of similar documents once: `first_id` (the smaller id), `second_id`, `n_common`, `n_union`.

    The output is quadratic in the size of a duplicate group. Use `similarity_join` to collapse identical sets.
    """
    pairs_df = _distinct_pairs(
        _filter_linkable_sets(build_ordered_shingle_sets(docs, similarity)),
        "doc_id",
        similarity,
    )
    return pairs_df.selectExpr(
        "root as first_id", "node as second_id", "n_common", "n_union"
    )


def _assign_equivalence_classes(sets_df: DataFrame) -> DataFrame:
    """Group identical sets, assigning each a `class_id`, `class_size` and `head` (the representative's `set_id`)."""
    # A set can only equal another if all its shingles (eight bytes each) are shared.
    content_key = "if(doc_id is not null and length(shared) = 8 * n_shingles, sha2(shared, 256), string(set_id))"
    keyed_df = materialize(
        sets_df.selectExpr(
            "set_id", "doc_id", "n_shingles", f"{content_key} as content"
        )
    )
    sort_key = struct(col("doc_id").alias("class_id"), col("set_id").alias("head"))
    grouped_df = with_group_aggregates(
        keyed_df,
        ["content"],
        "set_id",
        first=(F.min, sort_key),
        class_size=(F.sum, lit(1)),
    )
    return grouped_df.select("set_id", "doc_id", "n_shingles", "first.*", "class_size")


def _distinct_pairs(
    sets_df: DataFrame, node: str, similarity: SimilarityParams
) -> DataFrame:
    members_df = sets_df.selectExpr(
        "set_id", "n_shingles", "prefixes", f"{node} as node", "anchors[0] as unit"
    )
    return _pairs_across_nodes(
        sets_df, members_df, similarity, spanning=False
    ).distinct()


def _filter_linkable_sets(sets_df: DataFrame) -> DataFrame:
    return sets_df.filter("anchor_frequency is not null and doc_id is not null")


def _find_component_roots(
    all_sets_df: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    sets_df = _filter_linkable_sets(all_sets_df)
    roots_df = component_roots(
        materialize(_links_between_neighbours(sets_df, similarity))
    )
    large_components = measured(
        roots_df.groupBy("root")
        .count()
        .filter(col("count") + 1 >= LARGE_COMPONENT)
        .toDF("node", "large")
    )
    with_roots_df = sets_df.join(
        roots_df, col("doc_id") == col("node"), "left"
    ).withColumn("node", coalesce("root", "doc_id"))
    members_df = dimension_join(
        with_roots_df, large_components, ["node"], "left"
    ).selectExpr(
        "set_id",
        "n_shingles",
        "prefixes",
        "node",
        "if(large is null, anchors[0], xxhash64(node)) as unit",
    )
    remaining_links_df = materialize(
        _pairs_across_nodes(sets_df, members_df, similarity, spanning=True).select(
            "node", "root"
        )
    )
    return component_roots(roots_df.union(remaining_links_df))


def _tile_weight() -> Column:
    return least(
        greatest("n_shingles", lit(TILE_SHINGLES // TILE_SETS)), lit(TILE_SHINGLES)
    )


def _links_between_neighbours(
    sets_df: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Find most edges needed for the components by sorting sets by anchor and comparing them within tiles.

    Sets with a frequent anchor are processed twice, in different random orders, to connect their tiles.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in slice_batches(batches, "weight", TILE_SHINGLES):
            yield from _pair_table(
                find_verified_pairs(pa.table(tile), similarity, spanning=True)
            ).to_batches()

    exploded_anchors = posexplode(
        F.slice(
            "anchors",
            1,
            when(col("anchor_frequency") > LARGE_COMPONENT, 2).otherwise(1),
        )
    )
    entries_df = sets_df.select(
        col("doc_id").alias("node"),
        *_TILE_COLUMNS,
        exploded_anchors.alias("turn", "anchor"),
    )
    sort_keys = ["turn", "anchor", xxhash64("turn", "node")]
    sorted_df = entries_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumns({"side": lit(0), "weight": _tile_weight()}).mapInArrow(
        find_links, _PAIR_SCHEMA
    )


def _pairs_across_nodes(
    sets_df: DataFrame,
    members_df: DataFrame,
    similarity: SimilarityParams,
    spanning: bool,
) -> DataFrame:
    """Find similar pairs of sets that belong to different nodes. Some pairs may appear twice.

    `members_df` maps each set to its `node` and `unit`.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _pair_table(find_verified_pairs(tile, similarity, spanning))

    members_df = materialize(members_df)
    assignments = measured(
        _assign_units_to_tiles(
            materialize(_plan_unit_comparisons(members_df, similarity))
        )
    )
    assigned_df = dimension_join(members_df, assignments, ["unit"], "inner").select(
        "set_id", "node", "visits"
    )
    exploded_df = sets_df.join(assigned_df, "set_id").select(
        "set_id", "node", *_TILE_COLUMNS, inline("visits")
    )
    # Hash each set to one chunk on its own side and replicate it to every chunk on the opposite side.
    replicated_df = exploded_df.selectExpr(
        "*",
        "pmod(xxhash64(set_id), n_own) as own",
        "explode(sequence(0, n_facing - 1)) facing",
    )
    chunk_exprs = [
        "if(side = 1, own, facing) as guest_chunk",
        "if(side = 1, facing, own) as host_chunk",
    ]
    tiled_df = replicated_df.selectExpr(
        "node", *_TILE_COLUMNS, "side", "host", *chunk_exprs
    )
    return tiled_df.groupBy("host", "guest_chunk", "host_chunk").applyInArrow(
        verify_tile, _PAIR_SCHEMA
    )


def _candidate_units(members_df: DataFrame) -> DataFrame:
    """Return pairs of distinct units (`one`, `other`) that share a prefix shingle under every ordering."""
    prefixes_df = members_df.select(
        "unit", posexplode("prefixes").alias("order", "prefix")
    )
    inverted_index_df = prefixes_df.select(
        "unit", "order", explode("prefix").alias("shingle")
    ).distinct()
    left_df, right_df = (
        inverted_index_df.withColumnRenamed("unit", name) for name in ("one", "other")
    )
    matches_df = left_df.join(right_df, ["order", "shingle"]).filter("one < other")
    order_counts_df = matches_df.groupBy("one", "other").agg(
        expr("bit_count(bit_or(shiftleft(1, order))) as n_orders")
    )
    return order_counts_df.filter(col("n_orders") == len(CLASS_WIDTHS)).select(
        "one", "other"
    )


def _plan_unit_comparisons(
    members_df: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the unit pairs to compare, as statistics for the lower-weight `guest` and higher-weight `host`.

    Self-pairs are included. A pair is pruned if all its sets belong to the same node, or if its set
    sizes differ too much to reach the similarity threshold (length filtering).
    """
    stats_struct = struct(
        F.sum(_tile_weight()).alias("weight"),
        "unit",
        F.min("node").alias("first_node"),
        F.max("node").alias("last_node"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    )
    unit_stats = measured(
        materialize(members_df.groupBy("unit").agg(stats_struct.alias("facts")))
    )
    pairs_df = materialize(_candidate_units(members_df)).union(
        unit_stats.frame.select("unit", "unit")
    )
    for col_names in (["one", "a"], ["other", "b"]):
        pairs_df = dimension_join(
            pairs_df,
            replace(unit_stats, frame=unit_stats.frame.toDF(*col_names)),
            col_names[:1],
            "inner",
        )
    numerator, denominator = similarity.ratio
    return (
        pairs_df.filter(
            "least(a.first_node, b.first_node) < greatest(a.last_node, b.last_node)"
        )
        .filter(
            f"least(a.largest, b.largest) * {denominator} >= greatest(a.smallest, b.smallest) * {numerator}"
        )
        .selectExpr("least(a, b) as guest", "greatest(a, b) as host")
    )


def _assign_units_to_tiles(comparisons_df: DataFrame) -> DataFrame:
    """Collect each unit's tile assignments in `visits`: the `host`, the unit's `side` and both sides' chunk counts.

    All guests of a host are batched on side 1, so a large host is not replicated for every small guest.
    """
    hosts_df = comparisons_df.groupBy(col("host.unit").alias("host")).agg(
        ceil(F.sum("guest.weight") / TILE_SHINGLES).alias("n_guest"),
        ceil(F.max("host.weight") / TILE_SHINGLES).alias("n_host"),
    )
    chunk_counts = measured(hosts_df)
    guests_df = dimension_join(
        comparisons_df.selectExpr("guest.unit", "host.unit as host"),
        chunk_counts,
        ["host"],
        "inner",
    )
    assignments_df = guests_df.selectExpr(
        "unit", "host", "1 as side", "n_guest as n_own", "n_host as n_facing"
    ).union(chunk_counts.frame.selectExpr("host", "host", "2", "n_host", "n_guest"))
    return assignments_df.groupBy("unit").agg(
        collect_list(struct(*assignments_df.columns[1:])).alias("visits")
    )


def _pair_table(pairs: Iterable[tuple[int, ...]]) -> pa.Table:
    columns = list(zip(*pairs)) or [()] * len(_PAIR_COLUMNS)
    return pa.table([pa.array(column, pa.int64()) for column in columns], _PAIR_COLUMNS)
