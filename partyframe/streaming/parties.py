"""Streaming intersection and scoring jobs for parties backed by streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from partyframe.functions.columns import to_columns, require_numeric
from partyframe.models.objectives import prediction_columns
from partyframe.models.store import Model
from partyframe.operators.parties import Party, check_keys, key_types_differ
from partyframe.plans.joins import dimension_join, lookup_join, measured
from partyframe.plans.storage import cached
from partyframe.session import run_concurrently
from partyframe.streaming.runtime import StreamJob
from partyframe.streaming.tables import AppendTable, KeyedTable


def streaming_intersection(receiver: Party, other: Party, folder: str) -> StreamJob:
    """Append each receiver row to `matched` once the other party has sent the same join key.

    Spark's stream-stream join would keep every row in state indefinitely and send all rows for a key
    to one task. This job stores only the other party's distinct keys and the unmatched rows. A
    pending row is emitted exactly once, by the batch in which the other party first sends its key.
    Each batch reads only the stored buckets for its keys, without shuffling them if the key set is small.
    """
    parties = {"receiver": receiver, "other": other}
    check_keys(parties)
    join_keys = [f"key{index}" for index in range(len(receiver.keys))]
    cast_to_string = key_types_differ(parties)
    receiver_rows = receiver.keyed().select(
        *receiver.key_values(join_keys, cast_to_string), struct("*").alias("row")
    )
    other_keys = other.keyed().select(*other.key_values(join_keys, cast_to_string))

    matched_table = AppendTable(f"{folder}/matched", receiver.frame)
    pending_table = AppendTable(f"{folder}/waiting", receiver_rows, join_keys)
    key_table = AppendTable(f"{folder}/keys", other_keys, join_keys)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known_keys = new_keys = measured(
            batch.filter("row is null").select(*join_keys).distinct()
        )
        if batch_id > 0:
            batch_keys = measured(batch.select(*join_keys).distinct())
            candidate_keys = key_table.read(before=batch_id, near=batch_keys.frame)
            existing_keys = measured(
                candidate_keys.join(batch_keys.as_join_side(), join_keys, "left_semi")
            )
            new_keys = measured(
                new_keys.frame.join(
                    existing_keys.as_join_side(), join_keys, "left_anti"
                )
            )
            known_keys = measured(new_keys.frame.union(existing_keys.frame))

        pending_matches = dimension_join(
            pending_table.read(batch_id, near=new_keys.frame),
            new_keys,
            join_keys,
            "left_semi",
        ).select("row")
        flagged_keys = replace(
            known_keys, frame=known_keys.frame.withColumn("is_known", lit(True))
        )
        incoming_rows = dimension_join(
            batch.filter("row is not null"), flagged_keys, join_keys, "left"
        )
        # Recomputing a broadcast join is cheaper than caching its result.
        with nullcontext() if known_keys.fits_broadcast else cached(incoming_rows):
            matched_rows = (
                incoming_rows.filter("is_known").select("row").union(pending_matches)
            )
            writes = [
                lambda: matched_table.append(matched_rows.select("row.*"), batch_id),
                lambda: pending_table.append(
                    incoming_rows.filter("is_known is null"), batch_id
                ),
                lambda: key_table.append(new_keys.frame, batch_id),
            ]
            run_concurrently(batch.sparkSession, writes)
        key_table.fold(batch_id)
        pending_table.fold(
            batch_id,
            lambda df: lookup_join(
                df, key_table.read(before=batch_id + 1), join_keys, "left_anti"
            ),
        )

    return StreamJob(
        receiver_rows.unionByName(other_keys, allowMissingColumns=True),
        folder,
        on_batch,
        {"matched": matched_table},
    )


def streaming_scorer(
    streaming_party: Party,
    static_party: Party,
    model: Model,
    keep_columns: Sequence[str],
    folder: str,
) -> StreamJob:
    """Join each streaming row to the static party's first row for its key, then score it.

    `predictions` contains `keep_columns` and the prediction, but none of the static party's values.
    The static features are deduplicated by key once, on the first run, rather than in every batch.
    """
    parties = {"arriving": streaming_party, "stored": static_party}
    check_keys(parties)
    join_keys = [f"_key{index}" for index in range(len(static_party.keys))]
    cast_to_string = key_types_differ(parties)
    lookup_columns = [
        name
        for name in dict.fromkeys(model.features)
        if name not in streaming_party.frame.columns
    ]
    require_numeric(static_party.frame, lookup_columns)
    stream_columns = [
        name
        for name in dict.fromkeys([*keep_columns, *model.features])
        if name not in lookup_columns
    ]
    stream = streaming_party.keyed().select(
        *streaming_party.key_values(join_keys, cast_to_string),
        *to_columns(stream_columns),
    )
    static_features = static_party.first_rows().select(
        *static_party.key_values(join_keys, cast_to_string), *to_columns(lookup_columns)
    )

    def score(enriched_df: DataFrame) -> DataFrame:
        return model.predict(enriched_df).select(
            *to_columns(keep_columns), *prediction_columns(model.objective)
        )

    prediction_table = AppendTable(
        f"{folder}/predictions", score(stream.join(static_features, join_keys))
    )
    feature_table = KeyedTable(f"{folder}/features", static_features, join_keys)
    feature_table.start_from(static_features)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The first batch processes the backlog, which likely needs most of the feature table anyway.
        lookup_df = (
            feature_table.joined_with(batch.select(*join_keys).distinct())
            if batch_id > 0
            else feature_table.read()
        )
        prediction_table.append(
            score(lookup_join(batch, lookup_df, join_keys, "inner")), batch_id
        )

    return StreamJob(stream, folder, on_batch, {"predictions": prediction_table})
