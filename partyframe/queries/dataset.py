"""The input tables for the queries, each stored as `<name>.parquet` in one directory.

- `party_a` (a lender), `party_b` (the label owner) and `party_c` (a carrier, with many
  rows per entity) hold different columns for overlapping entities.
- `csv_records` holds uploaded CSV files as one row per record, and `party_lines` others as one row per line.
- `class_scores` and `value_scores` hold scored files.
- `saved_models` is a model registry.
- `status_events`, `job_runs`, `task_chains` and `chain_tasks` are the job service's own records.
  `status_messages` holds raw status events as published by workers, one JSON string each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from partyframe.jobs.catalog import run_job
from partyframe.operators.alignment import JointTable, align_parties
from partyframe.operators.fitted import Transformer
from partyframe.operators.parties import Party
from partyframe.plans.storage import new_work_dir
from partyframe.session import map_concurrently
from partyframe.sources.csv_records import parse_csv_lines
from partyframe.sources.tables import read_table

PARTIES = ("party_a", "party_b", "party_c")
MODEL_PARTIES = ("party_a", "party_b")
LABEL_PARTY = "party_b"
KEYS = {"party_a": "uid", "party_b": "uid", "party_c": "id"}
ROW_NUMBER_COLUMNS = {"party_a": "a_row", "party_b": "b_row", "party_c": "c_row"}

PROFILE_COLUMNS = ["age", "income", "education_years", "work_years"]
USAGE_COLUMNS = ["calls", "amount", "traffic_mb"]
MODEL_FEATURES = [f"f{index}" for index in range(10)]


class Dataset:
    """Provides access to the tables in `data_dir` and a working directory for one query's outputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self._data_dir = spark, data_dir

    def path(self, table_name: str) -> str:
        return f"{self._data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name))

    def party(self, name: str) -> Party:
        return Party(self.table(name), [KEYS[name]], ROW_NUMBER_COLUMNS[name])

    def parties(self, names: Sequence[str] = PARTIES) -> dict[str, Party]:
        return map_concurrently(self.spark, names, self.party)

    def joint(self) -> JointTable:
        """Join the lender and the label owner on their shared entities, using each party's first row per entity."""
        return align_parties(self.parties(MODEL_PARTIES))

    @cached_property
    def work_folder(self) -> str:
        return new_work_dir(self.spark, "query")

    def output(self, name: str) -> str:
        return f"{self.work_folder}/{name}"

    def inputs(self, names: Sequence[str] = MODEL_PARTIES) -> dict[str, str]:
        """Return each party's table path, for use as job inputs."""
        return {name: self.path(name) for name in names}

    def outputs(
        self, step: str, names: Sequence[str] = MODEL_PARTIES
    ) -> dict[str, str]:
        """Return each party's output path for `step`, under the working directory."""
        return {name: self.output(f"{name}/{step}") for name in names}

    def matching(self, names: Sequence[str] = MODEL_PARTIES) -> dict[str, Any]:
        """Return the join key and row order settings that a job uses to align these parties."""
        return {
            "keys": {name: [KEYS[name]] for name in names},
            "row_order": {name: ROW_NUMBER_COLUMNS[name] for name in names},
        }

    def registered(self, model_id: str) -> dict[str, str]:
        """Return the job settings that reference a model in the registry."""
        return {"model_registry": self.path("saved_models"), "model_id": model_id}

    def run(
        self,
        task_type: str,
        parties: Sequence[str] = MODEL_PARTIES,
        aligned: Mapping[str, JointTable] | None = None,
        on_fit: Callable[[Transformer], None] | None = None,
        **settings: Any,
    ) -> dict[str, Any]:
        """Run a job on these parties' files, or on their joint tables if provided in `aligned`."""
        join_settings = self.matching(parties) if parties else {}
        return run_job(
            self.spark,
            {"task_type": task_type, **join_settings, **settings},
            aligned,
            on_fit,
        )

    def csv_files(
        self, files: Mapping[str, tuple[str, Mapping[str, str]]]
    ) -> dict[str, DataFrame]:
        """Parse each party's CSV file in `party_lines` into a typed DataFrame, given its file name and schema."""
        lines = self.table("party_lines")

        def parse_party_file(party: str) -> DataFrame:
            file_name, schema = files[party]
            return parse_csv_lines(lines, file_name).typed(schema)

        return map_concurrently(self.spark, files, parse_party_file)

    def delivered(self, paths: Mapping[str, str]) -> DataFrame:
        """Read a job's per-party output files and join them on `uid`."""
        tables = map_concurrently(
            self.spark, paths.values(), lambda path: read_table(self.spark, path)
        )
        return reduce(lambda left, right: left.join(right, "uid"), tables.values())


def union_with_source(
    dfs: Mapping[str, DataFrame], source_column: str = "party"
) -> DataFrame:
    """Union the DataFrames by position, prepending a column that identifies each row's source."""
    return reduce(
        DataFrame.union,
        [
            df.select(lit(source).alias(source_column), "*")
            for source, df in dfs.items()
        ],
    )
