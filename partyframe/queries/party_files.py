"""Queries that ingest, join, transform and split the parties' files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from partyframe.jobs.tables import write_party_tables
from partyframe.jobs.uploads import assemble_by_position, ingest_uploads
from partyframe.queries.dataset import Dataset
from partyframe.session import map_concurrently, local_frame
from partyframe.sources.delivery import commit_json
from partyframe.sources.tables import count_records
from partyframe.sources.uploads import infer_file_schemas

UPLOAD_SCHEMA = {
    "uid": "string",
    "age": "double",
    "score": "double",
    "segment": "string",
    "note": "string",
}

# File name and schema of each party's file in `party_lines`. These files have no join key.
KEYLESS_FILES = {
    "a": ("rows_a.csv", {"age": "double", "income": "double", "remark": "string"}),
    "b": (
        "rows_b.csv",
        {"spend": "double", "work_years": "double", "occupation": "string"},
    ),
}


def party_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded records with an explicit schema and quarantine invalid ones with their rejection reason."""
    data = Dataset(spark, data_dir)
    valid_df, invalid_df = ingest_uploads(
        data.table("csv_records"),
        UPLOAD_SCHEMA,
        data.output("rows"),
        data.output("quarantine"),
    )
    return valid_df.unionByName(invalid_df.drop("csv_text"), allowMissingColumns=True)


def party_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each uploaded file from all of its records."""
    return infer_file_schemas(Dataset(spark, data_dir).table("csv_records"))


def vertical_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lender's and the label owner's tables, returning one row per matched entity."""
    return Dataset(spark, data_dir).joint().frame


def vertical_assemble_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two CSV files with no shared key by row position, preserving row order in each party's output."""
    data = Dataset(spark, data_dir)
    output_paths, quarantine_paths = (
        data.outputs(step, list(KEYLESS_FILES)) for step in ("share", "quarantine")
    )
    joined_df, report = assemble_by_position(
        spark, data.csv_files(KEYLESS_FILES), output_paths, quarantine_paths
    )
    commit_json(spark, data.output("report.json"), report)
    fields = {
        name: dtype
        for _, schema in KEYLESS_FILES.values()
        for name, dtype in schema.items()
    }
    output_schema = {
        "row_no": "bigint",
        **fields,
        "a_problem": "string",
        "b_problem": "string",
    }
    if joined_df is None:
        return local_frame(
            spark,
            [],
            ", ".join(f"{name} {dtype}" for name, dtype in output_schema.items()),
        )
    return joined_df.select(*output_schema)


def party_split_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the joint table into one CSV per owner and read it back. The round trip must be lossless."""
    data = Dataset(spark, data_dir)
    joint_table = data.joint()
    paths = data.outputs("share")
    written = write_party_tables(joint_table, paths)
    row_counts = map_concurrently(
        spark, paths, lambda party: count_records(spark, paths[party])
    )
    commit_json(
        spark,
        data.output("report.json"),
        {"written": written, "records": row_counts, "owners": joint_table.owners},
    )
    return data.delivered(paths).select(
        "uid", "income", "debt_ratio", "city", "remark", "occupation", "spend"
    )


def party_custom_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the lender's city names and derive two features in pandas, without exposing them to the label owner."""

    def derive_lender_features(lender_pdf: pd.DataFrame) -> pd.DataFrame:
        income = lender_pdf["income"].where(lender_pdf["income"] >= 0)
        debt = (income * lender_pdf["debt_ratio"]).replace([np.inf, -np.inf], np.nan)
        city = (
            lender_pdf["city"]
            .astype("string")
            .str.normalize("NFKC")
            .str.strip()
            .str.title()
        )
        return pd.DataFrame(
            {"city": city, "log_income": np.log1p(income), "debt": debt}
        )

    joint_table = Dataset(spark, data_dir).joint()
    return joint_table.apply(
        "party_a", derive_lender_features, "city string, log_income double, debt double"
    ).frame
