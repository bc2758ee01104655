"""Tests for cluster behaviour that small results do not reveal: column pruning, shuffles and task retries."""

import re

import pytest
from pyspark import TaskContext

from partyframe.models.boosting import BoostingParams, train_trees
from partyframe.models.regression import train_regression
from partyframe.operators.binning import fit_quantile_bins
from partyframe.operators.encoding import fit_label_encoder
from partyframe.operators.evaluation import roc_points
from partyframe.operators.intersection import intersect
from partyframe.operators.parties import Party
from partyframe.plans import joins
from partyframe.queries.catalog import QUERIES
from partyframe.sources.tables import count_records, write_table
from tests.support import assert_rows, get_physical_plan

OPERATORS = {
    "intersection": lambda df: intersect(
        {"a": Party(df, ["key"]), "b": Party(df, ["id"])}, "a"
    ).collect(),
    "label encoding": lambda df: fit_label_encoder(df, ["key"]).transform(df).collect(),
    "quantile bins": lambda df: fit_quantile_bins(df, ["x"]).transform(df).collect(),
    "curve": lambda df: roc_points(df, "label", "x").collect(),
    "regression": lambda df: [train_regression(df, ["x"], "label").model.weights],
    "boosting": lambda df: train_trees(
        df, ["x"], "label", BoostingParams(2, 2, subsample=0.5), ["id"]
    ).nodes,
}


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    columns = [
        "id",
        "if(id % 3 = 0, 0, id * 2) as key",
        "sin(id) as x",
        "int(sin(id) > cos(id * 7)) as label",
    ]
    return spark.range(900, numPartitions=3).selectExpr(*columns)


def fail_first_attempt(df):
    """Return the same rows, but make every task that reads them fail at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_results(rows, operator):
    assert_rows(
        OPERATORS[operator](fail_first_attempt(rows)), OPERATORS[operator](rows)
    )


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, rows, tmp_path):
    assert (
        write_table(fail_first_attempt(rows), str(tmp_path / "t"))
        == count_records(spark, str(tmp_path / "t"))
        == 900
    )
    assert joins.measured(fail_first_attempt(rows)).n_rows == 900


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fillna_median", 0),
        ("job_request_audit", 0),
        ("status_lost_stages", 1),
        ("vertical_assemble", 2),
    ],
)
def test_no_table_is_shuffled_more_than_once(
    spark, data_root, shuffles_only, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_scoring_reads_only_keys_and_features(spark, data_root, capsys):
    QUERIES["lr_sigmoid_variants"](spark, str(data_root / "sf0.001")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    read_columns = {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert {"uid", "a_row", "b_row"} < read_columns and not read_columns & {
        "remark",
        "city",
        "employer",
        "label",
    }
    assert plan.count("PushedFilters: [IsNotNull(uid)]") == 2
