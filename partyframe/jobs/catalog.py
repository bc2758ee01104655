"""Job registry, keyed by a request's `task_type`."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from partyframe.jobs import evaluation, intersection, modelling, preparation, reports
from partyframe.jobs.config import JobConfig
from partyframe.operators.alignment import JointTable
from partyframe.operators.fitted import Transformer
from partyframe.session import CASE_SENSITIVE_CONF, create_child_session

JOBS: dict[str, Callable[[SparkSession, JobConfig], dict[str, Any]]] = {
    "psi": intersection.run_intersection,
    "standard_scaler": preparation.run_standard_scaler,
    "minmax_scaler": preparation.run_minmax_scaler,
    "label_encoder": preparation.run_label_encoder,
    "onehot_encoder": preparation.run_onehot_encoder,
    "equal_width_binning": preparation.run_equal_width_binning,
    "quantile_binning": preparation.run_quantile_binning,
    "fillna": preparation.run_fillna,
    "table_statistics": reports.run_table_statistics,
    "pearson_correlation": reports.run_pearson_correlation,
    "vif": reports.run_vif,
    "biclassification_eval": evaluation.run_binary_evaluation,
    "regression_eval": evaluation.run_regression_evaluation,
    "ss_lr": modelling.run_regression_training,
    "ss_lr_predict": modelling.run_regression_prediction,
    "ss_xgb": modelling.run_tree_training,
    "ss_xgb_predict": modelling.run_tree_prediction,
}

_log = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    task_config: Mapping[str, Any],
    aligned: Mapping[str, JointTable] | None = None,
    on_fit: Callable[[Transformer], None] | None = None,
) -> dict[str, Any]:
    """Run the job selected by `task_type` and return its result. Raise ValueError for an invalid request.

    The job runs in a child session, so its settings never leak into the caller's. A workflow that already
    has the joint table for an input field can pass it in `aligned` to skip the read and join.
    `on_fit` receives a preparation job's fitted transformer, so it can be applied without reading the output files.
    """
    config = JobConfig(task_config, aligned=aligned, on_fit=on_fit)
    task_type = config.text("task_type")
    if task_type not in JOBS:
        raise ValueError(
            f"unknown task_type {task_type!r}; the known ones are {sorted(JOBS)}"
        )
    start_time = time.monotonic()
    result = JOBS[task_type](create_child_session(spark, CASE_SENSITIVE_CONF), config)
    _log.info("%s finished in %.1f seconds", task_type, time.monotonic() - start_time)
    if config.has("quarantine"):
        result["quarantined_records"] = {
            party: config.quarantined[party] for party in config.paths("quarantine")
        }
    return result
