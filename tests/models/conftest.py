from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.brute_force import logistic
from tests.support import INF, NAN, table


class Sample(NamedTuple):
    """A training DataFrame and its labelled rows as NumPy arrays, with NaN for missing feature values."""

    frame: DataFrame
    columns: dict[str, np.ndarray]
    labels: np.ndarray
    amounts: np.ndarray


@pytest.fixture(scope="session")
def sample(spark) -> Sample:
    rng, n_rows = np.random.default_rng(7), 900
    a = rng.normal(size=n_rows)
    b = rng.normal(size=n_rows)
    c = rng.integers(-1, 2, n_rows).astype(float)
    labels = (rng.random(n_rows) < logistic(1.5 * a - b + a * c - 0.5)).astype(int)
    amounts = 20 + 3 * a - 2 * b * c + rng.normal(size=n_rows)
    b[::20] = NAN
    rows = list(
        zip(
            range(n_rows),
            a,
            np.where(np.arange(n_rows) % 40, b, INF),
            c,
            labels.tolist(),
            amounts,
        )
    )
    unlabelled = [(-1, 9.0, 9.0, 1.0, None, None), (-2, 9.0, None, 1.0, -1, NAN)]
    df = table(
        spark,
        "id int, a double, b double, `c.d` double, label int, amount double",
        rows + unlabelled,
    )
    return Sample(df, {"a": a, "b": b, "c.d": c}, labels, amounts)
