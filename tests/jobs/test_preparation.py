import pytest

from partyframe.jobs import catalog
from partyframe.jobs.catalog import run_job
from tests.support import read_csv_folder, write_csv_file

# Each job's settings and the bank's expected age and city output for ID 079.
JOBS = {
    "standard_scaler": (
        {"columns": ["age", "visits"], "with_std": False},
        {"age": "29.0", "city": "rome"},
    ),
    "minmax_scaler": (
        {"columns": ["age", "visits"], "feature_range": [-2, 2]},
        {"age": "2.0", "city": "rome"},
    ),
    "equal_width_binning": (
        {"columns": ["age"], "n_bins": 3},
        {"age": "2", "city": "rome"},
    ),
    "quantile_binning": (
        {"columns": ["age"], "bin_num": 10},
        {"age": "9", "city": "rome"},
    ),
    "fillna": (
        {"columns": ["age"], "method": "median"},
        {"age": "99.0", "city": "rome"},
    ),
    "label_encoder": ({"columns": ["city"]}, {"age": "99", "city": "2"}),
    "onehot_encoder": (
        {"columns": ["city"], "drop": "none"},
        {"age": "99", "city_Rome": "0.0", "city_rome": "1.0", "city_nan": "0.0"},
    ),
}


@pytest.fixture
def run(spark, party_files, outputs):
    def run_task(task_type, **settings):
        paths = {"input_data": party_files, "output_data": outputs("out")}
        return run_job(spark, {"task_type": task_type, **paths, **settings})

    return run_task


@pytest.mark.parametrize("task_type", JOBS)
def test_each_party_gets_its_own_columns_for_intersected_ids(run, outputs, task_type):
    settings, expected = JOBS[task_type]
    result = run(task_type, **settings)
    bank, shop = (
        {row.pop("id"): row for row in read_csv_folder(path)}
        for path in outputs("out").values()
    )
    assert result["output_paths"] == outputs("out") and result["output_rows"] == {
        "bank": 60,
        "shop": 60,
    }
    assert bank["079"] == expected | {"risk": bank["079"]["risk"]}
    assert (
        list(shop["079"]) == ["visits", "note", "label"]
        and shop["079"]["note"] == '1.50 "net",\nno. 79'
    )


@pytest.mark.parametrize("task_type", JOBS)
def test_rejects_invalid_requests_before_writing_output(
    run, outputs, party_files, tmp_path, task_type
):
    overrides_by_error = {
        "unknown columns.*height": {"columns": ["age", "height"]},
        "one or more column names": {"columns": []},
        "key columns": {"columns": ["id"]},
        "same parties": {"output_data": {"bank": outputs("out")["bank"]}},
        "does not exist": {
            "input_data": party_files | {"shop": str(tmp_path / "absent.csv")}
        },
    }
    for message, overrides in overrides_by_error.items():
        with pytest.raises(ValueError, match=message):
            run(task_type, **JOBS[task_type][0] | overrides)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_columns_default_to_all_compatible_non_key_columns(run):
    assert run("standard_scaler")["scaled_columns"] == [
        "risk",
        "age",
        "visits",
        "label",
    ]
    assert run("fillna", strategy="constant", fill_value="none")["filled_columns"] == [
        "city",
        "note",
    ]


def test_duplicate_keys_keep_first_row_in_file_order(
    run, outputs, party_files, tmp_path
):
    bank_path = write_csv_file(
        tmp_path / "bank.csv",
        ["id", "age"],
        [("021", ""), ("022", 9), ("021", 1), ("022", 2)],
    )
    run("fillna", input_data=party_files | {"bank": bank_path}, columns=["age"])
    assert [row["age"] for row in read_csv_folder(outputs("out")["bank"])] == [
        "9.0",
        "9.0",
    ]


def test_keyless_files_preserve_row_order_across_chained_jobs(
    run, outputs, tmp_path, shuffles_only
):
    ages = [(7 * index) % 501 for index in range(501)]
    input_paths = {
        "bank": write_csv_file(tmp_path / "bank.csv", ["age"], [*zip(ages), ["NA"]]),
        "shop": write_csv_file(
            tmp_path / "shop.csv",
            ["line", "visits"],
            [(index, 1) for index in range(502)],
        ),
    }
    run(
        "minmax_scaler",
        input_data=input_paths,
        output_data=outputs("scaled"),
        columns=["age"],
    )
    run("fillna", input_data=outputs("scaled"), columns=["age"])
    bank, shop = map(read_csv_folder, outputs("out").values())
    assert [float(row["age"]) for row in bank] == pytest.approx(
        [*(age / 500 for age in ages), 0.5]
    )
    assert [int(row["line"]) for row in shop] == list(range(502))


def test_downstream_job_distinguishes_indicator_columns_by_case(run, outputs):
    run("onehot_encoder", output_data=outputs("encoded"), columns=["city"])
    run(
        "minmax_scaler",
        input_data=outputs("encoded"),
        columns=["city_rome"],
        feature_range=[5, 7],
    )
    pairs = {
        (row["city_Rome"], row["city_rome"])
        for row in read_csv_folder(outputs("out")["bank"])
    }
    assert pairs == {("1.0", "5.0"), ("0.0", "7.0"), ("0.0", "5.0")}


def test_numeric_looking_categories_remain_distinct(run, outputs, tmp_path):
    seats = [
        "001",
        "01",
        "1",
        "1.0",
        "10000000000000000001",
        "10000000000000000002",
        "1D",
        "1F",
    ]
    inputs = {
        "bank": write_csv_file(
            tmp_path / "seats.csv",
            ["seat", "digits"],
            zip(seats, [*seats[:6], "NA", ""]),
        )
    }
    config = {
        "input_data": inputs,
        "output_data": {"bank": outputs("out")["bank"]},
        "columns": ["seat", "digits"],
    }
    run("label_encoder", **config)
    assert [
        row["seat"] + row["digits"] for row in read_csv_folder(outputs("out")["bank"])
    ][-3:] == ["55", "66", "76"]
    assert run("onehot_encoder", **config)["new_columns"]["digits"] == [
        f"digits_{text}" for text in [*seats[:6], "nan"]
    ]


def test_sparse_encoding_ignores_max_columns_and_isolates_indicators_by_party(
    run, outputs
):
    sparse_settings = {
        "sparse": True,
        "indicator_output": outputs("names"),
        "max_columns": 2,
        "drop": "first",
    }
    assert (
        run("onehot_encoder", columns=["city", "note"], **sparse_settings)[
            "n_indicators"
        ]
        == 2 + 59
    )
    indicators = {
        (row["number"], row["name"])
        for row in read_csv_folder(outputs("names")["bank"])
    }
    assert indicators == {("0", "city_rome"), ("1", "city_nan")}
    active_index_by_id = {
        row["id"]: row["city_hot"] for row in read_csv_folder(outputs("out")["bank"])
    }
    assert [active_index_by_id[key] for key in ("021", "022", "023")] == ["", "0", "1"]


def test_job_does_not_modify_caller_session_config(spark, monkeypatch):
    def read_session_configs(job_session, _):
        conf_keys = ("spark.sql.caseSensitive", "spark.sql.session.timeZone")
        return [
            session.conf.get(key)
            for session in (job_session, spark)
            for key in conf_keys
        ]

    monkeypatch.setitem(catalog.JOBS, "probe", read_session_configs)
    assert run_job(spark, {"task_type": "probe"}) == [
        "true",
        "America/St_Johns",
        "false",
        "America/St_Johns",
    ]
