import json

import pytest

from partyframe.sources.delivery import REPLACED_FOLDER, OutputCommitter, commit_json
from partyframe.sources.files import StagedOutput, file_name_for
from tests.support import INF, NAN, list_visible_and_staged_outputs


def test_outputs_are_committed_together_on_context_exit(spark, tmp_path):
    with OutputCommitter(spark) as committer:
        for name in ("a", "b"):
            committer.files.write_text(committer.draft(str(tmp_path / name)), name)
        assert not (tmp_path / "a").exists()
    assert list_visible_and_staged_outputs(tmp_path) == ["a", "b"]


def test_failed_job_preserves_existing_output_and_discards_staged_files(
    spark, tmp_path
):
    (tmp_path / "a").write_text("earlier")
    with pytest.raises(KeyError), OutputCommitter(spark) as committer:
        for name in ("a", "b"):
            committer.files.write_text(committer.draft(str(tmp_path / name)), "new")
        raise KeyError
    assert (
        list_visible_and_staged_outputs(tmp_path) == ["a"]
        and (tmp_path / "a").read_text() == "earlier"
    )


def test_failed_publish_is_rolled_back(spark, tmp_path, monkeypatch):
    original_publish = StagedOutput.publish

    def publish_or_fail(staged_output):
        if staged_output.destination.endswith("/b"):
            raise OSError("the disk is full")
        original_publish(staged_output)

    monkeypatch.setattr(StagedOutput, "publish", publish_or_fail)
    with pytest.raises(OSError), OutputCommitter(spark) as committer:
        for name in ("a", "b"):
            (tmp_path / name).write_text("earlier")
            committer.files.write_text(committer.draft(str(tmp_path / name)), "new")
    assert [
        (tmp_path / name).read_text()
        for name in list_visible_and_staged_outputs(tmp_path)
    ] == ["earlier", "earlier"]


def test_rerun_overwrites_output_and_backs_up_previous_version(spark, tmp_path):
    for run in (1, 2):
        commit_json(spark, str(tmp_path / "report.json"), {"run": run})
    assert json.loads((tmp_path / "report.json").read_text()) == {"run": 2}
    assert [
        json.loads(path.read_text())
        for path in (tmp_path / REPLACED_FOLDER).glob("*.json")
    ] == [{"run": 1}]


@pytest.mark.parametrize(
    "outputs", [["data"], ["data/party/x"], ["a", "a"], ["a", "a/b"], ["a/b", "x/../a"]]
)
def test_rejects_output_paths_overlapping_inputs_or_each_other(
    spark, tmp_path, outputs
):
    with pytest.raises(ValueError, match="output"), OutputCommitter(
        spark, [f"{tmp_path}/data/party"]
    ) as committer:
        for output in outputs:
            committer.draft(f"{tmp_path}/{output}")


def test_reports_are_standard_json_in_utf8(spark, tmp_path):
    commit_json(
        spark, str(tmp_path / "new" / "report.json"), {"größe": [NAN, {"x": -INF}, 1.5]}
    )
    text = (tmp_path / "new" / "report.json").read_text(encoding="utf-8")
    assert "größe" in text and json.loads(text) == {"größe": [None, {"x": None}, 1.5]}


def test_ids_map_to_unique_non_hidden_file_names():
    names = list(
        map(
            file_name_for,
            ["a/b", "a~2f~b", "a_b", "..", "../x", "_x", ".x", "é", "a:b"],
        )
    )
    assert len(set(names)) == len(names)
    assert not any(
        "/" in name or ":" in name or name.startswith(("_", ".")) for name in names
    )
