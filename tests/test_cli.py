"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from churnlab import cli
from churnlab.domain import DOWNGRADE, UPGRADE
from churnlab.incremental.ingest import IngestedLog
from churnlab.plans import labelling, quality
from tests.builders import collect_by_key, event, to_log_line


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_job_catalogue_matches_job_docstrings():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*?) \|", catalogue, re.MULTILINE)
    )
    assert documented_jobs == {name: job.__doc__ for name, job in cli.jobs().items()}


def test_result_is_printed_or_written_to_parquet(spark, awkward_dir, tmp_path, capsys):
    cli.main(["label_prevalence", awkward_dir])
    assert "downgrade" in capsys.readouterr().out
    cli.main(["label_prevalence", awkward_dir, "--result", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_job_writes_output_to_out_dir(spark, tmp_path):
    (tmp_path / "day.json").write_text(to_log_line(event(1, "a")))
    cli.main(
        [
            "ingest_log_files",
            str(tmp_path / "day.json"),
            "--out-dir",
            str(tmp_path / "log"),
        ]
    )
    assert IngestedLog(spark, str(tmp_path / "log")).read().count() == 1


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("validate_log_files", 1),
        ("infer_log_files_schema", 17),
        ("stream_log_files", 2),
    ],
)
def test_raw_file_jobs_return_expected_row_counts(spark, tmp_path, job, rows):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "day.json").write_text(
        "\n".join(to_log_line(event(n, "a")) for n in (1, 2))
    )
    out_dir_args = (
        ["--out-dir", str(tmp_path / "out")] if job.startswith("stream") else []
    )
    cli.main(
        [
            job,
            str(tmp_path / "raw"),
            "--result",
            str(tmp_path / "result"),
            *out_dir_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == rows


def test_rescoring_requires_saved_models(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been committed"):
        cli.main(["rescore_current_users", awkward_dir, "--out-dir", str(tmp_path)])


def test_ingests_log_without_event_ids_into_data_dir(spark, tmp_path):
    # Synthetic subscription changes share a timestamp, so line order is the only tiebreaker.
    changes = [("a", UPGRADE), ("b", DOWNGRADE), ("a", DOWNGRADE), ("b", UPGRADE)]
    records = [
        {"ts": 1, "userId": user_id, "page": page, "firstName": "Ann"}
        for user_id, page in changes
    ]
    raw_path = tmp_path / "log.json"
    raw_path.write_text("\n".join(map(json.dumps, records)))
    assert (
        quality.validate_log_files(spark, str(raw_path), number_lines=True)
        .first()
        .accepted
        == 4
    )

    output_args = [
        "--out-dir",
        f"{tmp_path}/log",
        "--result",
        f"{tmp_path}/activity_log.parquet",
    ]
    cli.main(["ingest_log_files", str(raw_path), "--number-lines", *output_args])
    labels = collect_by_key(labelling.user_labels(spark, str(tmp_path)), "user_id")
    assert (labels["a"].downgrade, labels["b"].downgrade) == (1, 0)
