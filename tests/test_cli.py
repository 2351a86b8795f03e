"""Tests for the CLI and the job catalog."""

import inspect

import pytest

from fitloom.catalog import JOBS
from fitloom.cli import main, parse_options
from fitloom.operators.factorization import FactorSettings


def test_every_job_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]


def test_list_prints_summary_for_every_job(capsys):
    main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_job_options(capsys):
    main(["describe", "recommender_report"])

    assert "gender = 'F'" in capsys.readouterr().out


def test_options_are_cast_to_type_of_default_value():
    options = parse_options(
        JOBS["recommender_report"], ["seeker=13", "gender=1", 'settings={"rank": 4}']
    )

    assert options == {"seeker": 13, "gender": "1", "settings": FactorSettings(rank=4)}


@pytest.mark.parametrize("option", ["colour=red", "seeker=me", 'settings={"size": 4}'])
def test_rejects_invalid_options_before_running_job(option):
    with pytest.raises(SystemExit):
        main(["run", "recommender_report", "nowhere", "--set", option])


def test_run_saves_and_prints_result(spark, sample_dir, out_dir, workspace, capsys):
    main(["run", "wine_preview", sample_dir, "--out-dir", out_dir, "--set", "n_rows=3"])

    assert workspace.read("result").count() == 3
    assert "fixed_acidity" in capsys.readouterr().out
