"""Tests for the command-line interface."""

from datetime import date

import pytest

from numeraire.cli import build_parser, main
from numeraire.jobs import JOBS
from numeraire.plans.quality import history_gaps
from numeraire.sinks.warehouse import SILVER, Warehouse
from tests.support import assert_frames_equal


@pytest.mark.parametrize("name", JOBS)
def test_every_job_requires_only_input_argument(name):
    args = build_parser().parse_args([name, "--input", "somewhere"])
    assert getattr(args, "run_year", date.today().year) == date.today().year


def test_writes_result_using_given_parameters(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "gaps")
    assert (
        main(
            [
                "history_gaps",
                "--input",
                small_dir,
                "--latest-year",
                "2015",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(result_path),
        history_gaps(spark, small_dir, latest_year=2015),
    )


def test_passes_run_year_and_corrections_to_job(spark, small_dir, tmp_path, capsys):
    path_args = ["--input", small_dir, "--output", str(tmp_path)]
    assert (
        main(
            [
                "indicator_silver",
                *path_args,
                "--run-year",
                "2025",
                "--correct",
                "true_kilograms",
            ]
        )
        == 0
    )
    properties = (
        Warehouse(spark, str(tmp_path)).table(SILVER, "gdp_ppp_silver").properties()
    )
    assert (properties["run_year"], properties["corrections"]) == (
        2025,
        ["true_kilograms"],
    )
    assert "percentage_change" in capsys.readouterr().out
