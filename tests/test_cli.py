"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from hourcast import cli
from hourcast.jobs.serving import VIEWS
from hourcast.queries import catalog
from tests.made_up import make_bulletin, format_hour_label, write_data_folder
from tests.outcomes import listed

OFF_HOUR_BULLETIN = make_bulletin(1, "10-01 05:30", "10-01 07:00")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: hourcast {command}" in capsys.readouterr().out


def test_readme_lists_every_command_query_and_view():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in (*cli.COMMANDS, *catalog(), *VIEWS)
        if f"`{name}`" not in readme
    ] == []


def test_jobs_accept_locations_as_arguments(spark, stored, table, capsys):
    cli.main(["publish-hours", stored([OFF_HOUR_BULLETIN]), table], spark)
    assert listed(spark.table(table), "Hour") == [
        format_hour_label("10-01 05:30"),
        format_hour_label("10-01 06:30"),
    ]
    cli.main(["compact", table], spark)
    assert "partition='2024-10'" in capsys.readouterr().out


def test_query_command_writes_to_output_directory(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, bulletins=[OFF_HOUR_BULLETIN])
    output_dir = str(tmp_path / "out")
    cli.main(["query", "forecast_timeline", data_dir, "--output", output_dir], spark)
    periods = listed(spark.read.parquet(output_dir), "first_hour", "last_hour")
    assert periods == [
        (format_hour_label("10-01 05:00"), format_hour_label("10-01 07:00"))
    ]
    with pytest.raises(SystemExit, match="Choose from"):
        cli.main(["query", "horoscope", data_dir], spark)


def test_sql_command_exposes_pipeline_stages_as_views(spark, stored, capsys):
    statement = """
        SELECT max(hour_label), sum(cover) FROM hour_spine
        JOIN cloud_layers USING (seq) JOIN station_summary USING (station_id, hour_label)"""
    cli.main(["sql", stored([OFF_HOUR_BULLETIN]), statement], spark)
    assert "|2024-10-01 06:30:00|150" in capsys.readouterr().out
