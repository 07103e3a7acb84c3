import os
import uuid

import pytest

from airshed.cli import main
from airshed.sources.tables import table_path
from tests.support import (
    make_archive_call,
    make_poll_calls,
    responses,
    write_city_files,
)


@pytest.fixture
def airshed(spark):
    def run_cli(*args: str, **options) -> int:
        return main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ],
            spark,
        )

    return run_cli


@pytest.fixture
def inputs(spark, tmp_path):
    def write_inputs(calls: list[tuple]) -> dict:
        responses(spark, *calls).write.parquet(str(tmp_path / "calls"))
        return dict(
            zip(
                ("responses", "city_list", "directory"),
                (tmp_path / "calls", *write_city_files(tmp_path)),
            )
        )

    return write_inputs


def test_live_run_and_streams_share_relative_home_path(
    airshed, inputs, tmp_path, capsys
):
    home = os.path.relpath(tmp_path / "home")
    calls = [*make_poll_calls("A", 0, 70), *make_poll_calls("A", 30, 90)]
    assert (
        airshed(
            "live-run", home=home, namespace=f"test_{uuid.uuid4().hex}", **inputs(calls)
        )
        == 0
    )
    assert "Aldrovia" in capsys.readouterr().out
    assert list(tmp_path.glob("home/warehouse/fct_weather_readings/editions/*/part-*"))

    followup_options = {"home": home, "namespace": f"test_{uuid.uuid4().hex}"}
    assert (
        airshed(
            "sql",
            f"SELECT sum(european_aqi) FROM {followup_options['namespace']}_stg_weather",
            **followup_options,
        )
        == 0
    )
    assert "|160 " in capsys.readouterr().out
    assert airshed("live-run", step="check", **followup_options) == 0
    with pytest.raises(SystemExit):
        airshed("live-run", step="load-directory", **followup_options)

    for job, expected_output in (
        ("poll-outages", " 1800|"),
        ("unhealthy-alerts", " 90|"),
    ):
        assert airshed("stream", job, landing=f"{home}/landing", home=home) == 0
        assert expected_output in capsys.readouterr().out


def test_dashboard_and_export_read_backfill_output(airshed, inputs, tmp_path):
    hourly_data = {"time": ["2025-06-01T00:00"], "temperature_2m": [4], "pm10": [20]}
    calls = [
        make_archive_call(city, "once", endpoint, **hourly_data)
        for city in "AB"
        for endpoint in ("weather", "air_quality")
    ]
    assert airshed("backfill", output=tmp_path, **inputs(calls)) == 0
    assert (
        airshed(
            "dashboard", history=tmp_path, output=tmp_path / "panels", metric="pm10"
        )
        == 0
    )
    assert len(list(tmp_path.glob("panels/*/*"))) == 10
    assert (
        airshed("export", history=tmp_path, output=tmp_path / "csv", country="Aldrovia")
        == 0
    )
    (exported_file,) = tmp_path.glob("csv/part-*")
    assert [line.split(",")[0] for line in exported_file.read_text().splitlines()] == [
        "city",
        "A",
    ]


def test_export_and_query_reject_non_empty_output_directory(
    airshed, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    assert (
        airshed(
            "export", history=table_path(awkward_dir, "hourly_history"), output=tmp_path
        )
        == 1
    )
    assert airshed("query", "rows_per_city", data_dir=awkward_dir, output=tmp_path) == 1
    assert os.listdir(tmp_path) == ["notes.txt"]
    assert (
        airshed("query", "rows_per_city", data_dir=awkward_dir, output=tmp_path / "new")
        == 0
    )


def test_compacting_a_missing_store_fails(airshed, tmp_path):
    assert (
        airshed("compact", processed=tmp_path / "typo", output=tmp_path / "compacted")
        == 1
    )
    assert not os.listdir(tmp_path)
