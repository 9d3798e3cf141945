"""Integration tests for the file workflow, using synthetic downloads on the local filesystem."""

import json
import os
import re
import shutil
import time
from dataclasses import asdict
from pathlib import Path

import pytest

from tests.awkward_tables import SPECS
from tests.builders import (
    QUARTER,
    collect_column,
    collect_records,
    slot,
    utc,
    write_table,
)
from tests.faults import stopped_at
from wattloom.cli import main
from wattloom.jobs.project import Project
from wattloom.plans.files import queries as files
from wattloom.plans.quality.queries import latest_pull_conflicts
from wattloom.sources.clean_files import CleanFiles
from wattloom.sources.specs import DEFAULT_SPECS

CONSUMPTION, PRODUCTION, PRICE = DEFAULT_SPECS

# Twelve slots starting at the first occurrence of the hour that repeats when DST ends.
AUTUMN_DST_SLOTS = [utc("2025-10-26T00:00") + index * QUARTER for index in range(12)]


def write_raw_file(
    folder: Path, spec, suffix: str, rows, reverse: bool = False
) -> None:
    csv_rows = [
        (spec.time_column, spec.value_column),
        *[(t.isoformat(), str(v)) for t, v in rows],
    ]
    text = "".join(
        spec.field_sep.join(row[:: -1 if reverse else 1]) + "\r\n" for row in csv_rows
    )
    folder.mkdir(parents=True, exist_ok=True)
    (folder / spec.file_pattern.replace("*", suffix)).write_text(
        text, "utf-8-sig", newline=""
    )


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    folder = tmp_path / "raw" / "north shore"
    write_raw_file(folder, CONSUMPTION, "2025", zip(AUTUMN_DST_SLOTS, range(100, 112)))
    write_raw_file(
        folder, CONSUMPTION, "2025_r2", [(AUTUMN_DST_SLOTS[0], 99.5)], reverse=True
    )
    write_raw_file(
        folder,
        PRODUCTION,
        "2025",
        [(AUTUMN_DST_SLOTS[0], 50), (AUTUMN_DST_SLOTS[-1], 50)],
    )
    write_raw_file(
        folder, PRICE, "2025", [(AUTUMN_DST_SLOTS[0], 4), (AUTUMN_DST_SLOTS[4], -1)]
    )
    return folder.parent


@pytest.fixture
def project(spark, raw_dir, tmp_path) -> Project:
    return Project(spark, str(raw_dir), str(tmp_path / "out"))


def read_output_lines(tmp_path: Path, series: str) -> tuple[set[str], list[str]]:
    """Return the distinct headers and all data lines from a clean dataset's part files."""
    part_files = sorted(
        (tmp_path / "out/clean" / f"series={series}").glob("*/part-*.csv")
    )
    file_lines = [path.read_text().splitlines() for path in part_files]
    return {lines[0] for lines in file_lines}, [
        line for lines in file_lines for line in lines[1:]
    ]


def test_clean_files_have_expected_columns_and_utc_order(project, raw_dir, tmp_path):
    snapshot = {
        path: path.read_bytes() for path in raw_dir.rglob("*") if path.is_file()
    }
    project.clean()

    headers, rows = read_output_lines(tmp_path, "consumption")
    assert headers == {
        "startTime_local,consumption_mwh_h,is_outlier,year,month,month_name,month_year,"
        "month_year_sort,day,hour"
    }
    assert rows[0] == "2025-10-26 03:00:00,99.5,false,2025,10,Oct,10-2025,202510,26,3"
    assert rows[4].startswith("2025-10-26 03:00:00,104.0,")
    assert [float(row.split(",")[1]) for row in rows] == [99.5, *range(101, 112)]
    assert read_output_lines(tmp_path, "price") == (
        {"year,month,avg_price_eur_mwh"},
        ["2025,10,1.5"],
    )

    [monthly_row] = collect_records(project.monthly_dashboard())
    assert (monthly_row["folder_id"], monthly_row["slots"]) == ("north shore", 12)
    assert monthly_row["avg_price_eur_mwh"] == 1.5
    assert {
        path: path.read_bytes() for path in raw_dir.rglob("*") if path.is_file()
    } == snapshot


def test_output_is_split_only_when_dataset_spans_time_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    endpoints = [(utc("2001-12-20T00:00"), 1), (utc("2002-01-10T00:00"), 2)]
    write_raw_file(tmp_path / "raw", CONSUMPTION, "x", endpoints)
    write_raw_file(tmp_path / "raw", PRODUCTION, "x", [(slot(0), 1), (slot(9_000), 2)])
    specs = [CONSUMPTION, PRODUCTION]
    Project(session, str(tmp_path / "raw"), str(tmp_path / "out"), specs).clean_meters()

    file_counts = [
        len(list(tmp_path.glob(f"out/clean/series={s.series}/*/*.csv"))) for s in specs
    ]
    assert file_counts == [2, 1]
    rows = read_output_lines(tmp_path, "consumption")[1]
    assert (len(rows), rows) == (21 * 96 + 1, sorted(rows))


def test_header_and_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    readings = [(slot(-n), n) for n in range(1, 401)]
    write_raw_file(tmp_path / "raw", CONSUMPTION, "x", readings, reverse=True)
    raw_df = Project(
        session, str(tmp_path / "raw"), str(tmp_path / "out"), [CONSUMPTION]
    ).load()
    assert sorted(raw_df.select("row_no", "value").collect()) == [
        (n, n) for n in range(1, 401)
    ]


def test_unmatched_file_pattern_raises(spark, tmp_path):
    write_raw_file(tmp_path / "raw", CONSUMPTION, "2025", [(AUTUMN_DST_SLOTS[0], 1)])
    project_args = (spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="electricity-production"):
        Project(*project_args).clean_meters()
    with pytest.raises(FileNotFoundError, match="electricity-prices"):
        Project(*project_args, optional_series=["production"]).clean()
    assert not (tmp_path / "out").exists()


def test_validation_reports_zero_byte_file(spark, project, raw_dir, tmp_path):
    (raw_dir / "north shore" / "electricity-prices-hourly-2026.csv").touch()
    assert sorted(collect_column(project.validate(), "status")) == [
        "bad_header",
        "ok",
        "ok",
        "ok",
        "ok",
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/reports/rejected_files"))
    assert collect_column(rejected_df, "file_name") == [
        "electricity-prices-hourly-2026.csv"
    ]


def test_refresh_resumes_after_interruption_and_detects_changes(
    spark, project, raw_dir, tmp_path
):
    with stopped_at(CleanFiles, "write_meter_series"):
        project.refresh()

    restarted = Project(spark, str(raw_dir), str(tmp_path / "out"))
    assert restarted.run_stages() == ["meters", "prices"]
    assert restarted.run_stages() == []
    manifest_df = restarted.refresh().select(
        "series", "files", "raw_rows", "rows_written"
    )
    assert sorted(manifest_df.collect()) == [
        ("consumption", 2, 13, 12),
        ("price", 1, 2, 1),
        ("production", 1, 2, 12),
    ]

    (tmp_path / "out/clean/series=price/_SUCCESS").unlink()
    assert restarted.run_stages() == ["prices"]

    write_raw_file(
        raw_dir / "north shore", PRICE, "2026", [(utc("2026-01-05T00:00"), 9)]
    )
    assert restarted.run_stages(["prices"]) == ["prices"]
    assert read_output_lines(tmp_path, "price")[1] == ["2025,10,1.5", "2026,1,9.0"]


def test_watch_deduplicates_by_file_name_not_arrival_order(project, raw_dir):
    def ingest_prices() -> list[float]:
        return collect_column(
            project.watch().filter("series = 'price'"), "value", "ts_utc"
        )

    assert ingest_prices() == [4, -1]
    write_raw_file(
        raw_dir / "north shore",
        PRICE,
        "2024",
        [(AUTUMN_DST_SLOTS[0], 7), (AUTUMN_DST_SLOTS[8], 8)],
    )
    write_raw_file(
        raw_dir / "north shore", PRICE, "2026", [(AUTUMN_DST_SLOTS[4], 9)], reverse=True
    )
    assert ingest_prices() == [4, 9, 8]


def test_cli_imports_raw_files_and_computes_measure(spark, raw_dir, tmp_path):
    specs_path = tmp_path / "specs.json"
    tables_dir = str(tmp_path / "tables")
    specs_path.write_text(json.dumps([asdict(spec) for spec in DEFAULT_SPECS]))
    assert main(["import", str(raw_dir), tables_dir, "--specs", str(specs_path)]) == 0
    assert (
        main(["query", "price_overlay", tables_dir, "--output-dir", str(tmp_path)]) == 0
    )
    [monthly_row] = collect_records(
        spark.read.parquet(str(tmp_path / "results/price_overlay"))
    )
    assert monthly_row["self_sufficiency_pct"] == pytest.approx(100 * 600 / 1265.5)
    assert monthly_row["avg_price_eur_mwh"] == 1.5


def test_imported_mtimes_reveal_older_download_overriding_newer(
    spark, project, raw_dir, tmp_path
):
    [revision_path] = raw_dir.glob("*/*_r2.csv")
    os.utime(revision_path, (0, AUTUMN_DST_SLOTS[0].timestamp()))
    project.import_tables()
    conflicts_df = latest_pull_conflicts(spark, str(tmp_path / "out"))
    assert conflicts_df.select("name_value", "pull_value").collect() == [(99.5, 100)]


def test_cli_prints_cleaning_counters(spark, raw_dir, tmp_path, capsys):
    assert main(["clean-meters", str(raw_dir), str(tmp_path / "out")]) == 0
    assert re.search(r"missing_intervals_filled +\| 10\b", capsys.readouterr().out)


def test_cli_passes_parameters_to_query(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "balance_kpis", awkward_dir, "--output-dir", str(tmp_path)]
    assert main([*command, "--set", "years=[1969]"]) == 0
    assert collect_column(
        spark.read.parquet(str(tmp_path / "results/balance_kpis")), "area_id"
    ) == [5]
    assert main([*command, "--set", "year=1969"]) == 1
    assert "has no parameter year" in capsys.readouterr().err


def test_cli_prints_concise_error_for_wrong_input_dir(spark, tmp_path, capsys):
    assert main(["check", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "No raw file matches" in capsys.readouterr().err
    assert main(["query", "mom_price", str(tmp_path)]) == 1
    assert "no table price_readings" in capsys.readouterr().err


def test_watch_ingests_files_regardless_of_mtime(project, raw_dir):
    project.watch()
    write_raw_file(raw_dir / "north shore", PRICE, "2026", [(AUTUMN_DST_SLOTS[8], 8)])
    year_ago = time.time() - 365 * 86_400
    os.utime(next(raw_dir.glob("*/*2026.csv")), (year_ago, year_ago))
    assert collect_column(
        project.watch().filter("series = 'price'"), "value", "ts_utc"
    ) == [4, -1, 8]


def test_nested_folders_with_same_name_get_distinct_ids(spark, tmp_path):
    root = tmp_path / "raw + ä%41"
    prices = {"north/2025": 10, "south/2025": 90, f"./{root.name}": 5}
    for folder, price in (prices | {"": 7}).items():
        write_raw_file(root / folder, PRICE, "2025", [(AUTUMN_DST_SLOTS[0], price)])
    nested_project = Project(spark, f"{root}/", str(tmp_path / "out"), [PRICE])
    monthly_df = nested_project.clean_prices().select("folder_id", "avg_price_eur_mwh")
    assert dict(monthly_df.collect()) == prices | {root.name: 7}
    assert collect_column(nested_project.validate(), "status") == ["ok"] * 4


def test_hidden_files_ignored_by_spark_are_reported(project, raw_dir, tmp_path, caplog):
    write_raw_file(raw_dir / "_east", PRICE, "2025", [(AUTUMN_DST_SLOTS[0], 1)])
    for name in ("_notes.txt", ".draft.csv", "a.csv._COPYING_"):
        (raw_dir / "north shore" / name).write_text("x")
    rejected_df = (
        project.validate()
        .filter("status != 'ok'")
        .select("folder_id", "file_name", "status")
    )
    assert sorted(rejected_df.collect()) == [
        ("_east", "electricity-prices-hourly-2025.csv", "hidden"),
        ("north shore", ".draft.csv", "hidden"),
        ("north shore", "_notes.txt", "hidden"),
        ("north shore", "a.csv._COPYING_", "hidden"),
    ]
    assert main(["clean-prices", str(raw_dir), str(tmp_path / "out")]) == 0
    assert "hidden name: 4" in caplog.text


def test_quality_check_lists_files_with_most_gaps(spark, raw_dir, tmp_path, capsys):
    assert main(["check", str(raw_dir), str(tmp_path / "out")]) == 0
    profile, ranking = capsys.readouterr().out.split("gap_rank")
    assert "value_mean" in profile
    assert re.search(
        r"74_2025.csv\| *production\| *2\| *12\| *10\|", ranking.splitlines()[2]
    )


def test_only_wind_files_are_optional_in_archive(spark, awkward_dir, tmp_path):
    tables_dir = shutil.copytree(awkward_dir, tmp_path / "tables")

    def set_unmatched_pattern(series: str) -> None:
        specs = [(s[0], "typo*", *s[2:]) if s[0] == series else s for s in SPECS]
        write_table(tables_dir, "dataset_specs", specs)

    set_unmatched_pattern("wind")
    assert not files.load_csv_extracts(spark, str(tables_dir)).isEmpty()
    set_unmatched_pattern("production")
    for query in (
        files.load_csv_extracts,
        files.quality_check_files,
        files.clean_meter_files,
    ):
        with pytest.raises(FileNotFoundError, match="typo"):
            query(spark, str(tables_dir))


def test_refresh_of_unchanged_archive_skips_all_stages(
    spark, awkward_dir, tmp_path, caplog
):
    first = files.refresh_all_outputs(spark, awkward_dir, str(tmp_path)).collect()
    caplog.clear()
    with caplog.at_level("INFO", "wattloom"):
        second = files.refresh_all_outputs(spark, awkward_dir, str(tmp_path)).collect()
    assert set(first) == set(second) and "Running stage" not in caplog.text
