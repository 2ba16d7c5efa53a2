"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsieve import cli
from starsieve.cars.jobs import read_listings
from starsieve.sources.delimited import COMMA_SEPARATED
from tests.helpers import assert_same_rows, backdate, to_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("area", cli.AREAS)
def test_help_lists_every_job_in_area(area, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([area, "--help"])
    stdout = capsys.readouterr().out
    assert all(
        job.__name__ in stdout
        for module in cli.AREAS[area]
        for job in cli.discover_jobs(module)
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    jobs = [
        job
        for modules in cli.AREAS.values()
        for module in modules
        for job in cli.discover_jobs(module)
    ]
    assert [job.__name__ for job in jobs if f"`{job.__name__}`" not in readme] == []


def test_warehouse_upsert_uses_year_option(spark, tiny, tmp_path):
    path_args = [
        "--data-dir",
        tiny.dir,
        "--out-dir",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/facts",
    ]
    assert cli.main(["cars", "warehouse_upsert", "--year", "2025", *path_args]) == 0
    year_counts_df = (
        spark.read.parquet(f"{tmp_path}/facts").groupBy("first_year").count()
    )
    assert to_sorted_tuples(year_counts_df) == [
        (2025, len(tiny.expected("cars/current_adverts")))
    ]


def test_prints_preview_and_saves_full_result(spark, tiny, tmp_path, capsys):
    output_path = str(tmp_path / "mix")
    args = [
        "retail",
        "currency_mix",
        "--data-dir",
        tiny.dir,
        "--show",
        "1",
        "--save",
        output_path,
    ]
    assert cli.main(args) == 0
    assert "share_pct" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(output_path), tiny.expected("retail/currency_mix")
    )


def test_invalid_data_returns_nonzero_exit_code(altered):
    data = altered(country_regions={"country": "NA"})
    assert cli.main(["retail", "fact_load", "--data-dir", data.dir]) == 1


def test_failed_quality_gate_returns_nonzero_exit_code(altered):
    data = altered(exam_results={"punt_global": "501"})
    assert cli.main(["exams", "quality_gate", "--data-dir", data.dir]) == 1


def test_no_line_breaks_option_splits_csv_across_tasks(spark, tiny, tmp_path, settings):
    listings_df = read_listings(spark, tiny.dir).dropna()
    out_dir = tmp_path / "out"
    COMMA_SEPARATED.write(
        listings_df.where("to_json(struct(*)) NOT RLIKE r'\\\\[nr]'").coalesce(1),
        f"{tmp_path}/in",
    )
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    path_args = ["--data-dir", f"{tmp_path}/in", "--out-dir", str(out_dir)]
    assert cli.main(["cars", "ingest_files", "--no-line-breaks", *path_args]) == 0
    assert len(list(out_dir.rglob("part-*.parquet"))) > 3


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("retail_facts", "retail_transactions", "retail/winning_messages"),
        ("retail_totals", "retail_transactions", "retail/daily_totals"),
        ("exam_quality", "exam_results", "streaming/exam_fault_counts"),
        ("car_prices", "scraped_pages", "streaming/latest_prices"),
    ],
)
def test_stream_reads_each_file_once_regardless_of_age(
    spark, tiny, tmp_path, job, table, statement
):
    data_dir = shutil.copytree(
        tiny.dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    data_dir.chmod(0o755)
    rows = pq.read_table(f"{tiny.dir}/{table}.parquet")
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir()
    args = [
        "streaming",
        job,
        "--data-dir",
        str(data_dir),
        "--out-dir",
        str(tmp_path / "out"),
    ]
    pq.write_table(rows[: len(rows) // 2], landing_dir / "prompt.parquet")
    cli.main(args)
    pq.write_table(rows[len(rows) // 2 :], landing_dir / "late.parquet")
    backdate(landing_dir / "late.parquet")
    cli.main(args)
    cli.main([*args, "--save", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), tiny.expected(statement)
    )
