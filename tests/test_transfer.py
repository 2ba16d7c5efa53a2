"""Tests for file ingestion and table copies. All file contents are synthetic."""

import os

from starsieve import transfer
from starsieve.context.extract import extract_town_populations
from tests.helpers import to_sorted_tuples


def test_csv_schema_is_inferred_unless_provided(spark, tmp_path):
    file = tmp_path / "rates.csv"
    file.write_text("code;rate;name\n007;1.5;NA\n8;;\n")
    source_path = str(file)
    store_path = str(tmp_path / "store")
    inferred_schema_df = transfer.csv_files(
        spark, source_path, store_path, "rates", separator=";"
    )
    assert to_sorted_tuples(inferred_schema_df) == [(7, 1.5, "NA"), (8, None, None)]
    schema = "code string, rate double, name string"
    explicit_schema_df = transfer.csv_files(
        spark, source_path, store_path, "rates", separator=";", schema=schema
    )
    assert to_sorted_tuples(explicit_schema_df) == [
        ("007", 1.5, "NA"),
        ("8", None, None),
    ]


def test_copy_reports_row_count(spark, out):
    source = out.warehouse("working")
    target = out.warehouse("reporting")
    source.replace("numbers", spark.range(3))
    for _ in range(2):
        report_df = transfer.copy(
            spark, source.folder.uri, target.folder.uri, "numbers", "append"
        )
        assert to_sorted_tuples(report_df) == [("numbers", 3)]
    assert to_sorted_tuples(target.read("numbers")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_relative_links_resolve_against_saved_page_urls(spark, tmp_path):
    html_by_path = {
        "town_directory/site.example/all/list.html": (
            "<div class=departamento_slide><h3>Añil</h3>"
            "<ul class=municipiosDepartamento><li><a href='../rio alto'>Río Alto</a></ul></div>"
        ),
        "town_detail/site.example/rio alto": "<div class='col-6 col-md-4 py-4'>1.200 habitantes",
    }
    for mtime, (relative_path, html) in enumerate(html_by_path.items(), 1):
        file = tmp_path / "saved pages" / relative_path
        file.parent.mkdir(parents=True)
        file.write_text(html, "utf-8")
        os.utime(file, (mtime, mtime))
    pages_df = transfer.saved_pages(spark, f"{tmp_path}/saved pages/")
    assert to_sorted_tuples(extract_town_populations(pages_df)) == [
        (1, 1, "Añil", "Río Alto", "https://site.example/rio alto", 1200)
    ]
