"""Tests for HTML extraction. All markup is synthetic, and much of it is deliberately malformed."""

from datetime import UTC, datetime

import pytest

from starsieve.cars import extract as cars
from starsieve.context import extract as context
from starsieve.context import jobs
from starsieve.functions.markup import with_elements
from starsieve.sources.inputs import create_small_df
from starsieve.sources.pages import PAGE_SCHEMA
from tests.helpers import assert_same_rows, to_sorted_tuples

BASE_URL = "https://site.example"


def create_pages_df(spark, *pages):
    """Create a DataFrame of fetched pages from (path, kind, html) tuples, with IDs starting at 1."""
    fetched_at = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (n, BASE_URL + path, kind, fetched_at, html)
        for n, (path, kind, html) in enumerate(pages, 1)
    ]
    return create_small_df(spark, rows, PAGE_SCHEMA)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.hdi_extract, "context/development_index"),
        (jobs.poverty_extract, "context/poverty_rates"),
        (jobs.poverty_gaps, "context/portals_without_rates"),
        (jobs.town_extract, "context/town_populations"),
    ],
)
def test_jobs_match_reference_sql(spark, sample, job, statement):
    assert_same_rows(job(spark, sample.dir), sample.expected(statement))


def test_development_index_parsing_matches_browser_behavior(spark):
    html = """
        <script>"<table class=wikitable><tr><td>s<td>1<td>1</table>"</script>
        <table class="wikitable-like"><tr><td>other<td>1<td>1</table>
        <TABLE title='a > b' CLASS="wide\twikitable">
          <tr><th>Name<th>Index<th>People
          <!-- <tr><td>hidden<td>1<td>1 -->
          <TR><td><a href=x>Nari&ntilde;o</a>&nbsp;<td><b>0,7</b>5<td>1&#160;234 567
          <tr><td colspan=3>Group
          <tr><th>4<td>A &amp; B<table><tr><td>1<td>2<td>3</table><td>s/d<td>1.200</tr>
          <tr><td>too<td>many<td>cells<td>here
        </TABLE>
        <table class=wikitable><tr><td>second<td>1<td>1</table>"""
    pages_df = create_pages_df(
        spark, *(("/index", "hdi_table", body) for body in (html, None, ""))
    )
    assert to_sorted_tuples(context.extract_development_index(pages_df)) == [
        (1, 1, "Nariño", 0.75, 1234567),
        (1, 2, "A & B123", None, None),
    ]


def test_portals_resolve_to_latest_successful_chart_fetch(spark):
    chart = r"""<script src=lib.js></script><!-- <script>labels: ['hidden']</script> --><script>
        draw({labels: ['A, D.F.', "B [x]", 'L\'Isle', 'D',], datasets: [
          {label: '2022', data: [9, 9, 9, 9]},
          {label: '2024', data: [1.5, 'n,d', 3,]}]})</script>"""

    def make_portal_html(name):
        src = f"../g/gra-PMDepartamental-{name}?a=1&amp;b=2"
        return f'<iframe></iframe><IFRAME src="{src}"></IFRAME>'

    def make_chart_path(name):
        return f"/g/gra-PMDepartamental-{name}?a=1&b=2"

    charts = context.extract_portal_charts(
        create_pages_df(
            spark,
            *(
                ("/t/p", "poverty_portal", html)
                for html in (*map(make_portal_html, "xyz"), "<p>none", None)
            ),
            (make_chart_path("x"), "poverty_chart", "<script>labels: ['old']</script>"),
            (make_chart_path("x"), "other", chart),
            (make_chart_path("x"), "poverty_chart", None),
            (make_chart_path("z"), "poverty_chart", chart),
            (make_chart_path("z"), "poverty_chart", "<p>moved"),
        )
    )
    assert to_sorted_tuples(
        context.extract_poverty_rates(charts).drop("chart_url")
    ) == [
        (1, 1, "A, D.F.", None, 1.5),
        (1, 2, "B [x]", None, None),
        (1, 3, "L'Isle", None, 3.0),
        (1, 4, "D", None, None),
    ]
    gaps = context.portals_without_rates(charts).select("page_id", "missing")
    assert to_sorted_tuples(gaps) == [(2, "chart"), (3, "labels"), (4, "iframe")]


def test_town_population_is_extracted_from_detail_page(spark):
    directory = """
        <div class="x departamento_slide"><div><h3> Norte </h3></div><h3>Later</h3>
          <ul class=municipiosDepartamento><li><a href="a">Alba<li><a href=" /gone ">Bruma</a>
            <ul><li><a>Sin enlace</a></ul></li><a href="a">not in an item</a></ul>
          <ul><li><a href="a">elsewhere</a></ul></div>
        <div class=departamento_slide><ul class=municipiosDepartamento>
          <li><a href="//site.example/d/a">Alba</a><li><a href="?b">Cima</a></ul></div>"""
    make_infobox = '<div class="py-4 col-6 col-md-4"><h4>{}</h4><p>{}</div>'.format
    detail = make_infobox("Altura", "900 m") + make_infobox(
        "Poblaci&oacute;n", "3.808&nbsp;HABITANTES"
    )
    pages_df = create_pages_df(
        spark,
        ("/d/list", "town_directory", directory),
        ("/d/a", "town_detail", make_infobox("Población", "1 habitantes")),
        ("/d/a", "other", f"<div class=col-6>5 habitantes</div>{detail}"),
        (
            "/d/list?b",
            "town_detail",
            make_infobox("Población", "unos 9 habitantes") + detail,
        ),
    )
    assert to_sorted_tuples(
        context.extract_town_populations(pages_df).drop("page_id")
    ) == [
        (1, "Norte", "Alba", f"{BASE_URL}/d/a", 3808),
        (2, "Norte", "Bruma", f"{BASE_URL}/gone", None),
        (3, "Norte", "Sin enlace", None, None),
        (4, None, "Alba", f"{BASE_URL}/d/a", 3808),
        (5, None, "Cima", f"{BASE_URL}/d/list?b", None),
    ]


def test_long_pages_are_parsed_without_truncation(spark):
    numbers = range(1, 20_001)
    table = "".join(f"<tr><td>D{n}<td>0,5<td>{n}" for n in numbers)
    links = "".join(f"<li><a href=t{n}>T{n}</a>" for n in numbers)
    directory = f"<div class=departamento_slide><h3>D</h3><ul class=municipiosDepartamento>{links}"
    pages_df = create_pages_df(
        spark,
        ("/index", "hdi_table", f"<table class=wikitable>{table}"),
        ("/towns", "town_directory", directory),
    )
    departments = context.extract_development_index(pages_df).select(
        "item_no", "poblacion"
    )
    towns = context.extract_town_populations(pages_df).select("item_no", "municipio")
    assert to_sorted_tuples(departments) == [(n, n) for n in numbers]
    assert to_sorted_tuples(towns) == [(n, f"T{n}") for n in numbers]


def test_heading_is_paired_with_first_sibling_list(spark):
    html = """<ul><li>menu</ul>
        <h3>Uno</h3><p>unclosed<div><ul><li>nested</ul></div><p>again<ul><li> ÄLFA <li><li>Beta</ul>
        <h3>Dos</h3><h3>Tres</h3><ul><li><b>Beta</b><script>x</script></ul><ul><li>late</ul>
        <div><h3>Solo</h3></div><ul><li>outside</ul><!-- <h3>x</h3><ul><li>y</ul>"""
    older_html = "<h3>Old</h3><ul><li>Älfa"
    pages_df = create_pages_df(
        spark, ("/a", "brand_list", older_html), ("/b", "brand_list", html)
    )
    assert to_sorted_tuples(cars.extract_brand_countries(pages_df)) == [
        ("beta", "tres", 2, 3),
        ("älfa", "uno", 2, 2),
    ]


def test_offer_card_with_missing_fields_is_retained(spark):
    html = """<article class="card listing-card-ad"><a href=ad></a></article>
        <ARTICLE class='listing-card card'><meta itemprop=condition content=new>
          <meta content=" Uno &amp; Dos " itemprop="name"/><a href="../f?a=1&copy=2"><img></a>
          <span class="x listing-card__price-value"> <span>$</span>9.000&nbsp;</span></ARTICLE>
        <article class="card listing-card"><meta itemprop=name>
          <a name=top></a><a href=b></article>"""
    cards = cars.extract_offer_cards(
        create_pages_df(spark, ("/l/x/y", "price_list", html))
    )
    assert to_sorted_tuples(cards.drop("page_id", "fetched_at")) == [
        (1, "Uno & Dos", "$9.000", f"{BASE_URL}/l/f?a=1&copy=2"),
        (2, None, None, None),
    ]


def test_pagination_reports_stop_reason(spark):
    def make_page(path, next_href=None):
        link = f'<a class="m-next btn pagenav" href="{next_href}">' if next_href else ""
        return (
            path,
            "price_list",
            f'<article class="card listing-card"></article>{link}',
        )

    pages_df = create_pages_df(
        spark,
        make_page("/end?pidx=1", "?pidx=2"),
        make_page("/end?pidx=2"),
        make_page("/broken?pidx=1", "?pidx=2"),
        ("/broken?pidx=2", "price_list", None),
        make_page("/loop?pidx=1", "?pidx=1"),
        make_page("/no-start?pidx=11"),
    )
    result = cars.follow_pagination(pages_df, max_pages=3)
    assert to_sorted_tuples(
        result.select("page_id", "step_no", "cards_so_far", "stop_reason")
    ) == [
        (1, 1, 1, None),
        (2, 2, 2, "last_page"),
        (3, 1, 1, "missing_page"),
        (5, 1, 1, None),
        (5, 2, 2, None),
        (5, 3, 3, "limit"),
    ]


def test_svg_mathml_template_and_entity_parsing_matches_browser_behavior(spark):
    def make_card(title):
        meta_tag = f'<meta itemprop=name content="{title}">'
        return f'<article class="card listing-card">{meta_tag}</article>'

    html = (
        f"<svg><title/><style/></svg>{make_card('A &amp B')}"
        f"<template><div>{make_card('hidden')}</template>"
        f"<math><script/><p>{make_card('x&copy=1 &notit; &copy')}<title/>{make_card('in the title')}"
    )
    cards = cars.extract_offer_cards(
        create_pages_df(spark, ("/list", "price_list", html))
    )
    assert to_sorted_tuples(cards.select("card_no", "title")) == [
        (1, "A & B"),
        (2, "x&copy=1 &notit; ©"),
    ]


def test_new_heading_implicitly_closes_open_heading(spark):
    brands = cars.extract_brand_countries(
        create_pages_df(spark, ("/b", "brand_list", "<h3>A<h3>B</h3><ul><li>x</ul>"))
    )
    assert to_sorted_tuples(brands.select("brand", "country", "n_mentions")) == [
        ("x", "b", 2)
    ]


def test_deeply_nested_page_does_not_duplicate_text(spark):
    html = (
        "<div>0123456789</i><li>" * 8000
        + "<div class='col-6 col-md-4 py-4'>7 habitantes"
    )
    directory = "<div class=departamento_slide><ul class=municipiosDepartamento><li><a href=/t>T"
    pages_df = create_pages_df(
        spark, ("/t", "town_detail", html), ("/d", "town_directory", directory)
    )
    parsed = with_elements(pages_df, text_of=["div"]).toArrow()
    assert parsed.nbytes < 3 * len(html)
    assert to_sorted_tuples(
        context.extract_town_populations(pages_df).select("poblacion")
    ) == [(7,)]
