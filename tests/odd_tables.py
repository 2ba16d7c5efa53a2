"""Small input tables with edge-case rows. All names, emails and values are synthetic."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsieve.exams import layout
from tests.helpers import Dataset

NAN = float("nan")

_NUMBERS = [
    "300",
    "299.5",
    "300.5",
    " 57 ",
    "0",
    "500",
    "501",
    "-1",
    "N/D",
    "52,3",
    "",
    "1e2",
]
_DEPARTMENTS = ["Añil", "ANIL ", "añil", "Capital", "Sur", "extranjero", " ", "Nowhere"]
_TOWNS = ["Río Alto", "RIO ALTO", "Rio Bajo", "Corto", "Xq", "", "Otro"]
EDGE_CASE_VALUES = {
    "exam_results": {
        **dict.fromkeys((*layout.SCORES, *layout.PERCENTILES, layout.GRADE), _NUMBERS),
        **dict.fromkeys(layout.YES_NO_COLUMNS, ["Sí", " n ", "quizá", ""]),
        **dict.fromkeys(layout.SOCIOECONOMIC_LEVELS, ["2", "2.0", "2.5", "7", "NaN"]),
        **dict.fromkeys(
            (*layout.PARENT_EDUCATION, "cole_jornada"), ["", ' técnica; "ñ"\n']
        ),
        **{c: _DEPARTMENTS if "depto" in c else _TOWNS for c in layout.PLACE_LEVELS},
        layout.STRATUM: ["Estrato 9", "estrato\xa03", "SinEstrato", "0", "Estrato 0"],
        "fami_cuartoshogar": ["Seis o más", "seis", "Siete", "6 o mas"],
        "cole_naturaleza": ["oficial", "Público", ""],
    },
    "place_figures": {
        "departamento": _DEPARTMENTS,
        "municipio": _TOWNS,
        "idh": [NAN, 1.2, 0.7005],
        "poblacion": ["Población 0", "Población 1.000", "12 000", "-5", ""],
    },
    "candidates": {
        "email": ["same@example.com", "SAME@example.com", " same@example.com", ""],
        "first_name": ["d'orva  3d-lab", "\xa0", "ÉLAN"],
        "country": [
            "USA",
            "united  states of america",
            "U.S.",
            "U.S.A.",
            "Brasil, Ecuador",
        ],
        "application_date": ["31/02/2020", "01/02/2020", "2020-2-1", " 2020-02-01", ""],
        "code_challenge_score": [NAN, 7.0, 6.99, -3.0, 80.0],
    },
    "car_listings": {
        "listing_id": [1, 2],
        "brand": ["", " ", "Ñu", "x" * 101],
        "model": ["", "--", "a  b"],
        "price_usd": [NAN, 1.005, -2.675, 0.0, 1e10],
        "mileage_km": [-1, 0, 2**31 - 1],
        "listing_date": ["2024-12-30", "2023-02-29", "1999-01-01", "30/12/2024"],
    },
    "new_car_prices": {
        "title": ["", " ", "ÑU  a b", "ñu a  b"],
        "price_raw": [" US$ 1.000", "1" * 19, "Consultar", "0"],
    },
    "retail_transactions": {
        "txn_id": ["", " ", "again", "again"],
        "customer_id": ["", "stranger"],
        "ts": [
            "2025-03-01 00:00:00",
            "2025-02-28T19:00:00-05:00",
            "2025-02-30 00:00:00",
            "",
        ],
        "amount": ["4,093.13", "€-0,5", "123456789012345678", "free", ""],
        "currency": ["", "usd", "USD "],
        "status": ["Cancelled", "refunded", "paid "],
    },
    "retail_customers": {"country": ["NA", "", "??"]},
    "retail_products": {"category": ["", "Garden"]},
    "exchange_rates": {"rate_to_usd": [" 2 ", "1,5"]},
    "country_regions": {"region": ["NA", ""]},
    "scraped_pages": {"html": ["", "<p>moved"]},
}
_ALIASES = [
    {"spelling": "ANIL", "place_level": "depto", "canonical": "AÑIL"},
    {"spelling": "CAPITAL", "place_level": "depto", "canonical": "SUR"},
    {"spelling": "SUR", "place_level": "depto", "canonical": "SUR LEJANO"},
    {"spelling": "CORTO", "place_level": "mcpio", "canonical": "RIO ALTO"},
    {"spelling": "OTRO", "place_level": "mcpio", "canonical": None},
]


def write_tables(source_dir: Path, target_dir: Path, transform) -> Dataset:
    """Copy the input tables to ``target_dir``, applying ``transform(name, rows)`` to each."""
    for name in (*EDGE_CASE_VALUES, "place_aliases"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, target_dir / f"{name}.parquet")
    return Dataset(target_dir)


def spoil(name: str, rows: list[dict]) -> list[dict]:
    """Inject nulls and edge-case values into every third row, and append duplicate exams.

    The duplicates make up a third of the exams. Exams with the same ID stay identical, as they
    are in the source.
    """
    rng = random.Random(name)
    for row in rows[::3]:
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            if rng.random() < 0.4:
                row[column] = rng.choice([*values, None])
    if name == "exam_results":
        rows[1][layout.PERIOD], rows[2][layout.PERIOD] = "unknown", " 20231.0"
        exams_by_id = {row[layout.EXAM_ID]: row for row in reversed(rows)}
        return [
            exams_by_id[row[layout.EXAM_ID]]
            for row in rows + [rows[4]] * (len(rows) // 2)
        ]
    if name == "scraped_pages":
        rows[-1]["fetched_at"] = datetime(2001, 1, 1, tzinfo=UTC)
    return rows + _ALIASES if name == "place_aliases" else rows
