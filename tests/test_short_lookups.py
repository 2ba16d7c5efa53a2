"""Tests that small codebooks and spelling maps are inlined and match the equivalent joins."""

from starsieve.context.places import DEPARTMENT, TOWN, SpellingMap
from starsieve.exams import layout
from starsieve.sources.inputs import create_small_df
from starsieve.sources.scratch import materialize
from tests.helpers import get_physical_plan, to_sorted_tuples


def test_inlined_spelling_map_uses_membership_check_and_matches_join(spark):
    entries = [(f"OLD {number}", TOWN, f"NEW {number}") for number in range(20)]
    entries += [
        ("NOWHERE", TOWN, ""),
        ("UNDECIDED", TOWN, None),
        ("", DEPARTMENT, "UNNAMED"),
    ]
    aliases = create_small_df(
        spark, entries, "spelling string, place_level string, canonical string"
    )
    names = [
        (name, name) for name in (" óld 3", "nowhere", "undecided", "other", " ", None)
    ]
    df = materialize(create_small_df(spark, names, "town string, department string"))
    levels = {"town": TOWN, "department": DEPARTMENT}
    inlined_df = SpellingMap(aliases).to_keys(df, levels)
    assert "INSET" in get_physical_plan(inlined_df)
    assert to_sorted_tuples(inlined_df) == to_sorted_tuples(
        SpellingMap(aliases, inline_limit=0).to_keys(df, levels)
    )
