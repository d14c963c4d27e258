"""Spellings of made-up artists that differ in case, white space or the composition of accents."""

import pytest

from listenlab.operators.spellings import folded_name, merge_artist_spellings

PLAYS = [
    (1, ["Caf\u00e9 Noir", "Caf\u00e9 Noir"]),
    (1, ["Cafe\u0301  noir"]),
    (2, [" CAF\u00c9\u00a0NOIR ", None]),
    (3, ["Cafe Noir"]),
    (3, ["b", "B"]),
    (4, []),
    (4, None),
    (4, [""]),
]


def test_spellings_of_one_artist_are_merged(spark):
    got = merge_artist_spellings(spark.createDataFrame(PLAYS, "listener_id bigint, artists array<string>")).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("Caf\u00e9 Noir", "Caf\u00e9 Noir", 2, 4, 2), ("Cafe\u0301  noir", "Caf\u00e9 Noir", 1, 4, 2),
        (" CAF\u00c9\u00a0NOIR ", "Caf\u00e9 Noir", 1, 4, 2), ("Cafe Noir", "Cafe Noir", 1, 1, 1),
        ("b", "B", 1, 2, 1), ("B", "B", 1, 2, 1), ("", "", 1, 1, 1)])


def test_no_plays_give_no_spellings(spark):
    assert merge_artist_spellings(spark.createDataFrame([], "listener_id bigint, artists array<string>")).isEmpty()


@pytest.mark.parametrize("one,other,same", [
    ("Stra\u00dfe", "STRASSE", True), ("\u212bngstr\u00f6m", "\u00e5ngstro\u0308m", True), ("A-B", "A B", False), ("\uff21", "A", False)])
def test_names_are_compared_without_case_but_with_accents(one, other, same):
    assert (folded_name(one) == folded_name(other)) is same
