"""String expressions for labels and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def song_label(song_name: Column, artists: Column) -> Column:
    """'Title - A, B'; an empty artist list gives 'Title - '."""
    return F.concat(song_name, F.lit(" - "), F.array_join(artists, ", "))


def hour_label(hour: Column) -> Column:
    """Two-digit hour followed by ':00', e.g. '09:00'."""
    return F.format_string("%02d:00", hour)


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators, e.g. 6,654."""
    return F.format_number(n, 0)
