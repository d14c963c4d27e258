"""Artists that are stored under several spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.operators.common import credits

#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_name(name: str) -> str:
    """What all spellings of a name have in common: canonical caseless form, single inner blanks."""
    decomposed = unicodedata.normalize("NFD", WHITE_SPACE.sub(" ", name).strip(" "))
    return unicodedata.normalize("NFD", decomposed.casefold())


def folded_names(names: pd.Series) -> pd.Series:
    """folded_name of each."""
    return names.map(folded_name)


def merge_artist_spellings(plays: DataFrame) -> DataFrame:
    """One row per stored spelling: artist, merged_artist, plays, merged_plays, merged_listeners.

    Spellings that differ only in case, white space or the composition of accents name one artist,
    called by the spelling with most credits (the least of equal ones). ``plays`` are distinct plays;
    each credit counts. Credits are reduced to one row per spelling and listener first, and
    names are folded once per spelling.
    """
    heard = credits(plays, "listener_id").where("artist is not null").groupBy("artist", "listener_id").agg(F.count(F.lit(1)).alias("plays"))
    heard = heard.checkpoint(eager=True)
    spellings = heard.groupBy("artist").agg(F.sum("plays").alias("plays")).withColumn("name", F.pandas_udf(folded_names, "string")("artist")).checkpoint(eager=True)
    merged = spellings.groupBy("name").agg(
        F.min_by("artist", F.struct(-F.col("plays"), F.col("artist"))).alias("merged_artist"), F.sum("plays").alias("merged_plays"))
    listeners = heard.join(spellings.select("artist", "name"), "artist").select("name", "listener_id").distinct().groupBy("name").agg(
        F.count(F.lit(1)).alias("merged_listeners"))
    return spellings.join(merged, "name").join(listeners, "name").select("artist", "merged_artist", "plays", "merged_plays", "merged_listeners")
