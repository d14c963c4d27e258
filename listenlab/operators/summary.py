"""Each listener's lifetime statistics in one row, and the Markdown report built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.functions.numbers import round_ratio_1dp
from listenlab.functions.text import hour_label, song_label, thousands
from listenlab.operators.common import all_listener_ids, top_k
from listenlab.operators.streaks import streak_runs, streaks_of_runs
from listenlab.sources.history import KEY, distinct_plays
from listenlab.sources.kept import in_buckets

NAME_PLAYS = "array<struct<name:string,plays:bigint>>"
SUMMARY_TOP = 5


def _ranked_lists(items: DataFrame) -> DataFrame:
    """Distinct counts and top fives of albums, songs and artists per listener, in one pass.

    ``items`` holds (listener_id, kind, name, tiebreak, plays) for all three kinds;
    one ranked window over (listener, kind) limits each list to five before it is
    collected, ordered by plays descending, then name, then the tie-break.
    """
    ranked = top_k(items, ["listener_id", "kind"], [F.desc("plays"), F.asc("name"), F.asc("tiebreak")],
                   SUMMARY_TOP)
    lists = ranked.groupBy("listener_id", "kind").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "plays"))).alias("_l"))
    lists = lists.select("listener_id", "kind", F.transform(
        "_l", lambda e: F.struct(e["name"].alias("name"), e["plays"].alias("plays"))).alias("top"))
    # Counting plays, which are never null, lets both use one shuffle; without that column Spark plans two.
    sizes = items.groupBy("listener_id", "kind").agg(F.count("plays").alias("uniq"))
    both = sizes.join(lists, ["listener_id", "kind"], "left")
    cols = []
    for kind in ("albums", "songs", "artists"):
        hit = F.col("kind") == kind
        cols += [F.max(F.when(hit, F.col("uniq"))).alias(f"unique_{kind}"),
                 F.first(F.when(hit, F.col("top")), ignorenulls=True).alias(f"top_{kind}")]
    return both.groupBy("listener_id").agg(*cols)


ROLLUP_COLUMNS = ["listener_id", "played_at_hour", "played_at_date", "album", "song_name", "artists"]
ROLLUP_SCHEMA = ("listener_id bigint, played_at_hour int, played_at_date date, album string, song_name string, "
                 "artists array<string>, plays bigint, kind string")
ROLLUP_SETS = [
    ["listener_id", "played_at_hour"],
    ["listener_id", "played_at_date"],
    ["listener_id", "album"],
    ["listener_id", "song_name", "artists"],
]


def listener_rollups(history: DataFrame) -> DataFrame:
    """Plays per listener and hour, per listener and local date, per listener and album,
    and per listener and song, in one grouping-sets aggregate.

    ``kind`` tells the grouping ('hour', 'date', 'album', 'song'). Copies of a play
    count once. They are found among the listener's plays of the same song, so that songs and albums are
    counted before the second shuffle.
    """
    plays = distinct_plays(history, ROLLUP_COLUMNS[1:], by=["listener_id", "song_name"])
    kind = (F.when(F.grouping("played_at_hour") == 0, F.lit("hour"))
            .when(F.grouping("played_at_date") == 0, F.lit("date"))
            .when(F.grouping("album") == 0, F.lit("album"))
            .otherwise(F.lit("song")))
    return plays.groupingSets(ROLLUP_SETS, *ROLLUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("plays"), kind.alias("kind"))


def stored_rollups(history: DataFrame) -> DataFrame:
    """The roll-ups of a whole stored history for the start of a kept table, with the ``bucket`` of each.

    Names are shuffled once, by bucket. A listener with very many plays can have several rows for
    one key, which add up.
    """
    plays = in_buckets(history, [*KEY, *ROLLUP_COLUMNS[1:]], apart="song_name").distinct()
    types = dict(field.split(" ") for field in ROLLUP_SCHEMA.split(", "))
    sets = [F.struct(*(F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in ROLLUP_COLUMNS), F.lit(kind).alias("kind"))
            for kind, keys in zip(("hour", "date", "album", "song"), ROLLUP_SETS, strict=True)]
    each = plays.select("bucket", "part", F.explode(F.array(*sets)).alias("_set")).select("bucket", "part", "_set.*")
    return each.groupBy("bucket", "part", *ROLLUP_COLUMNS, "kind").agg(F.count(F.lit(1)).alias("plays")).select(
        *ROLLUP_COLUMNS, "plays", "kind", "bucket")


def stats_summary(plays: DataFrame, listeners: DataFrame | None, balances: DataFrame | None,
                  as_of: str | dt.date) -> DataFrame:
    """All lifetime statistics of every listener in one row; idle listeners get zeros.

    ``plays`` may hold identical copies of a play; they count once.
    """
    return summary_of_rollups(listener_rollups(plays), listeners, balances, as_of)


def summary_of_rollups(rollups: DataFrame, listeners: DataFrame | None, balances: DataFrame | None,
                       as_of: str | dt.date) -> DataFrame:
    """The lifetime statistics of every listener from its roll-ups (see :func:`listener_rollups`).

    Roll-ups of disjoint sets of plays add up, so a stream can keep them as deltas
    and summarise any set of listeners without reading their plays. Artist credits
    come from the song counts (each credit of a song gets the song's plays),
    weekdays from the local dates. Every list or map is collected only after it is
    bounded (24 hours, 7 days, top five).
    """
    def part(kind: str) -> DataFrame:
        return rollups.where(F.col("kind") == kind)

    hours = part("hour").select("listener_id", "played_at_hour", "plays")
    hour_stats = hours.groupBy("listener_id").agg(
        F.sum("plays").alias("plays"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("played_at_hour", "plays")))).alias("plays_by_hour"),
        F.max(F.struct(F.col("plays"), (-F.col("played_at_hour")).alias("neg_hour"))).alias("_peak"),
    ).withColumn("peak_hour", -F.col("_peak.neg_hour")).drop("_peak")
    days = part("date").select("listener_id", "played_at_date", "plays")
    weekdays = days.groupBy("listener_id", F.date_format("played_at_date", "EEEE").alias("day")).agg(
        F.sum("plays").alias("plays")).groupBy("listener_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("day", "plays")))).alias("plays_by_weekday"))
    songs = part("song").select("listener_id", "song_name", "artists", "plays")
    no_tiebreak = F.array().cast("array<string>")
    items = part("album").select(
        "listener_id", F.lit("albums").alias("kind"), F.col("album").alias("name"),
        no_tiebreak.alias("tiebreak"), "plays")
    items = items.unionByName(songs.select(
        "listener_id", F.lit("songs").alias("kind"), song_label(F.col("song_name"), F.col("artists")).alias("name"),
        F.col("artists").alias("tiebreak"), "plays"))
    items = items.unionByName(
        # Without songs that credit nobody; an inner explode would filter them first and so count songs twice.
        songs.select("listener_id", "plays", F.posexplode_outer("artists").alias("pos", "artist")).where("pos is not null").groupBy(
            "listener_id", "artist").agg(F.sum("plays").alias("plays")).select(
            "listener_id", F.lit("artists").alias("kind"), F.col("artist").alias("name"),
            no_tiebreak.alias("tiebreak"), "plays"))
    lists = _ranked_lists(items)
    runs = streak_runs(days)
    streaks = streaks_of_runs(runs, as_of).join(
        runs.groupBy("listener_id").agg(F.sum("days").alias("active_days")), "listener_id")

    ids = all_listener_ids(listeners, hour_stats)
    if balances is not None:
        opening = balances.groupBy("listener_id").agg(F.sum("opening_plays").alias("opening_plays"))
        ids = ids.join(opening, "listener_id", "left")
    else:
        ids = ids.withColumn("opening_plays", F.lit(None).cast("long"))
    out = (ids.join(hour_stats, "listener_id", "left").join(weekdays, "listener_id", "left")
           .join(lists, "listener_id", "left").join(streaks, "listener_id", "left"))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def empty(c: str, type_: str) -> Column:
        return F.coalesce(F.col(c), F.array().cast(type_))

    return out.select(
        "listener_id",
        (zero("plays") + zero("opening_plays")).alias("total_plays"),
        zero("unique_artists").alias("unique_artists"),
        zero("unique_albums").alias("unique_albums"),
        zero("unique_songs").alias("unique_songs"),
        empty("top_artists", NAME_PLAYS).alias("top_artists"),
        empty("top_albums", NAME_PLAYS).alias("top_albums"),
        empty("top_songs", NAME_PLAYS).alias("top_songs"),
        zero("current_streak").alias("current_streak"),
        zero("longest_streak").alias("longest_streak"),
        round_ratio_1dp(zero("plays"), zero("active_days")).alias("daily_average"),
        F.coalesce("plays_by_hour", F.create_map().cast("map<int,bigint>")).alias("plays_by_hour"),
        F.coalesce("plays_by_weekday", F.create_map().cast("map<string,bigint>")).alias("plays_by_weekday"),
        F.coalesce("peak_hour", F.lit(0)).alias("peak_hour"),
    )


def report_text(summary: DataFrame) -> Column:
    """Markdown lifetime report of one summary row: one sentence, the counts, the chart, and a
    table with streaks and the busiest hour."""
    counted = [("unique_artists", "different artists"), ("unique_albums", "different albums"), ("unique_songs", "different songs")]
    lines = [F.format_string(f"* **%d** {what}", F.col(c)) for c, what in counted]
    lines.append(F.format_string("* **%.1f** plays on a day with music", F.col("daily_average")))
    chart = F.transform("top_artists", lambda a, i: F.format_string("%d. %s (%d plays)", i + 1, a["name"], a["plays"]))
    chart = F.when(F.size("top_artists") > 0, F.array_join(chart, "\n")).otherwise("No data yet")
    table = F.concat_ws(
        "\n", F.lit("| Days in a row now | Best run of days | Busiest hour |"), F.lit("| ---: | ---: | ---: |"),
        F.concat(F.format_string("| %d days | %d days | ", F.col("current_streak"), F.col("longest_streak")),
                 hour_label(F.col("peak_hour")), F.lit(" |\n")))
    opening = F.concat(F.lit("**"), thousands(F.col("total_plays")), F.lit("** songs listened to so far."))
    return F.concat_ws("\n\n", opening, F.concat_ws("\n", *lines), chart, table)


def listener_reports(summary: DataFrame) -> DataFrame:
    """One Markdown report per listener: totals, distinct counts, average, top five artists,
    streaks and peak hour."""
    return summary.select("listener_id", report_text(summary).alias("report"))
