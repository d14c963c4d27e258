"""Jobs over the stored play history: counters, histograms, charts, streaks and reports.

A play is a distinct (listener_id, played_at) of the history; identical copies left
by retried appends count once. Each job has, beside it, SQL that states the same
result over the tables registered as views under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.times import month_start
from listenlab.operators import counts, ingest, rankings, reach, recency, sessions, spellings, streaks, summary
from listenlab.operators.quality import history_duplicate_report as _dups
from listenlab.plans.context import Tables
from listenlab.sources.history import HISTORY_COLUMNS, distinct_plays
from listenlab.sources.history import read_history_range as _range

AS_OF = "2024-12-14"

PLAYS_CTE = "plays AS (SELECT DISTINCT ON (listener_id, played_at) * FROM play_history)"
CREDITS_CTE = "credits AS (SELECT listener_id, played_at, played_at_date, played_at_utc, unnest(artists) AS artist FROM plays)"


def total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime counter per listener: stored plays plus the legacy opening balance."""
    t = Tables(spark, data_dir)
    return counts.total_plays(t.plays_of(), t.opening_balances)


TOTAL_PLAYS_SQL = f"""
WITH {PLAYS_CTE},
s AS (SELECT listener_id, count(*) AS n FROM plays GROUP BY 1),
o AS (SELECT listener_id, sum(opening_plays) AS n FROM opening_balances GROUP BY 1)
SELECT coalesce(s.listener_id, o.listener_id) AS listener_id, coalesce(s.n, 0) AS stored_plays,
       coalesce(o.n, 0) AS opening_plays, coalesce(s.n, 0) + coalesce(o.n, 0) AS total_plays
FROM s FULL OUTER JOIN o ON s.listener_id = o.listener_id
"""


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays per local hour of day."""
    return counts.plays_by_hour(Tables(spark, data_dir).plays_of("played_at_hour"))


PLAYS_BY_HOUR_SQL = f"""
WITH {PLAYS_CTE}
SELECT listener_id, played_at_hour, count(*) AS plays FROM plays GROUP BY 1, 2
"""


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays per local day of the week."""
    return counts.plays_by_weekday(Tables(spark, data_dir).plays_of("played_at_weekday"))


PLAYS_BY_WEEKDAY_SQL = f"""
WITH {PLAYS_CTE}
SELECT listener_id, played_at_weekday, count(*) AS plays FROM plays GROUP BY 1, 2
"""


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays per local weekday and hour."""
    return counts.hour_weekday_heatmap(Tables(spark, data_dir).plays_of("played_at_weekday", "played_at_hour"))


HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH {PLAYS_CTE}
SELECT listener_id, played_at_weekday, played_at_hour, count(*) AS plays FROM plays GROUP BY 1, 2, 3
"""


def population_listening_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population plays and listeners per local weekday and hour."""
    return counts.population_listening_patterns(Tables(spark, data_dir).plays_of("played_at_weekday", "played_at_hour"))


POPULATION_LISTENING_PATTERNS_SQL = f"""
WITH {PLAYS_CTE}
SELECT played_at_weekday, played_at_hour, count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM plays GROUP BY 1, 2
"""


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's distinct artists, album names and songs."""
    return counts.unique_counts(Tables(spark, data_dir).plays_of("album", "song_name", "artists"))


UNIQUE_COUNTS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
a AS (SELECT listener_id, count(DISTINCT artist) AS n FROM credits GROUP BY 1),
s AS (SELECT listener_id, count(*) AS n FROM (SELECT DISTINCT listener_id, song_name, artists FROM plays) GROUP BY 1),
b AS (SELECT listener_id, count(DISTINCT album) AS n FROM plays GROUP BY 1)
SELECT b.listener_id, coalesce(a.n, 0) AS unique_artists, b.n AS unique_albums, s.n AS unique_songs
FROM b JOIN s USING (listener_id) LEFT JOIN a USING (listener_id)
"""


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct local dates on which each listener played, with that date's plays."""
    return counts.active_days(Tables(spark, data_dir).play_history)


ACTIVE_DAYS_SQL = """
SELECT listener_id, played_at_date, count(DISTINCT played_at) AS plays FROM play_history GROUP BY 1, 2
"""

# Rounds plays / days to one decimal by the exact binary value of the double.
ROUND_RATIO_SQL = """
CASE WHEN {d} = 0 THEN 0.0
     WHEN (20 * {n}) % {d} = 0 AND ((20 * {n}) // {d}) % 2 = 1
          AND ((16.0 * ({n} / {d}::DOUBLE) - (20 * {n}) // {d}) + 4.0 * ({n} / {d}::DOUBLE)) <> 0
     THEN ((20 * {n}) // {d} + sign((16.0 * ({n} / {d}::DOUBLE) - (20 * {n}) // {d}) + 4.0 * ({n} / {d}::DOUBLE))) / 20.0
     ELSE round_even({n} / {d}::DOUBLE, 1) END
"""


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays per active local day, rounded to one decimal."""
    return counts.daily_average(Tables(spark, data_dir).plays_of("played_at_date"))


DAILY_AVERAGE_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT listener_id, count(*) AS plays, count(DISTINCT played_at_date) AS active_days FROM plays GROUP BY 1)
SELECT listener_id, plays, active_days, {ROUND_RATIO_SQL.format(n="plays", d="active_days")} AS daily_average FROM c
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's busiest local hour (earliest on ties) and its plays."""
    t = Tables(spark, data_dir)
    return counts.peak_hour(t.plays_of("played_at_hour"), t.listeners)


PEAK_HOUR_SQL = f"""
WITH {PLAYS_CTE},
h AS (SELECT listener_id, played_at_hour, count(*) AS n FROM plays GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, played_at_hour) AS rk FROM h),
ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_history)
SELECT ids.listener_id, coalesce(r.played_at_hour, 0) AS peak_hour, coalesce(r.n, 0) AS peak_plays,
       lpad(coalesce(r.played_at_hour, 0)::VARCHAR, 2, '0') || ':00' AS label
FROM ids LEFT JOIN r ON r.listener_id = ids.listener_id AND r.rk = 1
"""


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and local date: plays, distinct artists and distinct songs."""
    return counts.daily_stats(Tables(spark, data_dir).plays_of("played_at_date", "song_name", "artists"))


DAILY_STATS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
p AS (SELECT listener_id, played_at_date, count(*) AS n FROM plays GROUP BY 1, 2),
s AS (SELECT listener_id, played_at_date, count(*) AS n
      FROM (SELECT DISTINCT listener_id, played_at_date, song_name, artists FROM plays) GROUP BY 1, 2),
a AS (SELECT listener_id, played_at_date, count(DISTINCT artist) AS n FROM credits GROUP BY 1, 2)
SELECT p.listener_id, p.played_at_date AS date, p.n AS play_count, coalesce(a.n, 0) AS unique_artists,
       s.n AS unique_songs
FROM p JOIN s USING (listener_id, played_at_date) LEFT JOIN a USING (listener_id, played_at_date)
"""


def monthly_listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and local month: plays, active days and distinct artists, albums, songs."""
    history = Tables(spark, data_dir).play_history.withColumn("month", month_start(F.col("played_at_date")))
    columns = ["month", "played_at_date", "album", "song_name", "artists"]
    return counts.monthly_listener_stats(distinct_plays(history, columns, by=["listener_id", "month"]))


MONTHLY_LISTENER_STATS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
p AS (SELECT listener_id, date_trunc('month', played_at_date)::DATE AS month, count(*) AS plays,
             count(DISTINCT played_at_date) AS active_days, count(DISTINCT album) AS unique_albums
      FROM plays GROUP BY 1, 2),
s AS (SELECT listener_id, month, count(*) AS n FROM (SELECT DISTINCT listener_id,
      date_trunc('month', played_at_date)::DATE AS month, song_name, artists FROM plays) GROUP BY 1, 2),
a AS (SELECT listener_id, date_trunc('month', played_at_date)::DATE AS month, count(DISTINCT artist) AS n
      FROM credits GROUP BY 1, 2)
SELECT p.listener_id, p.month, p.plays, p.active_days, coalesce(a.n, 0) AS unique_artists, p.unique_albums,
       s.n AS unique_songs
FROM p JOIN s USING (listener_id, month) LEFT JOIN a USING (listener_id, month)
"""


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date: listeners with a play and their plays."""
    return counts.daily_active_listeners(Tables(spark, data_dir).plays_of("played_at_date"))


DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH {PLAYS_CTE}
SELECT played_at_date AS date, count(DISTINCT listener_id) AS listeners, count(*) AS plays FROM plays GROUP BY 1
"""


def cumulative_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's running lifetime counter at the end of every active local date."""
    t = Tables(spark, data_dir)
    return counts.cumulative_plays(t.plays_of("played_at_date"), t.opening_balances)


CUMULATIVE_PLAYS_SQL = f"""
WITH {PLAYS_CTE},
d AS (SELECT listener_id, played_at_date AS date, count(*) AS plays FROM plays GROUP BY 1, 2),
o AS (SELECT listener_id, sum(opening_plays) AS n FROM opening_balances GROUP BY 1)
SELECT d.listener_id, d.date, d.plays,
       coalesce(o.n, 0) + sum(d.plays) OVER (PARTITION BY d.listener_id ORDER BY d.date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM d LEFT JOIN o USING (listener_id)
"""


def listener_recency(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each listener's first and last stored play and days since the last local date."""
    t = Tables(spark, data_dir)
    return counts.listener_recency(t.play_history, t.listeners, as_of)


LISTENER_RECENCY_SQL = f"""
WITH ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_history),
h AS (SELECT listener_id, min(played_at_utc) AS f, max(played_at_utc) AS l, max(played_at_date) AS d
      FROM play_history GROUP BY 1)
SELECT ids.listener_id, h.f AS first_played_utc, h.l AS last_played_utc, h.d AS last_date,
       (DATE '{AS_OF}' - h.d)::INTEGER AS days_since
FROM ids LEFT JOIN h USING (listener_id)
"""


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played artists, every credit a full play."""
    return rankings.top_artists(Tables(spark, data_dir).plays_of("artists"), k)


TOP_ARTISTS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
c AS (SELECT listener_id, artist, count(*) AS plays FROM credits GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist) AS rank FROM c)
SELECT listener_id, rank, artist, plays FROM r WHERE rank <= 10
"""


def top_albums(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played album names."""
    return rankings.top_albums(Tables(spark, data_dir).plays_of("album"), k)


TOP_ALBUMS_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT listener_id, album, count(*) AS plays FROM plays GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, album) AS rank FROM c)
SELECT listener_id, rank, album, plays FROM r WHERE rank <= 10
"""

SONG_LABEL_SQL = "song_name || ' - ' || array_to_string(artists, ', ')"


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played songs, labelled 'Title - A, B'."""
    return rankings.top_songs(Tables(spark, data_dir).plays_of("song_name", "artists"), k)


TOP_SONGS_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT listener_id, song_name, artists, {SONG_LABEL_SQL} AS label, count(*) AS plays FROM plays GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, label, artists) AS rank FROM c)
SELECT listener_id, rank, song_name, artists, label, plays FROM r WHERE rank <= 10
"""


def population_top_artists(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most credited artists over all listeners."""
    return rankings.population_top_artists(Tables(spark, data_dir).plays_of("artists"), k)


POPULATION_TOP_ARTISTS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
c AS (SELECT artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners FROM credits GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist) AS rank FROM c)
SELECT rank, artist, plays, listeners FROM r WHERE rank <= 100
"""


def population_top_albums(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most played album names over all listeners."""
    return rankings.population_top_albums(Tables(spark, data_dir).plays_of("album"), k)


POPULATION_TOP_ALBUMS_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT album, count(*) AS plays, count(DISTINCT listener_id) AS listeners FROM plays GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, album) AS rank FROM c)
SELECT rank, album, plays, listeners FROM r WHERE rank <= 100
"""


def population_top_songs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most played songs over all listeners."""
    return rankings.population_top_songs(Tables(spark, data_dir).plays_of("song_name", "artists"), k)


POPULATION_TOP_SONGS_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT song_name, artists, {SONG_LABEL_SQL} AS label, count(*) AS plays,
             count(DISTINCT listener_id) AS listeners FROM plays GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, label, artists) AS rank FROM c)
SELECT rank, song_name, artists, label, plays, listeners FROM r WHERE rank <= 100
"""


def monthly_top_artists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most credited artists in every local month."""
    return rankings.monthly_top_artists(Tables(spark, data_dir).plays_of("played_at_date", "artists"), k)


MONTHLY_TOP_ARTISTS_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
c AS (SELECT listener_id, date_trunc('month', played_at_date)::DATE AS month, artist, count(*) AS plays
      FROM credits GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id, month ORDER BY plays DESC, artist) AS rank FROM c)
SELECT listener_id, month, rank, artist, plays FROM r WHERE rank <= 5
"""


def song_of_the_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's most played song on every active local date."""
    return rankings.song_of_the_day(Tables(spark, data_dir).plays_of("played_at_date", "song_name", "artists"))


SONG_OF_THE_DAY_SQL = f"""
WITH {PLAYS_CTE},
c AS (SELECT listener_id, played_at_date, song_name, artists, {SONG_LABEL_SQL} AS label, count(*) AS plays
      FROM plays GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id, played_at_date ORDER BY plays DESC, label, artists) AS rk,
             sum(plays) OVER (PARTITION BY listener_id, played_at_date) AS day_plays FROM c)
SELECT listener_id, played_at_date AS date, song_name, artists, label, plays, day_plays FROM r WHERE rk = 1
"""


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist: credited plays, distinct listeners, first and last play instant."""
    return reach.artist_reach(Tables(spark, data_dir).plays_of("artists", "played_at_utc"))


ARTIST_REACH_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE}
SELECT artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       min(played_at_utc) AS first_played, max(played_at_utc) AS last_played
FROM credits GROUP BY 1
"""


def album_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every album name: plays, listeners, distinct songs and distinct credited artists."""
    return reach.album_reach(Tables(spark, data_dir).plays_of("album", "song_name", "artists"))


ALBUM_REACH_SQL = f"""
WITH {PLAYS_CTE},
b AS (SELECT album, count(*) AS plays, count(DISTINCT listener_id) AS listeners FROM plays GROUP BY 1),
s AS (SELECT album, count(*) AS songs FROM (SELECT DISTINCT album, song_name, artists FROM plays) GROUP BY 1),
a AS (SELECT album, count(DISTINCT artist) AS artists FROM (SELECT album, unnest(artists) AS artist FROM plays) GROUP BY 1)
SELECT b.album, b.plays, b.listeners, s.songs, coalesce(a.artists, 0) AS artists
FROM b JOIN s USING (album) LEFT JOIN a USING (album)
"""


def artist_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and artist: first and last play, first date and credits."""
    return reach.artist_discoveries(Tables(spark, data_dir).plays_of("artists"))


ARTIST_DISCOVERIES_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE}
SELECT listener_id, artist, min(played_at) AS first_played, min(played_at)::DATE AS first_date,
       max(played_at) AS last_played, count(*) AS plays
FROM credits GROUP BY 1, 2
"""


def new_artists_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists each listener heard for the first time in each local month."""
    return reach.new_artists_per_month(Tables(spark, data_dir).plays_of("played_at_date", "artists"))


NEW_ARTISTS_PER_MONTH_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE},
f AS (SELECT listener_id, artist, date_trunc('month', min(played_at_date))::DATE AS month FROM credits GROUP BY 1, 2),
m AS (SELECT listener_id, month, count(*) AS new_artists FROM f GROUP BY 1, 2)
SELECT listener_id, month, new_artists,
       sum(new_artists) OVER (PARTITION BY listener_id ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_artists
FROM m
"""


def _plays_by_day(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct plays with their instant and UTC day, partitioned by listener and day."""
    history = Tables(spark, data_dir).play_history.withColumn("utc_day", sessions.utc_day())
    return distinct_plays(history, ["utc_day", "played_at_utc", *columns], by=["listener_id", "utc_day"])


def listening_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each listener's sessions, parted by pauses of ``gap`` or more."""
    return sessions.listening_sessions(_plays_by_day(spark, data_dir, "song_name", "artists"), gap)


LISTENING_SESSIONS_SQL = f"""
WITH {PLAYS_CTE},
g AS (SELECT *, played_at_utc - lag(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS pause FROM plays),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE)
                  OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS session FROM g)
SELECT listener_id, min(played_at_utc) AS session_start, max(played_at_utc) AS session_end, count(*) AS plays,
       len(list_distinct(flatten(list(artists)))) AS unique_artists,
       count(DISTINCT (song_name, artists)) AS unique_songs
FROM n GROUP BY listener_id, session
"""


def artists_heard_together(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30), k: int = 10) -> DataFrame:
    """For every artist, the ``k`` artists most often heard in the same listening session."""
    return sessions.artists_heard_together(_plays_by_day(spark, data_dir, "artists"), gap, k)


ARTISTS_HEARD_TOGETHER_SQL = f"""
WITH {PLAYS_CTE},
g AS (SELECT *, played_at_utc - lag(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS pause FROM plays),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE)
                  OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS session FROM g),
c AS (SELECT listener_id, session, unnest(artists) AS artist FROM n),
heard AS (SELECT DISTINCT * FROM c WHERE artist IS NOT NULL),
pairs AS (SELECT a.artist, b.artist AS other_artist, count(*) AS sessions
          FROM heard a JOIN heard b USING (listener_id, session) WHERE a.artist <> b.artist GROUP BY 1, 2)
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY sessions DESC, other_artist) AS rank, other_artist, sessions
FROM pairs QUALIFY rank <= 10
"""


def merge_artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of an artist with the spelling, plays and listeners of the artist as a whole."""
    return spellings.merge_artist_spellings(Tables(spark, data_dir).plays_of("artists"))


def streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs of consecutive active local dates of each listener."""
    return streaks.streak_runs(Tables(spark, data_dir).play_history)


RUNS_CTE = """d AS (SELECT DISTINCT listener_id, played_at_date FROM play_history),
g AS (SELECT *, played_at_date - (row_number() OVER (PARTITION BY listener_id ORDER BY played_at_date))::INTEGER AS grp
      FROM d),
runs AS (SELECT listener_id, min(played_at_date) AS start_date, max(played_at_date) AS end_date,
                (max(played_at_date) - min(played_at_date) + 1)::BIGINT AS days
         FROM g GROUP BY listener_id, grp)"""

STREAK_RUNS_SQL = f"WITH {RUNS_CTE} SELECT listener_id, start_date, end_date, days FROM runs"


def listening_streaks(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each listener's current and longest run of consecutive active local dates."""
    t = Tables(spark, data_dir)
    return streaks.listening_streaks(t.play_history, t.listeners, as_of)


LISTENING_STREAKS_SQL = f"""
WITH {RUNS_CTE},
ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_history),
s AS (SELECT listener_id, max(days) AS longest,
             max(CASE WHEN start_date <= DATE '{AS_OF}' AND end_date >= DATE '{AS_OF}' - 1
                      THEN least(end_date, DATE '{AS_OF}') - start_date + 1 ELSE 0 END) AS cur
      FROM runs GROUP BY 1)
SELECT ids.listener_id, coalesce(s.cur, 0)::BIGINT AS current_streak, coalesce(s.longest, 0)::BIGINT AS longest_streak
FROM ids LEFT JOIN s USING (listener_id)
"""


def streak_leaderboard(spark: SparkSession, data_dir: str, k: int = 100, as_of: str = AS_OF) -> DataFrame:
    """Listeners ranked by their longest listening streak, with its dates and current streak."""
    return streaks.streak_leaderboard(Tables(spark, data_dir).play_history, k, as_of)


STREAK_LEADERBOARD_SQL = f"""
WITH {RUNS_CTE},
b AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY days DESC, start_date DESC) AS rk FROM runs),
c AS (SELECT listener_id, max(CASE WHEN start_date <= DATE '{AS_OF}' AND end_date >= DATE '{AS_OF}' - 1
                                   THEN least(end_date, DATE '{AS_OF}') - start_date + 1 ELSE 0 END)::BIGINT AS cur
      FROM runs GROUP BY 1),
r AS (SELECT b.*, c.cur, row_number() OVER (ORDER BY days DESC, start_date, b.listener_id) AS rank
      FROM b JOIN c USING (listener_id) WHERE rk = 1)
SELECT rank, listener_id, days AS longest_streak, start_date, end_date, cur AS current_streak FROM r WHERE rank <= 100
"""


def read_history_range(spark: SparkSession, data_dir: str, from_date: str = "2024-10-01",
                       to_date: str = "2024-10-31") -> DataFrame:
    """Stored plays of a local date range, one row per play, for ad hoc analysis."""
    return _range(Tables(spark, data_dir).play_history, from_date, to_date)


READ_HISTORY_RANGE_SQL = """
SELECT DISTINCT ON (listener_id, played_at) listener_id, batch_id, item_pos, song_name, artists, album,
       played_at_utc, played_at, played_at_date, played_at_hour, played_at_weekday
FROM play_history WHERE played_at_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
"""


def recent_history(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Each listener's last ``n`` stored plays by arrival order."""
    return recency.recent_history(Tables(spark, data_dir).plays_of("batch_id", "item_pos", "song_name", "artists", "album"), n)


RECENT_HISTORY_SQL = f"""
WITH {PLAYS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY batch_id DESC, item_pos DESC, played_at DESC)
                AS recency FROM plays)
SELECT listener_id, recency, batch_id, item_pos, song_name, artists, album, played_at FROM r WHERE recency <= 200
"""


def history_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener-dates where retried appends stored some play more than once."""
    return _dups(Tables(spark, data_dir).play_history)


HISTORY_DUPLICATE_REPORT_SQL = """
SELECT listener_id, played_at_date, count(*) AS rows, count(DISTINCT played_at) AS plays,
       count(*) - count(DISTINCT played_at) AS extra_rows
FROM play_history GROUP BY 1, 2 HAVING count(*) > count(DISTINCT played_at)
"""


def stats_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """All lifetime statistics of each listener in one row."""
    t = Tables(spark, data_dir)
    return summary.stats_summary(t.play_history, t.listeners, t.opening_balances, as_of)


STATS_SUMMARY_SQL = f"""
WITH {PLAYS_CTE}, {CREDITS_CTE}, {RUNS_CTE},
ids AS (SELECT listener_id FROM listeners UNION SELECT listener_id FROM play_history),
o AS (SELECT listener_id, sum(opening_plays) AS opening FROM opening_balances GROUP BY 1),
h AS (SELECT listener_id, played_at_hour, count(*) AS n FROM plays GROUP BY 1, 2),
hs AS (SELECT listener_id, sum(n) AS plays,
              map(list(played_at_hour ORDER BY played_at_hour), list(n ORDER BY played_at_hour)) AS by_hour,
              arg_max(played_at_hour, n * 100 - played_at_hour) AS peak FROM h GROUP BY 1),
w AS (SELECT listener_id, map(list(played_at_weekday), list(n)) AS by_weekday
      FROM (SELECT listener_id, played_at_weekday, count(*) AS n FROM plays GROUP BY 1, 2) GROUP BY 1),
al AS (SELECT listener_id, count(*) AS uniq,
              list(struct_pack(name := album, plays := n) ORDER BY n DESC, album)[1:5] AS top
       FROM (SELECT listener_id, album, count(*) AS n FROM plays GROUP BY 1, 2) GROUP BY 1),
so AS (SELECT listener_id, count(*) AS uniq,
              list(struct_pack(name := label, plays := n) ORDER BY n DESC, label, artists)[1:5] AS top
       FROM (SELECT listener_id, artists, {SONG_LABEL_SQL} AS label, count(*) AS n FROM plays
             GROUP BY listener_id, song_name, artists) GROUP BY 1),
ar AS (SELECT listener_id, count(*) AS uniq,
              list(struct_pack(name := artist, plays := n) ORDER BY n DESC, artist)[1:5] AS top
       FROM (SELECT listener_id, artist, count(*) AS n FROM credits GROUP BY 1, 2) GROUP BY 1),
st AS (SELECT listener_id, max(days) AS longest, sum(days) AS active_days,
              max(CASE WHEN start_date <= DATE '{AS_OF}' AND end_date >= DATE '{AS_OF}' - 1
                       THEN least(end_date, DATE '{AS_OF}') - start_date + 1 ELSE 0 END) AS cur
       FROM runs GROUP BY 1),
j AS (SELECT ids.listener_id, coalesce(hs.plays, 0) AS plays, coalesce(st.active_days, 0) AS days, o.opening,
             hs.by_hour, w.by_weekday, hs.peak, al.uniq AS ual, al.top AS tal, so.uniq AS uso, so.top AS tso,
             ar.uniq AS uar, ar.top AS tar, st.cur, st.longest
      FROM ids LEFT JOIN o USING (listener_id) LEFT JOIN hs USING (listener_id) LEFT JOIN w USING (listener_id)
      LEFT JOIN al USING (listener_id) LEFT JOIN so USING (listener_id) LEFT JOIN ar USING (listener_id)
      LEFT JOIN st USING (listener_id))
SELECT listener_id, plays + coalesce(opening, 0) AS total_plays, coalesce(uar, 0) AS unique_artists,
       coalesce(ual, 0) AS unique_albums, coalesce(uso, 0) AS unique_songs,
       coalesce(tar, []) AS top_artists, coalesce(tal, []) AS top_albums, coalesce(tso, []) AS top_songs,
       coalesce(cur, 0)::BIGINT AS current_streak, coalesce(longest, 0)::BIGINT AS longest_streak,
       {ROUND_RATIO_SQL.format(n="plays", d="days")} AS daily_average,
       coalesce(by_hour, MAP {{}}) AS plays_by_hour, coalesce(by_weekday, MAP {{}}) AS plays_by_weekday,
       coalesce(peak, 0) AS peak_hour
FROM j
"""

