"""Jobs over landed pages and legacy snapshots: reading, validation, localisation,
deduplication, the rows an ingest run appends, and ingest-quality reports.

Zones come from the listener table; a missing listener or zone means Europe/London.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import ingest, quality
from listenlab.plans.context import Tables
from listenlab.sources import pages as page_source
from listenlab.sources.history import PLAY_COLUMNS
from listenlab.sources import snapshots as snapshot_source


def read_play_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each distinct landed page, fields as landed."""
    return page_source.read_play_pages(Tables(spark, data_dir).play_pages)


PAGE_ITEMS_CTE = """p AS (SELECT DISTINCT ON (listener_id, batch_id) * FROM play_pages),
i AS (SELECT listener_id, batch_id, fetched_at, unnest(items) AS item,
             unnest(generate_series(0, len(items) - 1)) AS item_pos FROM p WHERE len(items) > 0),
items AS (SELECT listener_id, batch_id, fetched_at, item_pos::INTEGER AS item_pos, item.played_at AS played_at_text,
                 item.track IS NULL AS no_track, item.track.name AS song_name,
                 list_transform(item.track.artists, lambda a: a.name) AS artists, item.track.album.name AS album FROM i)"""

READ_PLAY_PAGES_SQL = f"""
WITH {PAGE_ITEMS_CTE}
SELECT listener_id, batch_id, fetched_at, item_pos, played_at_text, song_name, artists, album FROM items
"""

# Accepted poll time text and its parsed instant, as a DuckDB expression over the column {t}.
UTC_TEXT_REGEX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?Z$"


def _part(t: str, i: int) -> str:
    return f"regexp_extract({t}, '{UTC_TEXT_REGEX}', {i})"


def parse_utc_sql(t: str) -> str:
    """DuckDB expression parsing poll time text ``t`` to a UTC instant, null when rejected."""
    y, mo, d, h, mi, s_, fr = (_part(t, i) for i in (1, 2, 3, 4, 5, 6, 8))
    return f"""(CASE WHEN regexp_matches({t}, '{UTC_TEXT_REGEX}') AND {s_}::INTEGER < 60 AND {h}::INTEGER < 24
          AND {mi}::INTEGER < 60 AND {mo}::INTEGER BETWEEN 1 AND 12
          AND {d}::INTEGER BETWEEN 1 AND day(last_day(make_date({y}::INTEGER, {mo}::INTEGER, 1)))
     THEN timezone('UTC', make_timestamp({y}::BIGINT, {mo}::BIGINT, {d}::BIGINT, {h}::BIGINT, {mi}::BIGINT,
          {s_}::DOUBLE) + to_microseconds(coalesce(nullif(rpad({fr}, 6, '0'), '')::BIGINT, 0))) END)"""


PARSE_ITEMS_CTE = PAGE_ITEMS_CTE + f""",
v AS (SELECT items.*, {parse_utc_sql("played_at_text")} AS played_at_utc FROM items),
checked_items AS (SELECT v.*, CASE WHEN played_at_text IS NULL OR played_at_text = '' THEN 'missing'
                            WHEN played_at_utc IS NULL THEN 'bad_time'
                            WHEN no_track THEN 'null_track' WHEN song_name IS NULL THEN 'null_name'
                            WHEN album IS NULL THEN 'null_album' WHEN artists IS NULL THEN 'null_artists'
                            WHEN len(list_filter(artists, lambda a: a IS NULL)) > 0 THEN 'null_artist_name' END AS reason
           FROM v),
localized AS (SELECT j.listener_id, j.batch_id, j.item_pos, j.fetched_at, j.song_name, j.artists, j.album,
                     j.played_at_utc,
                     date_trunc('second', timezone(coalesce(l.tz, 'Europe/London'), j.played_at_utc)) AS played_at
              FROM checked_items j LEFT JOIN listeners l USING (listener_id) WHERE j.reason IS NULL),
firsts AS (SELECT * FROM localized
           QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY batch_id, item_pos) = 1),
fresh AS (SELECT * FROM firsts f WHERE NOT EXISTS (
           SELECT 1 FROM play_history h WHERE h.listener_id = f.listener_id AND h.played_at = f.played_at))"""

PLAY_SELECT_SQL = """listener_id, batch_id, item_pos, song_name, artists, album, played_at_utc, played_at,
       played_at::DATE AS played_at_date, hour(played_at) AS played_at_hour, dayname(played_at) AS played_at_weekday"""

# Legacy snapshot documents: readable bodies, their tracks with key presence, and
# cleaned tracks with the local wall clock and reject reason.
LOCAL_TEXT_REGEX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) - ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def parse_local_sql(t: str) -> str:
    """DuckDB expression parsing snapshot text ``t`` to a local wall clock, null when rejected."""
    def part(i: int) -> str:
        return f"regexp_extract({t}, '{LOCAL_TEXT_REGEX}', {i})"
    d, mo, y, h, mi, s_ = (part(i) for i in range(1, 7))
    return f"""(CASE WHEN regexp_matches({t}, '{LOCAL_TEXT_REGEX}') AND {s_}::INTEGER < 60 AND {h}::INTEGER < 24
          AND {mi}::INTEGER < 60 AND {mo}::INTEGER BETWEEN 1 AND 12
          AND {d}::INTEGER BETWEEN 1 AND day(last_day(make_date({y}::INTEGER, {mo}::INTEGER, 1)))
     THEN make_timestamp({y}::BIGINT, {mo}::BIGINT, {d}::BIGINT, {h}::BIGINT, {mi}::BIGINT, {s_}::DOUBLE) END)"""


SNAPSHOT_CTE = f"""docs AS (SELECT path, listener_id, body,
                CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json(body) END AS doc
         FROM snapshot_docs),
doc_tracks AS (SELECT path, listener_id, doc, unnest(range(json_array_length(doc, '$.tracks')::BIGINT)) AS pos
               FROM docs WHERE json_type(doc, '$.tracks') = 'ARRAY'),
raw_tracks AS (SELECT path, listener_id, pos::INTEGER AS track_pos,
                      TRY_CAST(json_extract_string(doc, '$.total_plays') AS BIGINT) AS total_plays,
                      json_extract(doc, '$.tracks[' || pos || ']') AS t FROM doc_tracks),
snap AS (SELECT path, listener_id, track_pos, total_plays,
                json_extract_string(t, '$.song_name') AS song_name,
                CASE WHEN json_type(t, '$.artists') = 'ARRAY' THEN json_extract_string(t, '$.artists[*]') END AS artists,
                json_extract_string(t, '$.album') AS album, json_extract_string(t, '$.played_at') AS played_at,
                json_type(t, '$.song_name') IS NOT NULL AS has_song_name,
                json_type(t, '$.artists') IS NOT NULL AS has_artists,
                json_type(t, '$.album') IS NOT NULL AS has_album,
                json_type(t, '$.played_at') IS NOT NULL AS has_played_at
         FROM raw_tracks),
parsed AS (SELECT snap.*, {parse_local_sql("played_at")} AS wall FROM snap),
cleaned AS (SELECT path, track_pos, listener_id, song_name, artists, album, played_at AS played_at_text, wall,
                   CASE WHEN played_at IS NULL OR played_at = '' THEN 'missing_time'
                        WHEN wall IS NULL THEN 'bad_time'
                        WHEN (has_song_name AND song_name IS NULL) OR (has_album AND album IS NULL)
                             OR (has_artists AND artists IS NULL) THEN 'null_field' END AS reason
            FROM parsed),
accepted AS (SELECT path, track_pos, listener_id, coalesce(song_name, '') AS song_name,
                    coalesce(artists, []::VARCHAR[]) AS artists, coalesce(album, '') AS album, wall AS played_at
             FROM cleaned WHERE reason IS NULL),
snap_firsts AS (SELECT a.*, coalesce(l.tz, 'Europe/London') AS tz FROM accepted a LEFT JOIN listeners l USING (listener_id)
                QUALIFY row_number() OVER (PARTITION BY a.listener_id, a.played_at ORDER BY path, track_pos) = 1),
snap_plays AS (SELECT listener_id, -1::BIGINT AS batch_id, track_pos AS item_pos, song_name, artists, album,
                      CASE WHEN timezone(tz, timezone(tz, played_at) - INTERVAL 1 HOUR) = played_at
                           THEN timezone(tz, played_at) - INTERVAL 1 HOUR ELSE timezone(tz, played_at) END AS played_at_utc,
                      played_at
               FROM snap_firsts)"""


def validate_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's UTC time parsed, or rejected with a reason."""
    return page_source.validate_play_times(Tables(spark, data_dir).play_pages)


VALIDATE_PLAY_TIMES_SQL = f"""
WITH {PAGE_ITEMS_CTE},
v AS (SELECT *, {parse_utc_sql("played_at_text")} AS ts FROM items)
SELECT listener_id, batch_id, item_pos, played_at_text, ts AS played_at_utc,
       CASE WHEN played_at_text IS NULL OR played_at_text = '' THEN 'missing'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM v
"""


def localize_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid page items as plays in each listener's local time (no deduplication)."""
    t = Tables(spark, data_dir)
    return ingest.localize_plays(t.play_pages, t.listeners)


LOCALIZE_PLAYS_SQL = f"""
WITH {PARSE_ITEMS_CTE}
SELECT {PLAY_SELECT_SQL} FROM localized
"""


def dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One play per listener and local second from the pages; the first arrival wins."""
    t = Tables(spark, data_dir)
    return ingest.dedup_plays(t.play_pages, t.listeners)


DEDUP_PLAYS_SQL = f"""
WITH {PARSE_ITEMS_CTE}
SELECT {PLAY_SELECT_SQL} FROM firsts
"""


def new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated page plays whose key is not yet stored in the history."""
    t = Tables(spark, data_dir)
    return ingest.new_plays(t.play_pages, t.play_history, t.listeners)


NEW_PLAYS_SQL = f"""
WITH {PARSE_ITEMS_CTE}
SELECT {PLAY_SELECT_SQL} FROM fresh
"""


def changed_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with new plays in the landed pages, whose snapshots and reports need a refresh."""
    return quality.changed_listeners(new_plays(spark, data_dir))


CHANGED_LISTENERS_SQL = f"""
WITH {PARSE_ITEMS_CTE}
SELECT listener_id, count(*) AS new_plays, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       min(played_at_utc) AS earliest_played, max(played_at_utc) AS latest_played
FROM fresh GROUP BY 1
"""


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed track of each readable legacy snapshot document."""
    return snapshot_source.read_snapshots(Tables(spark, data_dir).snapshot_docs)


READ_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT path, listener_id, track_pos, total_plays, song_name, artists, album, played_at, has_song_name, has_artists,
       has_album, has_played_at FROM snap
"""


def clean_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot tracks validated, defaulted and given local calendar columns."""
    return snapshot_source.clean_snapshot_rows(Tables(spark, data_dir).snapshot_docs)


CLEAN_SNAPSHOT_ROWS_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT path, track_pos, listener_id,
       CASE WHEN reason IS NULL THEN coalesce(song_name, '') END AS song_name,
       CASE WHEN reason IS NULL THEN coalesce(artists, []::VARCHAR[]) END AS artists,
       CASE WHEN reason IS NULL THEN coalesce(album, '') END AS album,
       played_at_text, CASE WHEN reason IS NULL THEN wall END AS played_at,
       CASE WHEN reason IS NULL THEN wall::DATE END AS played_at_date,
       CASE WHEN reason IS NULL THEN hour(wall) END AS played_at_hour,
       CASE WHEN reason IS NULL THEN dayname(wall) END AS played_at_weekday, reason
FROM cleaned
"""


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected page items and snapshot tracks per listener, source and reason."""
    t = Tables(spark, data_dir)
    return quality.reject_summary(t.play_pages, t.snapshot_docs)


REJECT_SUMMARY_SQL = f"""
WITH {PARSE_ITEMS_CTE}, {SNAPSHOT_CTE},
r AS (SELECT listener_id, 'page' AS source, reason FROM checked_items WHERE reason IS NOT NULL
      UNION ALL SELECT listener_id, 'snapshot', reason FROM cleaned WHERE reason IS NOT NULL
      UNION ALL SELECT listener_id, 'snapshot', 'bad_document' FROM docs
                WHERE doc IS NULL OR json_type(doc, '$.tracks') IS DISTINCT FROM 'ARRAY')
SELECT listener_id, source, reason, count(*) AS rejects FROM r GROUP BY 1, 2, 3
"""


def collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local seconds where the pages hold different plays that the play key merges."""
    t = Tables(spark, data_dir)
    return quality.collision_report(t.play_pages, t.listeners)


COLLISION_REPORT_SQL = f"""
WITH {PARSE_ITEMS_CTE},
inst AS (SELECT DISTINCT listener_id, played_at, played_at_utc, song_name, artists, album FROM localized),
k AS (SELECT listener_id, played_at, count(*) AS instances, count(DISTINCT played_at_utc) AS distinct_instants,
             max(played_at_utc) - min(played_at_utc) >= INTERVAL 1 HOUR AS clock_change
      FROM inst GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT k.listener_id, k.played_at, k.instances, k.distinct_instants, k.clock_change, f.song_name AS kept_song
FROM k JOIN firsts f USING (listener_id, played_at)
"""


def late_arrivals(spark: SparkSession, data_dir: str, delay_seconds: int = 2 * 86400) -> DataFrame:
    """Page plays first landed more than ``delay_seconds`` after they were played."""
    t = Tables(spark, data_dir)
    return quality.late_arrivals(t.play_pages, t.listeners, delay_seconds)


LATE_ARRIVALS_SQL = f"""
WITH {PARSE_ITEMS_CTE},
lag AS (SELECT *, epoch_us(fetched_at) - epoch_us(played_at_utc) AS us FROM firsts)
SELECT listener_id, played_at, played_at_utc, fetched_at AS first_fetched, floor(us / 1000000)::BIGINT AS lag_seconds
FROM lag WHERE us > 2::BIGINT * 86400 * 1000000
"""


def page_overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll efficiency per listener."""
    t = Tables(spark, data_dir)
    return quality.page_overlap_stats(t.play_pages, t.play_history, t.listeners)


PAGE_OVERLAP_STATS_SQL = f"""
WITH {PARSE_ITEMS_CTE},
raw AS (SELECT listener_id, count(*) AS n FROM play_pages GROUP BY 1),
pg AS (SELECT listener_id, count(*) AS pages,
              sum(CASE WHEN items IS NULL OR len(items) = 0 THEN 1 ELSE 0 END) AS empty_pages,
              sum(coalesce(len(items), 0)) AS items FROM p GROUP BY 1),
val AS (SELECT listener_id, count(*) AS valid, count(DISTINCT played_at) AS distinct_plays FROM localized GROUP BY 1),
kn AS (SELECT listener_id, count(*) AS known_plays FROM (SELECT DISTINCT listener_id, played_at FROM localized) d
       WHERE EXISTS (SELECT 1 FROM play_history h WHERE h.listener_id = d.listener_id AND h.played_at = d.played_at)
       GROUP BY 1)
SELECT pg.listener_id, pg.pages, raw.n - pg.pages AS relanded, pg.empty_pages, pg.items, coalesce(val.valid, 0) AS valid,
       coalesce(val.distinct_plays, 0) AS distinct_plays, coalesce(kn.known_plays, 0) AS known_plays,
       coalesce(val.distinct_plays, 0) - coalesce(kn.known_plays, 0) AS new_plays
FROM pg JOIN raw USING (listener_id) LEFT JOIN val USING (listener_id) LEFT JOIN kn USING (listener_id)
"""


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: exact median, 90th and 99th percentile and maximum ingest lag."""
    t = Tables(spark, data_dir)
    return quality.ingest_lag_percentiles(t.play_pages, t.listeners)


INGEST_LAG_PERCENTILES_SQL = f"""
WITH {PARSE_ITEMS_CTE},
lag AS (SELECT listener_id, (epoch_us(fetched_at) - epoch_us(played_at_utc)) / 1e6 AS s FROM firsts)
SELECT listener_id, count(*) AS plays, quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.9) AS p90,
       quantile_cont(s, 0.99) AS p99, max(s) AS max_lag
FROM lag GROUP BY 1
"""


def listener_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener ids per table and ids missing from the listener table."""
    t = Tables(spark, data_dir)
    return quality.listener_coverage(t.listeners, t.play_pages, t.play_history, t.snapshot_docs,
                                     t.opening_balances)


LISTENER_COVERAGE_SQL = """
WITH l AS (SELECT listener_id, count(*) AS n FROM listeners GROUP BY 1),
p AS (SELECT listener_id, count(*) AS n FROM play_pages GROUP BY 1),
h AS (SELECT listener_id, count(*) AS n FROM play_history GROUP BY 1),
s AS (SELECT listener_id, count(*) AS n FROM snapshot_docs GROUP BY 1),
b AS (SELECT listener_id, count(*) AS n FROM opening_balances GROUP BY 1),
ids AS (SELECT listener_id FROM l UNION SELECT listener_id FROM p UNION SELECT listener_id FROM h
        UNION SELECT listener_id FROM s UNION SELECT listener_id FROM b)
SELECT ids.listener_id, l.n IS NOT NULL AS in_listeners, p.n IS NOT NULL AS in_pages, h.n IS NOT NULL AS in_history,
       s.n IS NOT NULL AS in_snapshots, b.n IS NOT NULL AS in_balances, coalesce(h.n, 0) AS history_rows,
       coalesce(p.n, 0) AS page_rows, l.n IS NULL AS orphan
FROM ids LEFT JOIN l USING (listener_id) LEFT JOIN p USING (listener_id) LEFT JOIN h USING (listener_id)
LEFT JOIN s USING (listener_id) LEFT JOIN b USING (listener_id)
"""


def snapshot_doc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and track counts of every legacy snapshot file."""
    t = Tables(spark, data_dir)
    return quality.snapshot_doc_status(t.snapshot_docs, t.play_history)


SNAPSHOT_DOC_STATUS_SQL = f"""
WITH {SNAPSHOT_CTE},
st AS (SELECT path, listener_id,
              CASE WHEN trim(body) = '' THEN 'empty' WHEN doc IS NULL THEN 'corrupt'
                   WHEN json_type(doc, '$.tracks') IS DISTINCT FROM 'ARRAY' OR json_array_length(doc, '$.tracks') = 0
                   THEN 'no_tracks' ELSE 'ok' END AS status,
              CASE WHEN json_type(doc, '$.tracks') = 'ARRAY' THEN json_array_length(doc, '$.tracks') ELSE 0 END AS tracks
       FROM docs),
c AS (SELECT path, sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS accepted,
             sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS rejected FROM cleaned GROUP BY 1),
k AS (SELECT DISTINCT path, listener_id, wall FROM cleaned WHERE reason IS NULL),
kk AS (SELECT path, count(*) AS distinct_keys,
              sum(CASE WHEN EXISTS (SELECT 1 FROM play_history h WHERE h.listener_id = k.listener_id
                                    AND h.played_at = k.wall) THEN 1 ELSE 0 END) AS already_stored
       FROM k GROUP BY 1)
SELECT st.path, st.listener_id, st.status, st.tracks::BIGINT AS tracks, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.rejected, 0) AS rejected, coalesce(kk.distinct_keys, 0) AS distinct_keys,
       coalesce(kk.already_stored, 0) AS already_stored,
       coalesce(kk.distinct_keys, 0) - coalesce(kk.already_stored, 0) AS to_insert
FROM st LEFT JOIN c USING (path) LEFT JOIN kk USING (path)
"""


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's recorded total against the opening balance and the stored plays."""
    t = Tables(spark, data_dir)
    return quality.counter_reconciliation(t.snapshot_docs, t.opening_balances, t.play_history)


COUNTER_RECONCILIATION_SQL = f"""
WITH {SNAPSHOT_CTE},
o AS (SELECT listener_id, sum(opening_plays) AS opening_plays FROM opening_balances GROUP BY 1),
h AS (SELECT listener_id, count(*) AS stored_plays, sum(snap) AS stored_from_snapshots
      FROM (SELECT listener_id, played_at, max(CASE WHEN batch_id = -1 THEN 1 ELSE 0 END) AS snap
            FROM play_history GROUP BY 1, 2) GROUP BY 1)
SELECT d.path, d.listener_id, TRY_CAST(json_extract_string(d.doc, '$.total_plays') AS BIGINT) AS doc_total,
       (CASE WHEN json_type(d.doc, '$.tracks') = 'ARRAY' THEN json_array_length(d.doc, '$.tracks') ELSE 0 END)::BIGINT
           AS doc_tracks,
       o.opening_plays, coalesce(h.stored_plays, 0) AS stored_plays,
       coalesce(h.stored_from_snapshots, 0) AS stored_from_snapshots,
       TRY_CAST(json_extract_string(d.doc, '$.total_plays') AS BIGINT) = o.opening_plays AS matches
FROM docs d LEFT JOIN o USING (listener_id) LEFT JOIN h USING (listener_id)
"""
