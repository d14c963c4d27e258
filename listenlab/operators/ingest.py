"""From landed items and snapshot tracks to plays keyed by listener and local second.

The key of a play is its local wall-clock second in the listener's zone, regardless
of the song, so two plays in one second, or an hour apart in an autumn repeated
hour, are one play. The first arrival by (batch_id, item_pos) supplies the row.
"""

from __future__ import annotations

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlab.functions.times import DEFAULT_TZ, calendar_columns, instant_of_local, play_key
from listenlab.sources.databases import database_rows
from listenlab.sources.history import KEY, PLAY_COLUMNS, distinct_plays
from listenlab.sources.pages import distinct_pages, page_items
from listenlab.sources.snapshots import clean_snapshot_rows

_PAYLOAD = ["song_name", "artists", "album", "played_at_utc"]


def with_zone(df: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Attach each row's zone: the listener's tz, or ``default_tz`` when unknown.

    The listener table is small next to the plays (one row per listener), so
    Catalyst and adaptive execution pick a broadcast join when its measured size
    allows and a shuffle join otherwise.
    """
    if listeners is None:
        return df.withColumn("_tz", F.lit(default_tz))
    zones = listeners.select("listener_id", F.col("tz").alias("_tz"))
    return df.join(zones, "listener_id", "left").withColumn(
        "_tz", F.coalesce(F.col("_tz"), F.lit(default_tz))
    )


def localize_items(items: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ,
                   spread: bool = True) -> DataFrame:
    """Valid items with the local key and calendar columns (no deduplication).

    With ``spread``, rows are hash-partitioned by (listener_id, played_at) after
    the zone lookup. When the listener table is too large to broadcast, the lookup
    is a shuffle join on listener_id alone; without this step the aggregates that
    follow would keep that partitioning and a listener holding a large share of
    the plays would land in one task. Every later aggregate keyed by the play key
    uses this partitioning without another shuffle, and adaptive execution can
    split a skewed lookup join because nothing downstream depends on it.
    """
    valid = items.where(F.col("reason").isNull())
    local = with_zone(valid, listeners, default_tz).withColumn(
        "played_at", play_key(F.col("played_at_utc"), F.col("_tz"))
    )
    if spread:
        local = local.repartition("listener_id", "played_at")
    return local.select(
        *[c for c in local.columns if c not in ("_tz",)],
        *[c.alias(n) for n, c in calendar_columns("played_at").items()],
    )


def rezone_plays(plays: DataFrame, tz: str, by_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """Stored plays keyed by their wall clock in zone ``tz``, and the plays merged into another.

    Where plays of a listener share a new key, the first by (batch_id, item_pos, old
    played_at) stays; identical copies count once. Other columns are copied. The merged plays keep
    their old columns; they are looked for only on the old dates of shared keys. With ``by_date``
    the plays come partitioned by their new date, ready to be written.
    """
    try:
        ZoneInfo(tz)
    except (ZoneInfoNotFoundError, ValueError) as error:
        raise ValueError(f"unknown time zone {tz!r}") from error
    new = play_key(F.col("played_at_utc"), F.lit(tz))
    moved = plays.select(
        "listener_id", new.alias("played_at"), new.cast("date").alias("played_at_date"), "batch_id", "item_pos",
        F.col("played_at").alias("_old"), "song_name", "artists", "album", "played_at_utc", "created_at")
    moved = moved.repartition("played_at_date") if by_date else moved
    kept = first_arrival(moved, order=["batch_id", "item_pos", "_old"], payload=[*_PAYLOAD, "created_at"])

    old_keys = plays.groupBy("listener_id", new.alias("_new")).agg(F.min("played_at").alias("_from"), F.max("played_at").alias("_to"))
    dates = old_keys.where("_from < _to").select(
        F.explode(F.sequence(F.col("_from").cast("date"), F.col("_to").cast("date"))).alias("played_at_date")).distinct()
    near = distinct_plays(plays.join(F.broadcast(dates), "played_at_date", "left_semi"))
    sharing = Window.partitionBy("listener_id", "_new").orderBy("batch_id", "item_pos", "played_at")
    merged = near.withColumn("_new", new).withColumn("_nth", F.row_number().over(sharing)).where("_nth > 1")
    return kept.select(*PLAY_COLUMNS, "created_at"), merged.select(*plays.columns)


def localize_plays(pages: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per valid item of each distinct page, localized to the listener's zone."""
    items = page_items(distinct_pages(pages))
    return localize_items(items, listeners, default_tz, spread=False).select(*PLAY_COLUMNS)


def first_arrival(plays: DataFrame, order: list[str] | None = None,
                  payload: list[str] | None = None) -> DataFrame:
    """One row per (listener_id, played_at): the least ``order`` (default batch_id, item_pos).

    Runs as a grouped ``min`` over a struct led by the order columns, so copies of a
    play are reduced on the map side before the shuffle on the key; a window would
    ship every copy. The calendar columns follow from the key and are rebuilt after.
    """
    order = order or ["batch_id", "item_pos"]
    payload = [c for c in (payload or _PAYLOAD) if c not in order]
    # The local date follows from the key; grouping by it too leaves the result
    # partitioned as the anti-join against stored keys needs it, saving a shuffle.
    keys = [*KEY, "played_at_date"] if "played_at_date" in plays.columns else list(KEY)
    firsts = plays.groupBy(*keys).agg(F.min(F.struct(*order, *payload)).alias("_w"))
    out = firsts.select(*keys, "_w.*")
    cal = {n: c for n, c in calendar_columns("played_at").items() if n not in keys}
    return out.select(*KEY, *[c for c in out.columns if c not in KEY], *[c.alias(n) for n, c in cal.items()])


def dedup_items(items: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """First valid arrival per key among page items (re-landed copies need no removal).

    Overlapping polls repeat most plays; copies of one play share its instant, so
    they are first reduced to their earliest arrival per (listener_id, instant),
    on the map side and before the zone lookup. The local key then merges the few
    distinct instants that share a local second. Both steps take the least
    (batch_id, item_pos), so together they give the first arrival per key.
    ``extra`` names further item columns (such as ``fetched_at``) to carry from
    the winning item.
    """
    payload = ["song_name", "artists", "album", *extra]
    valid = items.where(F.col("reason").isNull())
    per_instant = valid.groupBy("listener_id", "played_at_utc").agg(
        F.min(F.struct("batch_id", "item_pos", *payload)).alias("_w"))
    candidates = per_instant.select("listener_id", "played_at_utc", "_w.*").withColumn(
        "reason", F.lit(None).cast("string"))
    firsts = first_arrival(localize_items(candidates, listeners, default_tz), payload=[*_PAYLOAD, *extra])
    return firsts.select(*PLAY_COLUMNS, *extra)


def dedup_plays(pages: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """One play per listener and local second from the landed pages; first arrival wins."""
    return dedup_items(page_items(pages), listeners, default_tz)


def stored_on_dates(history: DataFrame, plays: DataFrame) -> DataFrame:
    """Stored keys restricted to the local dates that ``plays`` touch.

    The date follows from the key, so no match is lost. The distinct dates are
    bounded by the calendar span of the data (a few thousand values), so they are
    broadcast; on a history partitioned by date the semi-join on the partition
    column becomes a dynamic partition filter and untouched dates are never read.
    """
    dates = plays.select("played_at_date").distinct()
    keys = history.select("listener_id", "played_at", "played_at_date")
    return keys.join(F.broadcast(dates), "played_at_date", "left_semi")


def unseen(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Plays whose (listener_id, played_at) is not stored in ``history``.

    ``plays`` is read twice, for its dates and for itself; give a checkpointed one if it is costly.
    """
    stored = stored_on_dates(history, plays).select(*KEY)
    return plays.join(stored, KEY, "left_anti")


def new_plays(pages: DataFrame, history: DataFrame, listeners: DataFrame | None,
              default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Deduplicated page plays whose listener and local second are not yet stored."""
    return unseen(dedup_plays(pages, listeners, default_tz).checkpoint(eager=True), history).select(*PLAY_COLUMNS)


def snapshot_plays(docs: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted snapshot tracks as plays: first per key by (path, track position).

    The wall clock is read in the listener's zone to give ``played_at_utc``;
    ``batch_id`` is -1 and ``item_pos`` the index in the document's track list.
    """
    rows = clean_snapshot_rows(docs).where(F.col("reason").isNull())
    rows = with_zone(rows, listeners, default_tz).select(
        "listener_id", "played_at", "path", "track_pos", "song_name", "artists", "album",
        instant_of_local(F.col("played_at"), F.col("_tz")).alias("played_at_utc"),
    )
    firsts = first_arrival(rows, order=["path", "track_pos"])
    return firsts.select(
        "listener_id", F.lit(-1).cast("long").alias("batch_id"),
        F.col("track_pos").cast("int").alias("item_pos"),
        *PLAY_COLUMNS[3:],
    )


def database_plays(databases: DataFrame, listeners: DataFrame | None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Readable rows of play databases as plays: the least ``id`` per key.

    ``played_at`` stays the wall clock that the text names; ``batch_id`` is -1 and
    ``item_pos`` the row's place in its database.
    """
    rows = with_zone(database_rows(databases).where(F.col("reason").isNull()), listeners, default_tz)
    rows = rows.withColumn("played_at_utc", instant_of_local(F.col("played_at"), F.col("_tz")))
    return first_arrival(rows, order=["id"]).select(
        "*", F.lit(-1).cast("long").alias("batch_id"), (F.col("id") - 1).cast("int").alias("item_pos")).select(*PLAY_COLUMNS)


def backfill_snapshots(docs: DataFrame, history: DataFrame, listeners: DataFrame | None,
                       default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Snapshot plays whose key is not yet stored: the rows a backfill inserts."""
    return unseen(snapshot_plays(docs, listeners, default_tz).checkpoint(eager=True), history).select(*PLAY_COLUMNS)


def rebuild_history(docs: DataFrame, pages: DataFrame, listeners: DataFrame | None,
                    default_tz: str = DEFAULT_TZ) -> DataFrame:
    """A history from scratch: snapshot plays first, then page plays with unseen keys."""
    from_snapshots = snapshot_plays(docs, listeners, default_tz).checkpoint(eager=True)
    from_pages = unseen(dedup_plays(pages, listeners, default_tz).checkpoint(eager=True), from_snapshots)
    return from_snapshots.select(*PLAY_COLUMNS).unionByName(from_pages.select(*PLAY_COLUMNS))
