"""First-arrival deduplication equals a brute-force version on generated pages.

Pages are made up for the test: plays fall around the autumn clock change in London,
share seconds, repeat across pages and re-landed copies, and include bad times.
"""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from listenlab.operators import ingest
from tests import fixtures as fx

LONDON = ZoneInfo("Europe/London")
START = dt.datetime(2024, 10, 27, 0, 0, 0, tzinfo=dt.timezone.utc)

play = st.tuples(
    st.integers(0, 3 * 3600 - 1),           # seconds after 00:00 UTC, across the repeated hour
    st.sampled_from([0, 0, 250, 999]),       # milliseconds, so some plays share a second
    st.sampled_from(["Alpha", "Beta", "Écho"]),
    st.booleans(),                           # whether the time text is malformed
)
page = st.lists(play, min_size=0, max_size=6)


def text_of(seconds, millis, bad):
    t = START + dt.timedelta(seconds=seconds, milliseconds=millis)
    if bad:
        return t.strftime("%Y-%m-%dT%H:%M:%S+00:00")
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{millis:03d}Z" if millis else "Z")


def brute_force(pages):
    best = {}
    for batch_id, items in pages:
        for pos, (seconds, millis, song, bad) in enumerate(items):
            if bad:
                continue
            instant = START + dt.timedelta(seconds=seconds, milliseconds=millis)
            key = instant.astimezone(LONDON).replace(tzinfo=None, microsecond=0)
            if key not in best or (batch_id, pos) < best[key][0]:
                best[key] = ((batch_id, pos), song)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=12, deadline=None)
@given(st.lists(page, min_size=1, max_size=4), st.booleans())
def test_first_arrival_matches_brute_force(spark, pages, reland):
    numbered = list(enumerate(pages, start=1))
    fetched = dt.datetime(2024, 10, 28, tzinfo=dt.timezone.utc)
    rows = [(1, b, fetched, [fx.item(text_of(*p[:2], p[3]), p[2], ["A"], "One") for p in items])
            for b, items in numbered]
    if reland:
        rows = rows + rows[:1]
    got = {r.played_at: r.song_name for r in ingest.dedup_plays(fx.pages(spark, rows), None).collect()}
    assert got == brute_force(numbered)
