"""Trips as known on each receiving date, against pairing every date's taps anew."""

import datetime
import random
from collections import defaultdict

from flowrank.operators.trip_log import trip_log
from flowrank.plans import transit_jobs as J

CLEAN = "tap_id long, card_id string, tap_time timestamp, station_id string, type string, received_at timestamp"
DAY = datetime.datetime(2017, 4, 1)


def random_taps(seed, cards=6, taps=60):
    """Made-up taps of a few days; many arrive late and some share a second."""
    rng = random.Random(seed)
    rows = []
    for tap_id in range(cards * taps):
        at = DAY + datetime.timedelta(seconds=rng.randrange(5 * 86400) // 900 * 900)
        received = at + datetime.timedelta(days=rng.choice([0, 0, 0, 1, 2, 6]), minutes=5)
        rows.append((tap_id, f"c{rng.randrange(cards)}", at, f"s{rng.randrange(4)}", rng.choice(["21", "22", "21", "22", "31"]), received))
    return rows


def known_on(rows, day):
    cards = defaultdict(list)
    for tap_id, card, at, station, kind, received in rows:
        if kind in ("21", "22") and received.date() <= day:
            cards[card].append((at, kind == "21", station, tap_id))
    return sorted((card, a[0], b[0], a[2], b[2]) for card, own in cards.items() for a, b in zip(sorted(own), sorted(own)[1:]) if a[1] and not b[1])


def test_log_matches_every_date(spark):
    for seed, rows_per_chunk in ((1, 1000), (2, 7), (3, 1)):
        rows = random_taps(seed)
        clean = spark.createDataFrame(rows, CLEAN).selectExpr("tap_id", "card_id", "cast(tap_time as timestamp_ntz) tap_time", "station_id", "type", "cast(received_at as timestamp_ntz) received_at")
        log = trip_log(clean, rows_per_chunk=rows_per_chunk).collect()
        for day in sorted({r[5].date() for r in rows}):
            alive = [r for r in log if r["known_from"] <= day and (r["known_until"] is None or day < r["known_until"])]
            assert sorted((r["card_id"], r["o_time"], r["d_time"], r["origin_id"], r["destination_id"]) for r in alive) == known_on(rows, day)
        assert all(r["known_until"] is None or r["known_from"] < r["known_until"] for r in log)


def test_revisions_do_not_depend_on_how_heavy_cards_are_cut(spark, small_tables):
    assert sorted(J.daily_flow_revisions(spark, small_tables, rows_per_chunk=5).collect()) == sorted(J.daily_flow_revisions(spark, small_tables).collect())


def test_changes_add_up_to_the_final_flow(spark, small_tables):
    totals = defaultdict(int)
    for row in J.daily_flow_revisions(spark, small_tables).collect():
        totals[row["date"]] += row["change"]
    assert {d: n for d, n in totals.items() if n} == {r["date"]: r["flow"] for r in J.daily_flow(spark, small_tables).collect() if r["flow"]}
