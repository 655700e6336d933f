"""Alerts raised from streams: late replies and silent cities, in one go and with restarts."""

from __future__ import annotations

import datetime as dt
import json
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators.feed import accepted_rows
from skyledger.plans import streams
from skyledger.session import new_workspace
from skyledger.sources.tables import read_observations
from skyledger.streaming.requests import watch_replies
from skyledger.streaming.silences import watch_silences

WEEK = dt.timedelta(days=7)


def _silences(rows):
    """(city, since, resumed) of every silence, by a walk over all arrivals."""
    arrivals = defaultdict(set)
    for r in rows:
        arrivals[r.city].add(r.received_at)
    newest = max(max(x) for x in arrivals.values())
    out = set()
    for city, found in arrivals.items():
        found = sorted(found)
        out |= {(city, a, b) for a, b in zip(found, found[1:]) if b - a > WEEK}
        if newest - found[-1] > WEEK:
            out.add((city, found[-1], None))
    return out


def _parts(table, column, path, n):
    """The rows of a table as ``n`` files in the order of a column, to be delivered one after another."""
    values = sorted(r[0] for r in table.select(column).distinct().collect())
    edges = [values[k * len(values) // n] for k in range(n)] + [None]
    for k in range(n):
        own = table.where((F.col(column) >= edges[k]) & (F.lit(edges[k + 1] is None) | (F.col(column) < F.lit(edges[k + 1]))))
        own.coalesce(1).write.parquet(f"{path}/staged-{k}")
    return [next((path / f"staged-{k}").glob("*.parquet")) for k in range(n)]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_silences_equal_a_walk_over_all_arrivals(spark, sf_dir, table):
    folder = sf_dir.replace("sf0.01", table)
    found = streams.silent_places(spark, folder).collect()
    want = _silences(accepted_rows(read_observations(spark, folder)).select("city", "received_at").collect())
    assert {(r.city, r.silent_since, r.resumed_at) for r in found} == want and len(found) == len(want) > 0
    assert all(r.alert_at - r.silent_since == WEEK for r in found)


def test_open_silence_is_raised_once_and_before_the_city_resumes(spark, small_dir, tmp_path):
    feed = read_observations(spark, small_dir)
    files = _parts(feed, "received_at", tmp_path, 6)
    (tmp_path / "feed").mkdir()
    root = new_workspace(spark, "silences")
    rows, raised = [], Counter()
    for k, file in enumerate(files):
        shutil.copy(file, tmp_path / "feed" / f"part-{k}.parquet")
        rows += accepted_rows(spark.read.parquet(str(file))).select("city", "received_at").collect()
        sink = watch_silences(spark, str(tmp_path / "feed"), root)
        assert {(r.city, r.silent_since, r.resumed_at) for r in sink.silences().collect()} == _silences(rows)
    for r in sink.alerts.read().collect():
        raised[r.city, r.silent_since, r.resumed_at is None] += 1
    assert set(raised.values()) == {1}
    closed = {key[:2] for key in raised if not key[2]}
    assert any(key[2] and key[:2] in closed for key in raised)


def _unanswered(folder_tables):
    runs, locations, replies = folder_tables
    in_time = defaultdict(list)
    deadline = {r.run_id: r.started_at + dt.timedelta(minutes=15) for r in runs}
    for r in replies:
        if r.requested_at <= deadline[r.run_id]:
            try:
                usable = r.status == 200 and json.loads(r.body) is not None
            except (TypeError, ValueError):
                usable = False
            in_time[r.run_id, r.location_id].append(usable)
    return {
        (run, place.location_id, place.name, at, len(in_time[run, place.location_id]))
        for run, at in deadline.items() for place in locations if not any(in_time[run, place.location_id])
    }


def test_unanswered_requests_equal_plain_loops(spark, small_dir, tmp_path):
    runs, locations, replies = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("fetch_runs", "locations", "responses"))
    want = _unanswered([t.collect() for t in (runs, locations, replies)])
    found = streams.unanswered_requests(spark, small_dir)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 0

    # Replies that come in four parts, with a restart after each, give the same report.
    (tmp_path / "replies").mkdir()
    root = new_workspace(spark, "requests")
    sizes = []
    for k, file in enumerate(_parts(replies, "requested_at", tmp_path, 4)):
        shutil.copy(file, tmp_path / "replies" / f"part-{k}.parquet")
        monitor = watch_replies(spark, f"{small_dir}/fetch_runs.parquet", str(tmp_path / "replies"), locations, root)
        part = monitor.report.read()
        sizes.append(part.count())
        assert {tuple(r) for r in part.collect()} <= want
    monitor.judge()
    monitor.judge()
    assert sorted(map(tuple, monitor.report.read().collect())) == sorted(want)
    assert sizes == sorted(sizes) and 0 < sizes[0] < len(want)
