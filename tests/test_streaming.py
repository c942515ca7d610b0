"""Stream jobs over small, made-up queue deliveries."""

import datetime as dt
import os

import pandas as pd
import pytest

from sparkclassify.plans import comments
from sparkclassify.sources.scratch import fresh_folder
from sparkclassify.sources.tables import COMMENT_LABELS, QUEUE_SCHEMA
from sparkclassify.streaming import jobs, queue

T0 = dt.datetime(2026, 11, 1, 10, 0, 0)
# Made-up deliveries by file: (id, text, minutes after T0 posted, minutes after T0 received).
FILES = [
    [("a", "later", 0, 3), ("b", "late one", -3000, 2), ("a", "hello", 0, 1)],
    [("c", "x", 5, 6)],
    [("a", "hello again", 60, 9), ("d", "y", 61, 62)],
    [("e", "z", 70, 200)],
    [("c", "x", 5, 90000), ("f", "w", 80, 90001)],
]


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def arrive(spark, folder, files):
    for rows in files:
        data = [(i, t, at(p), at(r)) for i, t, p, r in rows]
        spark.createDataFrame(data, QUEUE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def resumed(spark):
    """Runs a job on the first two files, then again, in place, once the others have arrived."""
    def run(job, *args):
        source, table = fresh_folder(spark, "arrivals"), fresh_folder(spark, "table")
        arrive(spark, source, FILES[:2])
        job(spark, *args, source, table)
        arrive(spark, source, FILES[2:])
        job(spark, *args, source, table)
        return job(spark, *args, source, table)
    return run


def test_each_comment_is_emitted_once_at_its_first_delivery(resumed):
    rows = resumed(jobs.stream_first_deliveries).collect()
    assert sorted((r.id, r.comment_text, r.received_at) for r in rows) == [
        ("a", "hello", at(1)), ("b", "late one", at(2)), ("c", "x", at(6)), ("d", "y", at(62)), ("e", "z", at(200)),
        ("f", "w", at(90001))]


def test_a_comment_delivered_once_is_not_sorted():
    row = pd.DataFrame({"id": ["a"], "comment_text": [None], "posted_at": [5], "received_at": [None]})
    assert queue.earliest_delivery(row) is row
    three = pd.DataFrame({"id": ["a"] * 3, "comment_text": ["y", "x", None], "posted_at": [1, 2, 3], "received_at": [7, 7, 7]})
    assert queue.earliest_delivery(three)["posted_at"].tolist() == [3]
    assert queue.earliest_delivery(three.head(2))["posted_at"].tolist() == [2]


def test_first_deliveries_with_missing_values_and_exact_repeats(spark):
    """Made-up deliveries: two without an id, one id with a missing text or arrival, one repeated row."""
    source = fresh_folder(spark, "arrivals")
    rows = [(None, "n", at(0), at(2)), (None, "m", at(0), at(1)), ("a", "x", at(0), at(3)), ("a", None, at(0), at(3)),
            ("b", "x", at(0), at(4)), ("b", "late", None, None), ("c", "", at(0), at(5)), ("c", "", at(0), at(5)),
            ("d", None, None, None)]
    spark.createDataFrame(rows, QUEUE_SCHEMA).coalesce(1).write.parquet(source)
    found = {tuple(r) for r in jobs.stream_first_deliveries(spark, source).collect()}
    assert found == {rows[1], rows[3], rows[5], rows[6], rows[8]}
    assert jobs.stream_first_deliveries(spark, source).count() == 5


def test_latest_comments_and_hourly_volume(resumed):
    deliveries = resumed(jobs.stream_deliveries)
    latest = {r.id: tuple(r)[1:] for r in queue.latest_comments(deliveries).collect()}
    assert latest["a"] == ("hello again", at(60), at(1), at(9), 3)
    assert latest["c"] == ("x", at(5), at(6), at(90000), 2) and len(latest) == 6
    hours = {r.window_start: tuple(r)[1:] for r in queue.volume_by_hour(deliveries).collect()}
    # Comment a was posted in two hours by its deliveries; b, e and f first arrived late.
    assert hours == {at(-3000): (1, 1, 1), at(0): (2, 4, 0), at(60): (4, 4, 2)}


@pytest.mark.parametrize("job", [jobs.stream_first_deliveries, jobs.stream_deliveries])
def test_a_batch_written_but_not_recorded_is_not_repeated(spark, tmp_path, job):
    source, table = str(tmp_path / "arrivals"), str(tmp_path / "table")
    arrive(spark, source, FILES)
    before = sorted(job(spark, source, table).collect())
    for name in ("4", ".4.crc"):  # as after a crash right after the last file was written
        os.remove(tmp_path / "table_checkpoint" / "commits" / name)
    assert sorted(job(spark, source, table).collect()) == before


def test_scoring_resumes_with_loaded_models(spark, resumed):
    labeled = spark.createDataFrame([(f"{k:016x}", "bad words" if k % 3 else "x y z", *[int(k % 3 > 0)] * 6)
                                     for k in range(30)], ["id", "comment_text", *COMMENT_LABELS])
    fitted, folder = comments.fit_text_models(labeled), fresh_folder(spark, "models")
    fitted.save(folder)
    scores = queue.latest_scores(resumed(lambda s, m, *rest: jobs.stream_scores(s, comments.TextModels.load(m), *rest), folder))
    latest = queue.latest_comments(resumed(jobs.stream_deliveries)).withColumnRenamed("last_received_at", "received_at")
    want = fitted.score(latest, keep=("id", "posted_at", "received_at")).select(scores.columns)
    assert sorted(scores.collect()) == sorted(want.collect()) and scores.count() == 36
    rates = {r.window_start: r.n_comments for r in queue.flag_rate_by_hour(scores).collect()}
    assert rates == {at(-3000): 1, at(0): 1, at(60): 4}


def test_first_deliveries_keep_their_times_in_any_time_zone(spark, tmp_path):
    """Both times fall into the hour that New York repeats in autumn; one has microseconds."""
    from sparkclassify.streaming import jobs

    stamps = [(f"{k:016x}", "text", 1793509200_000000 + k * 1_799_999_999, 1793509201_000001 + k * 1_799_999_999) for k in range(4)]
    stamps.append((stamps[0][0], "later copy", stamps[0][2], stamps[0][3] + 5))
    rows = spark.createDataFrame(stamps, "id string, comment_text string, p long, r long").selectExpr(
        "id", "comment_text", "timestamp_micros(p) posted_at", "timestamp_micros(r) received_at")
    rows.coalesce(1).write.parquet(f"{tmp_path}/queue")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = jobs.stream_first_deliveries(spark, f"{tmp_path}/queue").selectExpr(
            "id", "comment_text", "unix_micros(posted_at)", "unix_micros(received_at)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, found)) == stamps[:4]
