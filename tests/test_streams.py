"""Streaming jobs agree with their batch counterparts, also across crashes,
failing writes and replays."""

import pytest

from carbontally.config import run_dir
from carbontally.operators import decode as D
from carbontally.operators import ingest as I
from carbontally.operators import totals as T
from carbontally.plans import ingest as ingest_jobs
from carbontally.sources.tables import read_table
from tests.oracle import compare


def rows(df):
    return [tuple(r) for r in df.collect()]


def batches(spark, base):
    """All rows of a batch-folder output, one committed attempt per batch."""
    from carbontally.sinks import files
    paths = list(files.committed_attempts(spark, base).values())
    return spark.read.parquet(*paths)


def batch_topic_totals(spark, tables, stored=True, allow_list=None):
    parts = D.batch_topic_totals(read_table(spark, tables, "topic_messages"), allow_list)
    frames = [T.delta_as_parts(parts)]
    if stored:
        frames.insert(0, T.stored_as_parts(read_table(spark, tables, "emission_totals")))
    return T.totals_view(T.merge_parts(*frames))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_ingest_stream_survives_crash_before_commit(spark, tables):
    """Submissions arrive in many files; the stream dies after writing its
    second batch and again after its fourth, and is restarted each time."""
    from carbontally.schemas import SUBMISSIONS
    from carbontally.streaming import ingest as ingest_stream

    out = run_dir(spark, "test_ingest_crash")
    read_table(spark, tables, "submissions").write.option("maxRecordsPerFile", "700").parquet(f"{out}/subs")
    target = ingest_jobs.IngestTarget(f"{out}/target")
    orgs = read_table(spark, tables, "organization")
    offset = I.id_offset_for(read_table(spark, tables, "emission"), read_table(spark, tables, "submissions"))
    for stop in (1, 3, None):
        def hook(batch_id, stop=stop):
            if batch_id == stop:
                raise RuntimeError("made-up crash after the write")
        source = spark.readStream.schema(SUBMISSIONS).option("maxFilesPerTrigger", "2").parquet(f"{out}/subs")
        try:
            ingest_stream.run_ingest_stream(spark, source, orgs, target, f"{out}/ck", offset, after_write=hook)
        except Exception:
            if stop is None:
                raise
    got = ingest_jobs.read_requests(spark, target)
    assert compare(rows(got), rows(ingest_jobs.submission_ingest(spark, tables))) == []
    ok = got.filter("status = 200").count()
    raw = batches(spark, target.raw)
    assert raw.count() == ok and raw.select("id").distinct().count() == ok
    assert batches(spark, target.topic).count() == ok


def test_batch_ingest_rerun_adds_nothing(spark, small):
    target = ingest_jobs.IngestTarget(run_dir(spark, "test_ingest_rerun"))
    ingest_jobs.run_ingest(spark, small, target)
    first = [batches(spark, p).count() for p in (target.requests, target.topic, target.raw, target.rejects)]
    ingest_jobs.run_ingest(spark, small, target)
    again = [batches(spark, p).count() for p in (target.requests, target.topic, target.raw, target.rejects)]
    assert first == again and first[2] == ingest_jobs.read_requests(spark, target).filter("status = 200").count()


def test_minute_counts_survive_restart(spark, small):
    """Raw events stream in several files; the query dies after writing its
    first and third batches and is restarted on the same checkpoint."""
    from carbontally.operators import reports
    from carbontally.schemas import EMISSION
    from carbontally.streaming import minutes

    out = run_dir(spark, "test_minutes_restart")
    read_table(spark, small, "emission").write.option("maxRecordsPerFile", "200").parquet(f"{out}/emission")
    for stop in (0, 2, None):
        def hook(batch_id, stop=stop):
            if batch_id == stop:
                raise RuntimeError("made-up crash after the write")
        source = spark.readStream.schema(EMISSION).option("maxFilesPerTrigger", "2").parquet(f"{out}/emission")
        try:
            minutes.run_minute_counts(spark, source, f"{out}/counts", f"{out}/ck", after_write=hook)
        except Exception:
            if stop is None:
                raise
    got = rows(minutes.current_counts(spark, f"{out}/counts"))
    assert compare(got, rows(reports.events_per_minute(read_table(spark, small, "emission")))) == []
