"""Streaming jobs: results equal the batch answer, and a restart neither loses nor repeats rows.

Input files are written by the tests; the commit rows are made up for the tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from relcat import jobs
from relcat.operators import changes, lookups
from relcat.streaming import commits as stream_commits
from relcat.streaming import patches as stream_patches
from relcat.streaming.common import StreamPaths
from tests.builders import hexsha, moment, release, releases

COMMIT_SCHEMA = "product string, branch string, commit string, parent string, committed_at timestamp, subject string"


def _paths(tmp: str) -> StreamPaths:
    return StreamPaths(checkpoint=f"{tmp}/cp", table=f"{tmp}/table", rejects=f"{tmp}/rejects")


def _commits(spark, rows):
    df = spark.createDataFrame(rows, COMMIT_SCHEMA.replace("timestamp", "string"))
    return df.withColumn("committed_at", F.col("committed_at").cast("timestamp"))


def _write(df, folder, name):
    """Add one more file (batch ``name``) to the stream's input folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_commit_ingest_survives_restart_with_late_and_repeated_rows(spark):
    tmp = tempfile.mkdtemp(prefix="relcat-stream-")
    src = f"{tmp}/src"
    first = _commits(spark, [("p", "main", hexsha(2), hexsha(1), "2024-01-02 10:00:00", "two"),
                             ("p", "main", hexsha(3), hexsha(2), "2024-01-03 10:00:00", "three")])
    late = _commits(spark, [("p", "main", hexsha(1), None, "2024-01-01 10:00:00", "one"),
                            ("p", "main", hexsha(3), hexsha(2), "2024-01-03 10:00:00", "three")])
    _write(first, src, "a")
    schema = first.schema
    out1 = stream_commits.ingest_commit_stream(spark, src, "*.parquet", schema, _paths(tmp))
    assert out1.count() == 2
    _write(late, src, "b")
    out2 = stream_commits.ingest_commit_stream(spark, src, "*.parquet", schema, _paths(tmp))
    assert sorted(r["subject"] for r in out2.collect()) == ["one", "three", "two"]
    again = stream_commits.ingest_commit_stream(spark, src, "*.parquet", schema, _paths(tmp))
    assert again.count() == 3


def test_nightly_builds_follow_late_commits(spark):
    tmp = tempfile.mkdtemp(prefix="relcat-stream-")
    src = f"{tmp}/src"
    early = _commits(spark, [("p", "main", hexsha(1), None, "2026-12-20 05:00:00", "a"),
                             ("p", "main", hexsha(3), hexsha(2), "2026-12-28 05:00:00", "c")])
    _write(early, src, "a")
    schema = early.schema
    stream_commits.stream_nightly_builds(spark, src, "*.parquet", schema, _paths(tmp))
    late = _commits(spark, [("p", "main", hexsha(2), hexsha(1), "2026-12-24 04:00:00", "b")])
    _write(late, src, "b")
    out = stream_commits.stream_nightly_builds(spark, src, "*.parquet", schema, _paths(tmp))
    got = {str(r["day"]): r["commit"] for r in out.collect()}
    assert got["2026-12-23"] == hexsha(1)
    assert got["2026-12-24"] == hexsha(2)
    assert got["2026-12-31"] == hexsha(3)
    assert min(got) == "2026-12-20" and len(got) == 12


def test_patch_stream_equals_batch_patch_in_any_arrival_order(spark):
    tmp = tempfile.mkdtemp(prefix="relcat-stream-")
    src = f"{tmp}/src"
    rel = releases(spark, [release("major-1520", 1, released=moment("2025-01-01"), eol=moment("2025-10-01"))])
    schema = "request_seq bigint, product string, name string, commit string, released string, extended string, eol string"
    reqs = spark.createDataFrame([(5, "p", "major-1520", None, "2026-02-01", None, None),
                                  (2, "p", "major-1520", None, "2024-02-01", None, "2027-01-01"),
                                  (9, "p", "nope-1", None, "2024-02-01", None, None)], schema)
    _write(reqs.where("request_seq = 5"), src, "a")
    _write(reqs.where("request_seq <> 5"), src, "b")
    out = stream_patches.stream_patch_requests(spark, rel, src, "*.parquet", reqs.schema, _paths(tmp),
                                               files_per_trigger=1)
    want, _ = changes.patch_releases(rel, reqs)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    row = out.collect()[0]
    assert (row["released_isodate"], row["eol_isodate"]) == ("2026-02-01", "2027-01-01")
    assert [r["request_seq"] for r in spark.read.parquet(f"{tmp}/rejects").collect()] == [9]


def test_daily_build_commits_match_a_direct_search(spark):
    commits = _commits(spark, [("p", "main", hexsha(i), None, f"2025-01-{1 + i // 3:02d} {(i * 5) % 24:02d}:00:00", "s")
                               for i in range(30)])
    probes = spark.createDataFrame([("p", f"2025-01-{d:02d}") for d in range(1, 15)], "product string, day string")
    probes = probes.withColumn("day", F.col("day").cast("date"))
    got = {str(r["day"]): (r["best"]["commit"] if r["best"] else None)
           for r in lookups.as_of_days(lookups.daily_build_commits(commits), probes).collect()}
    rows = [(r["committed_at"], r["commit"]) for r in commits.collect()]
    import datetime as dt
    for day, commit in got.items():
        cutoff = dt.datetime.fromisoformat(day + "T06:00:00")
        eligible = [x for x in rows if x[0] <= cutoff]
        assert commit == (max(eligible)[1] if eligible else None)


def test_continuous_start_processes_new_files(spark):
    tmp = tempfile.mkdtemp(prefix="relcat-stream-")
    src = f"{tmp}/src"
    first = _commits(spark, [("p", "main", hexsha(1), None, "2024-01-01 10:00:00", "one")])
    _write(first, src, "a")
    q = stream_commits.start_commit_ingest(spark, src, "*.parquet", first.schema, _paths(tmp), every="1 second")
    try:
        q.processAllAvailable()
        _write(_commits(spark, [("p", "main", hexsha(2), hexsha(1), "2024-01-02 10:00:00", "two")]), src, "b")
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(f"{tmp}/table").count() == 2


def test_compaction_keeps_results_and_later_batches(spark):
    from relcat.streaming.common import compact, table_rows

    tmp = tempfile.mkdtemp(prefix="relcat-stream-")
    src = f"{tmp}/src"
    early = _commits(spark, [("p", "main", hexsha(1), None, "2026-12-20 05:00:00", "a"),
                             ("p", "main", hexsha(3), hexsha(2), "2026-12-28 05:00:00", "c")])
    _write(early, src, "a")
    schema = early.schema
    paths = _paths(tmp)
    before = stream_commits.stream_nightly_builds(spark, src, "*.parquet", schema, paths)
    want_before = sorted(map(tuple, before.collect()))
    compact(spark, paths.table, stream_commits.merge_daily)
    assert sorted(map(tuple, stream_commits.nightly_builds_table(spark, paths.table).collect())) == want_before
    _write(_commits(spark, [("p", "main", hexsha(2), hexsha(1), "2026-12-24 04:00:00", "b")]), src, "b")
    after = stream_commits.stream_nightly_builds(spark, src, "*.parquet", schema, paths)
    got = {str(r["day"]): r["commit"] for r in after.collect()}
    assert got["2026-12-24"] == hexsha(2) and got["2026-12-31"] == hexsha(3)
    compact(spark, paths.table, stream_commits.merge_daily)
    assert table_rows(spark, paths.table).count() == 3
    again = stream_commits.nightly_builds_table(spark, paths.table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))


def _table_of_two_files(df):
    """A folder whose one table is a folder of two files."""
    root = tempfile.mkdtemp(prefix="relcat-stream-")
    name = "commits" if "branch" in df.columns else "artifacts" if "path" in df.columns else "patch_requests"
    df.repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_nightly_builds_of_a_table_of_several_files(spark):
    df = _commits(spark, [("p", "main", hexsha(i), None, f"2026-12-{i} 05:00:00", "s") for i in range(10, 30)])
    got = {r["day"].day: r["commit"] for r in jobs.stream_nightly_builds(spark, _table_of_two_files(df)).collect()}
    assert got == {day: hexsha(min(day, 29)) for day in range(10, 32)}
    assert jobs.ingest_commit_stream(spark, _table_of_two_files(df)).count() == 20


def test_patch_requests_of_a_table_of_several_files(spark):
    requests = spark.createDataFrame([(i, "p", f"major-{i}", None, "2026-02-01", None, None) for i in range(20)],
                                     "request_seq bigint, product string, name string, commit string, released string, extended string, eol string")
    root = _table_of_two_files(requests)
    releases(spark, [release(f"major-{i}", i, released=moment("2025-01-01")) for i in range(20)]).write.parquet(f"{root}/releases.parquet")
    got = jobs.stream_patch_requests(spark, root).collect()
    assert [r["released_isodate"] for r in got] == ["2026-02-01"] * 20
