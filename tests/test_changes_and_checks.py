"""Hand-written cases for requests, patches, deletes, diffs, validation and migration repairs."""

from __future__ import annotations

from relcat.operators import changes, lookups, migrate, quality
from relcat.operators.catalog import flat
from tests.builders import hexsha, moment, release, releases, ts

CREATE_SCHEMA = ("request_seq bigint, product string, type string, version string, commit string, "
                 "released string, extended string, eol string")
PATCH_SCHEMA = "request_seq bigint, product string, name string, commit string, released string, extended string, eol string"


def test_create_request_versions_follow_the_2017_rule(spark):
    cases = [("minor", "1990.0", None), ("minor", "1500.5", None), ("minor", "2017.0.0", None),
             ("minor", "3000.5.2", None), ("minor", "1990.0.1", "bad_version"), ("minor", "1500.5.2", "bad_version"),
             ("minor", "2017.0", "bad_version"), ("minor", "3000.5", "bad_version"),
             ("nightly", "1990", "bad_version"), ("nightly", "1990.0.0.0", "bad_version"),
             ("nightly", "abc.def", "bad_version"), ("major", "1592", None), ("next", "junk", None),
             ("Minor", "1.0", "unknown_type")]
    rows = [(i, "p", t, v, None, None, None, None) for i, (t, v, _) in enumerate(cases)]
    rows += [(100, "p", "minor", None, None, "2025-05-15T25:61:00", None, None),
             (101, "p", "minor", None, "abc", None, None, None),
             (102, "p", "minor", None, None, " 2025-05-15", None, None),
             (103, "p", "minor", None, hexsha(1), "2025-5-1", "2025-05-01T01:02:03", None)]
    got = {r["request_seq"]: r["reason"] for r in quality.check_create_requests(
        spark.createDataFrame(rows, CREATE_SCHEMA)).collect()}
    assert [got[i] for i in range(len(cases))] == [c[2] for c in cases]
    assert (got[100], got[101], got[102], got[103]) == ("bad_date", "bad_commit", "bad_date", None)


def _base(spark):
    return releases(spark, [
        release("major-1520", 1, released=moment("2025-01-01"), extended=moment("2025-07-01"), eol=moment("2025-10-01")),
        release("minor-1500.5", 2, released=moment("2025-01-01"), eol=moment("2025-10-01"), commit=hexsha(5),
                short=hexsha(5)[:8], github="g", flavors=["aws-x-amd64"], source_repo=True),
        release("nightly-1500.6", 3, released=moment("2025-01-01"), commit=hexsha(6), short=hexsha(6)[:8]),
        release("dev-1500.7", 4, released=moment("2025-01-01")),
    ])


def test_patch_requests_rejected_for_each_rule(spark):
    rel = _base(spark)
    reqs = spark.createDataFrame([
        (1, "p", "major-1520", None, None, None, None),
        (2, "p", "major-9999", None, "2026-01-01", None, None),
        (3, "p", "major-1520", None, "2026-13-01", None, None),
        (4, "p", "dev-1500.7", "abc", None, None, None),
        (5, "p", "minor-1500.5", None, None, "2026-01-01", None),
        (6, "p", "nightly-1500.6", None, None, None, "2026-01-01"),
        (7, "p", "major-1520", hexsha(9), None, None, None),
        (8, "p", "major1520", None, "2026-01-01", None, None),
        (9, "p", "next", None, "2026-01-01", None, None),
    ], PATCH_SCHEMA)
    got = {r["request_seq"]: r["reason"] for r in quality.check_patch_requests(reqs, rel).collect()}
    assert got == {1: "no_fields", 2: "unknown_name", 3: "bad_date", 4: "bad_commit", 5: "field_not_allowed",
                   6: "field_not_allowed", 7: "field_not_allowed", 8: "malformed_name", 9: "unknown_name"}


def test_patch_sets_pairs_creates_sections_and_keeps_the_rest(spark):
    rel = _base(spark)
    reqs = spark.createDataFrame([
        (1, "p", "major-1520", None, "2026-02-01", None, "2026-12-01"),
        (2, "p", "dev-1500.7", hexsha(7), None, None, None),
        (3, "p", "major-1520", None, None, None, "2026-11-01T08:00:00"),
        (0, "p", "major-1520", None, "2024-01-01", None, None),
    ], PATCH_SCHEMA)
    out, rejects = changes.patch_releases(rel, reqs)
    rows = {r["name"]: r for r in out.collect()}
    major = rows["major-1520"]
    assert (major["released_isodate"], major["released_ts"]) == ("2026-02-01", ts("2026-02-01"))
    assert (major["eol_isodate"], major["eol_ts"]) == ("2026-11-01", ts("2026-11-01", "08:00:00"))
    assert major["extended_isodate"] == "2025-07-01"
    assert (rows["dev-1500.7"]["commit"], rows["dev-1500.7"]["commit_short"]) == (hexsha(7), hexsha(7)[:8])
    assert rejects.count() == 0


def test_delete_rejects_malformed_and_unknown_and_does_not_cascade(spark):
    rel = _base(spark)
    reqs = spark.createDataFrame([(1, "p", "major-1520"), (2, "p", "major-1520"), (3, "p", "minor-9.9"),
                                  (4, "p", "major1520")], "request_seq bigint, product string, name string")
    kept, rejects = changes.delete_releases(rel, reqs)
    assert sorted(r["name"] for r in kept.collect()) == ["dev-1500.7", "minor-1500.5", "nightly-1500.6"]
    assert {r["request_seq"]: r["reason"] for r in rejects.collect()} == {3: "unknown", 4: "malformed"}


def test_diff_ignores_flavor_order_and_reports_changed_fields(spark):
    old = flat(releases(spark, [release("minor-1.1", 1, flavors=["a-b-c", "d-e-f"], eol=moment("2025-01-01")),
                                release("minor-1.2", 2), release("minor-1.3", 3)]))
    new = flat(releases(spark, [release("minor-1.1", 1, flavors=["d-e-f", "a-b-c"], eol=moment("2025-01-01")),
                                release("minor-1.2", 2, flavors=["x-y-z"], eol=moment("2025-02-01")),
                                release("minor-1.4", 4)]))
    keys = {r["name"]: r["change"] for r in changes.diff_keys(old, new).collect()}
    assert keys == {"minor-1.1": "unchanged", "minor-1.2": "updated", "minor-1.3": "deleted", "minor-1.4": "created"}
    fields = {(r["path"], r["old"], r["new"]) for r in changes.diff_fields(old, new).collect()}
    assert fields == {("lifecycle.eol.isodate", None, "2025-02-01"),
                      ("lifecycle.eol.timestamp", None, str(ts("2025-02-01"))), ("flavors+", None, "x-y-z")}
    assert changes.diff_keys(old, old).where("change <> 'unchanged'").count() == 0


def test_upsert_keeps_first_position_and_last_writer(spark):
    stored = flat(releases(spark, [release("major-1", 5), release("minor-1.0", 1), release("minor-1.1", 2)]))
    files = flat(releases(spark, [release("minor-1.0", 0, eol=moment("2030-01-01")), release("minor-1.9", 1)]))
    files = files.withColumn("path", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("f.json"))
    out = {r["name"]: r for r in changes.upsert_releases(stored, files).collect()}
    assert [out[n]["pos"] for n in ("major-1", "minor-1.0", "minor-1.1", "minor-1.9")] == [0, 1, 2, 3]
    assert out["minor-1.0"]["source"] == "file" and out["minor-1.0"]["eol_isodate"] == "2030-01-01"


def test_validation_reports_every_violation_and_duplicates(spark):
    rel = releases(spark, [
        release("minor-2017.0", 1, released=moment("2025-01-01"), commit="ABC", short="abcdef1"),
        release("minor-2017.0", 2, released=moment("2025-01-01"), eol=moment("2026-01-01"), commit=hexsha(1),
                short=hexsha(1)[:7], github="g", version=(2017, 0, 0)),
        release("beta-1.0", 3),
        release("major-5", 4, released=moment("2025-01-01"), extended=(None, None), eol=moment("2026-01-01")),
    ])
    got = sorted((r["seq"], r["field"]) for r in quality.validate_catalog(rel).collect())
    assert got == [(1, "git.commit"), (1, "github.release"), (1, "lifecycle.eol"), (1, "name"),
                   (1, "version.patch"), (2, "name"), (3, "type"), (4, "lifecycle.extended")]


def test_migration_repairs_versions_flags_and_is_idempotent(spark):
    rel = releases(spark, [
        release("minor-2017.0", 1, commit=hexsha(1), version=(2017, 0, None)),
        release("minor-1592.6.0", 2, commit=hexsha(2), version=(1592, 6, 0)),
        release("minor-1592.3", 3, commit=hexsha(3)), release("minor-1592.4", 4, commit=hexsha(4)),
        release("minor-1593.0", 5, commit=hexsha(5)),
    ])
    fixes = {r["name"]: (r["new_name"], r["fixes"]) for r in migrate.migrate_versions(rel).collect()}
    assert fixes["minor-2017.0"] == ("minor-2017.0.0", 2)
    assert fixes["minor-1592.6.0"] == ("minor-1592.6", 2)
    flags = {r["name"]: r["new_source_repo"] for r in migrate.backfill_source_repo(rel).collect()}
    assert (flags["minor-1592.3"], flags["minor-1592.4"], flags["minor-1593.0"]) == (False, True, True)
    empty = spark.createDataFrame([], "product string, commit string, flavor string")
    listing = spark.createDataFrame([], "product string, path string, flavor string, version_string string, "
                                        "commit_short string, ext string, platform string, size_bytes bigint")
    once = migrate.migrated_catalog(migrate.migrate(rel, empty, listing))
    twice = migrate.migrate(once, empty, listing)
    assert twice.where("changed").count() == 0


def test_as_of_commit_takes_newest_up_to_six_and_rejects_days_before_history(spark):
    rel = releases(spark, [release("nightly-1750.0", 1, released=moment("2025-01-15", "09:00:00")),
                           release("nightly-1700.0", 2, released=moment("2020-01-01"))])
    commits = spark.createDataFrame([
        ("p", "main", hexsha(1), None, "2025-01-15 06:00:00", "a"),
        ("p", "main", hexsha(2), hexsha(1), "2025-01-15 06:00:01", "b"),
        ("p", "rel-1", hexsha(3), None, "2025-01-15 05:00:00", "c"),
    ], "product string, branch string, commit string, parent string, committed_at string, subject string")
    commits = commits.withColumn("committed_at", commits.committed_at.cast("timestamp"))
    out, rejects = lookups.commit_as_of(rel, commits)
    got = {r["name"]: (r["commit"], r["found"]) for r in out.collect()}
    assert got == {"nightly-1750.0": (hexsha(1), True), "nightly-1700.0": (None, False)}
    assert [r["name"] for r in rejects.collect()] == ["nightly-1700.0"]


def test_split_names(spark):
    from pyspark.sql import functions as F

    from relcat.functions.names import split_name

    df = spark.createDataFrame([("next",), ("minor-1.2.3",), ("x",), ("beta-1",), ("dev-1.2.3.4",), ("dev-1.a",),
                                ("dev-",), (None,)], "name string")
    got = [tuple(r) for r in df.select(split_name(F.col("name")).alias("s")).select("s.*").collect()]
    assert got == [("next", None, None, None, None), ("minor", 1, 2, 3, None),
                   (None, None, None, None, "no_dash"), (None, None, None, None, "unknown_type"),
                   (None, None, None, None, "too_many_parts"), (None, None, None, None, "not_integer"),
                   (None, None, None, None, "not_integer"), (None, None, None, None, "no_dash")]


def test_repair_that_merges_two_names_is_reported(spark):
    rel = releases(spark, [release("minor-1592.6", 1, commit=hexsha(1), version=(1592, 6, None)),
                           release("minor-1592.6.0", 2, commit=hexsha(2), version=(1592, 6, 0))])
    clashes = migrate.repaired_name_clashes(rel).collect()
    assert [(r["name"], r["stored_names"]) for r in clashes] == [("minor-1592.6", 2)]


def test_next_can_be_patched_and_deleted(spark):
    rel = releases(spark, [release("next", 1, released=moment("2025-12-01"), extended=moment("2026-06-01"),
                                   eol=moment("2026-09-01"))])
    reqs = spark.createDataFrame([(1, "p", "next", None, None, "2026-07-01", None)], PATCH_SCHEMA)
    out, rejects = changes.patch_releases(rel, reqs)
    assert out.collect()[0]["extended_isodate"] == "2026-07-01" and rejects.count() == 0
    kept, rejects = changes.delete_releases(rel, spark.createDataFrame([(1, "p", "next")],
                                                                       "request_seq bigint, product string, name string"))
    assert kept.count() == 0 and rejects.count() == 0


def test_candidate_version_with_two_parts_selects_rows_without_patch(spark):
    from relcat.operators import filters

    rel = releases(spark, [release("minor-1592.6", 1, commit=hexsha(1)),
                           release("minor-1592.6.0", 2, commit=hexsha(2), version=(1592, 6, 0)),
                           release("minor-1592.6.1", 3, commit=hexsha(3), version=(1592, 6, 1)),
                           release("minor-1592.7", 4, commit="")])
    assert sorted(r["seq"] for r in filters.backfill_candidates(rel, "1592.6").collect()) == [1, 2]
    assert [r["seq"] for r in filters.backfill_candidates(rel, "1592.6.1").collect()] == [3]
    assert sorted(r["seq"] for r in filters.backfill_candidates(rel).collect()) == [1, 2, 3]
