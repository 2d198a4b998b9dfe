"""Hand-written cases for the read-side rules: filters, orderings, chaining and projections."""

from __future__ import annotations

from relcat.operators import filters, lifecycle, ordering, reports
from relcat.plans import query
from tests.builders import moment, release, releases, ts

AS_OF = ts("2026-01-01")


def names(df, col="name"):
    return sorted(r[col] for r in df.collect())


def test_activity_ignores_missing_zero_and_equal_end_of_life(spark):
    rel = releases(spark, [
        release("major-1", 1, eol=None, released=moment("2020-01-01")),
        release("major-2", 2, eol=("2020-01-01", 0), released=moment("2020-01-01")),
        release("major-3", 3, eol=("2026-01-01", AS_OF), released=moment("2020-01-01")),
        release("major-4", 4, eol=moment("2027-01-01"), released=moment("2030-01-01")),
        release("major-5", 5, eol=moment("2025-01-01"), released=moment("2020-01-01")),
    ])
    assert names(filters.filter_active(rel, AS_OF)) == ["major-4"]
    assert names(filters.filter_archived(rel, AS_OF)) == ["major-5"]
    status = {r["name"]: r["status"] for r in filters.support_status(rel, AS_OF).collect()}
    assert status == {"major-1": "unknown", "major-2": "unknown", "major-3": "unknown",
                      "major-4": "active", "major-5": "archived"}


def test_version_prefix_reads_missing_parts_as_zero(spark):
    rel = releases(spark, [release("major-1312", 1), release("minor-1312.0", 2), release("minor-1312.1", 3),
                           release("next", 4)])
    assert names(filters.filter_version(rel, "1312.0")) == ["major-1312", "minor-1312.0"]


def test_sort_puts_major_before_its_zero_and_next_last(spark):
    rel = releases(spark, [release("next", 1), release("minor-1592.10", 2), release("minor-1592.9", 3),
                           release("major-1592", 4), release("minor-1592.0", 5)])
    out = sorted(ordering.sort_by_version(rel).collect(), key=lambda r: r["pos"])
    assert [r["name"] for r in out] == ["major-1592", "minor-1592.0", "minor-1592.9", "minor-1592.10", "next"]


def test_latest_prefers_next_then_major_over_its_zero(spark):
    rel = releases(spark, [release("major-1592", 7), release("minor-1592.0", 1)])
    assert [r["name"] for r in ordering.latest_release(rel).collect()] == ["major-1592"]
    rel = releases(spark, [release("major-1592", 7), release("next", 9), release("minor-2017.0.3", 2)])
    assert [r["name"] for r in ordering.latest_release(rel).collect()] == ["next"]


def test_chain_links_minors_and_gives_last_its_major_end(spark):
    rel = releases(spark, [
        release("major-1312", 1, released=moment("2023-11-01"), eol=moment("2024-08-03")),
        release("minor-1312.1", 2, released=moment("2023-11-23")),
        release("minor-1312.2", 3, released=moment("2024-01-15")),
        release("minor-1312.7", 4, released=moment("2024-05-01")),
        release("minor-77.1", 5, released=moment("2024-05-01"), eol=moment("2025-05-01")),
    ])
    got = {r["name"]: r["eol_isodate"] for r in lifecycle.chain_minor_eol(rel).collect()}
    assert got == {"minor-1312.1": "2024-01-15", "minor-1312.2": "2024-05-01", "minor-1312.7": "2024-08-03",
                   "minor-77.1": "2025-05-01"}


def test_chain_orders_patches_by_version_not_storage(spark):
    rel = releases(spark, [
        release("minor-2017.0.1", 1, released=moment("2025-02-01")),
        release("minor-2017.0.0", 2, released=moment("2025-01-01")),
    ])
    got = {r["name"]: r["eol_isodate"] for r in lifecycle.chain_minor_eol(rel).collect()}
    assert got["minor-2017.0.0"] == "2025-02-01"


def test_default_major_lifecycle_keeps_time_and_clamps_month_end(spark):
    rel = releases(spark, [release("major-1700", 1, released=moment("2024-08-31", "10:30:00"))])
    row = lifecycle.default_major_lifecycle(rel).collect()[0]
    assert row["extended_ts"] == ts("2025-02-28", "10:30:00")
    assert row["eol_ts"] == ts("2025-05-31", "10:30:00")
    assert row["extended_isodate"] == "2025-02-28"


def test_complete_lifecycle_fills_one_member_and_keeps_full_pairs(spark):
    rel = releases(spark, [
        release("major-27", 1, released=("2020-12-09", None), extended=(None, ts("2021-06-09")),
                eol=("2021-01-01", ts("2021-01-02"))),
        release("major-28", 2, released=("garbage", None), extended=("", 0)),
    ])
    rows = {r["name"]: r for r in lifecycle.complete_lifecycle(rel).collect()}
    assert rows["major-27"]["released_ts"] == 1607472000
    assert rows["major-27"]["extended_isodate"] == "2021-06-09"
    assert rows["major-27"]["eol_ts"] == ts("2021-01-02")
    assert rows["major-28"]["released_ts"] is None and rows["major-28"]["released_isodate"] == "garbage"


def test_flavor_urls_for_bare_unknown_and_repeated_flavors(spark):
    rel = releases(spark, [release("minor-1592.6", 1, commit="a" * 40, short="abcdef12",
                                   flavors=["bare-libc-amd64", "zz-x-arm64", "aws-x-amd64", "aws-x-amd64",
                                            "container-x-amd64"])])
    rows = sorted(reports.flavor_urls(rel).collect(), key=lambda r: r["pos"])
    assert [r["flavor"] for r in rows] == ["aws-x-amd64", "zz-x-arm64", "bare-libc-amd64", "container-x-amd64"]
    assert rows[1]["image"].endswith("/zz-x-arm64-1592.6-abcdef12.raw")
    assert rows[2]["oci"] == "registry.example.net/os/bare-libc:1592.6"
    assert rows[3]["oci"] == "registry.example.net/os:1592.6"
    assert rows[0]["metadata"] == ("https://artifacts.example.net/objects/aws-x-amd64-1592.6-abcdef12/"
                                   "aws-x-amd64-1592.6-abcdef12.manifest")


def test_timeline_months_may_be_negative(spark):
    rel = releases(spark, [release("major-184", 1, released=moment("2021-06-01"), extended=moment("2020-12-01"),
                                   eol=moment("2021-09-01"))])
    rows = {r["step"]: r for r in reports.lifecycle_timeline(rel).collect()}
    assert rows[2]["months"] == -6
    assert sorted(rows) == [1, 2, 3, 4, 5]


def test_latest_supported_minor_uses_chained_end_of_life(spark):
    rel = releases(spark, [
        release("major-1443", 1, released=moment("2024-03-01"), eol=moment("2026-06-01")),
        release("minor-1443.1", 2, released=moment("2024-03-02")),
        release("minor-1443.15", 3, released=moment("2025-01-02")),
        release("minor-1000.1", 4, released=moment("2024-03-02"), eol=moment("2026-07-01")),
    ])
    rows = query.latest_supported_minor(rel, AS_OF).collect()
    assert [(r["name"], r["eol_isodate"]) for r in rows] == [("minor-1443.15", "2026-06-01")]


def test_query_catalog_ranks_kept_rows_only(spark):
    rel = releases(spark, [
        release("major-1443", 1, released=moment("2024-03-01"), eol=moment("2026-06-01")),
        release("minor-1443.2", 2, eol=moment("2026-02-01")),
        release("minor-1443.1", 3, eol=moment("2025-02-01")),
    ])
    rows = sorted(query.query_catalog(rel, as_of=AS_OF).collect(), key=lambda r: r["pos"])
    assert [(r["pos"], r["Name"]) for r in rows] == [(0, "major-1443"), (1, "minor-1443.2")]
    empty = query.query_catalog(rel.limit(0), as_of=AS_OF)
    assert empty.count() == 0


def test_bootstrap_builds_chains_and_lets_manifests_win(spark):
    from pyspark.sql import functions as F

    from relcat.plans.bootstrap import bootstrap_catalog

    published = spark.createDataFrame([
        ("p", "2460", "2026-12-20 08:00:00"), ("p", "2460.0.0", "2026-12-21 08:00:00"),
        ("p", "2460.1.0", "2026-12-25 08:00:00"), ("p", "v2460.2", "2026-12-26 08:00:00"),
    ], "product string, tag_name string, published_at string").withColumn(
        "published_at", F.col("published_at").cast("timestamp")).withColumn("html_url", F.lit("u")).withColumn(
        "prerelease", F.lit(False))
    tags = spark.createDataFrame([("p", "2460.0.0", "a" * 40), ("p", "2460.1.0", "b" * 40)],
                                 "product string, tag_name string, commit string")
    manifest = ("releases:\n  - name: major-2460\n    type: major\n    version:\n      major: 2460\n"
                "    lifecycle:\n      released:\n        isodate: 2026-12-20\n"
                "      eol:\n        isodate: '2027-09-20'\n        timestamp: 1821398400\n")
    files = spark.createDataFrame([("manifests/p/releases-input.yaml", "p", manifest)],
                                  "path string, product string, body string")
    commits = spark.createDataFrame([("p", "main", "c" * 40, None, "2026-12-22 01:00:00", "s")],
                                    "product string, branch string, commit string, parent string, "
                                    "committed_at string, subject string").withColumn(
        "committed_at", F.col("committed_at").cast("timestamp"))
    out = {r["name"]: r for r in bootstrap_catalog(published, tags, files, commits).collect()}
    assert {"major-2460", "minor-2460.0.0", "minor-2460.1.0"} <= set(out) and "minor-v2460.2" not in out
    assert out["major-2460"]["eol_ts"] == 1821398400
    assert out["major-2460"]["released_ts"] == ts("2026-12-20")
    assert out["minor-2460.0.0"]["eol_isodate"] == "2026-12-25"
    assert out["minor-2460.1.0"]["eol_isodate"] == "2027-09-20"
    assert out["minor-2460.0.0"]["commit"] == "a" * 40
    nightlies = sorted(n for n in out if n.startswith("nightly-"))
    # the calendar starts on the major's release day, 2026-12-20 (day 2455)
    assert nightlies[0] == "nightly-2455.0.0" and len(nightlies) == 12
    assert out["nightly-2457.0.0"]["commit"] == "c" * 40 and out["nightly-2456.0.0"]["commit"] is None


def test_query_catalog_options_compose(spark):
    rel = releases(spark, [
        release("major-1443", 1, released=moment("2024-03-01"), eol=moment("2025-06-01")),
        release("minor-1443.1", 2, eol=moment("2025-02-01")),
        release("minor-1443.2", 3, eol=moment("2025-05-01")),
        release("minor-1592.0", 4, eol=moment("2025-05-01")),
        release("next", 5, eol=moment("2027-01-01")),
    ])
    archived = query.query_catalog(rel, version="1443", active=False, archived=True, as_of=AS_OF)
    assert sorted((r["pos"], r["Name"]) for r in archived.collect()) == [
        (0, "major-1443"), (1, "minor-1443.1"), (2, "minor-1443.2")]
    latest = query.query_catalog(rel, active=False, archived=True, latest=True, as_of=AS_OF,
                                 fields=("Name", "Version", "OCI"))
    assert [(r["Name"], r["Version"], r["OCI"]) for r in latest.collect()] == [
        ("minor-1592.0", "1592.0", "registry.example.net/os:1592.0")]
    both = query.query_catalog(rel, types=("next", "minor"), active=True, archived=True, as_of=AS_OF)
    assert [r["Name"] for r in both.collect()] == ["next"]
