"""Snapshots, exchange documents and manifests: round trips and the publish gate.

Catalog rows and document bodies are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from relcat.operators.catalog import FLAT_COLUMNS, flat, nested
from relcat.plans.bootstrap import manifest_records
from relcat.plans.manage import manage_deletes, publish_snapshot
from relcat.sources import documents, json_catalog, yaml_manifest
from tests.builders import RELEASE_SCHEMA, hexsha, moment, release, releases


def _catalog(spark):
    return releases(spark, [
        release("next", 0, released=moment("2025-12-01"), extended=moment("2026-06-01"), eol=moment("2026-09-01")),
        release("major-1801", 1, released=moment("2025-03-04"), extended=moment("2025-09-04"), eol=moment("2025-12-04")),
        release("minor-1801.3", 2, released=moment("2025-04-22", "10:15:30"), eol=moment("2025-10-01"),
                commit=hexsha(6), short=hexsha(6)[:8], github="https://code.example.net/p/releases/tag/1801.3",
                flavors=["container-x-amd64", "aws-x-amd64", "aws-x-amd64"], source_repo=True),
        release("nightly-2017.0.0", 3, released=moment("2025-10-08", "06:00:00"), commit=hexsha(7),
                short=hexsha(7)[:8]),
        release("dev-1500.7", 4, released=moment("2025-01-01")),
        release("dev-1500.7", 4, released=moment("2025-01-01")),
    ])


def _rows(df):
    return sorted(tuple(r) for r in flat(df).select(*FLAT_COLUMNS).collect())


def test_documents_round_trip_through_the_json_reader(spark):
    rel = _catalog(spark)
    env = documents.envelopes(rel)
    bodies = {(r["product"], r["type"]): r for r in env.collect()}
    nxt = json.loads(bodies[("p", "next")]["body"])["releases"][0]
    assert nxt["version"] == {"major": "next"} and list(nxt) == ["name", "type", "version", "lifecycle"]
    minor = json.loads(bodies[("p", "minor")]["body"])["releases"][0]
    assert list(minor) == ["name", "type", "version", "lifecycle", "git", "github", "flavors", "attributes"]
    assert bodies[("p", "dev")]["rows"] == 2
    files = env.select(F.concat(F.lit("catalogs/"), "product", F.lit("/releases-"), "type", F.lit(".json")).alias("path"),
                       "product", "body")
    rows, rejects = json_catalog.read_json_catalog(files)
    assert rejects.count() == 0
    # the reader numbers records by their position in the envelope, so compare all but seq
    no_seq = [c for c in FLAT_COLUMNS if c != "seq"]
    assert (sorted(tuple(r) for r in rows.select(*no_seq).collect())
            == sorted(tuple(r) for r in flat(rel).select(*no_seq).collect()))
    out = tempfile.mkdtemp(prefix="relcat-docs-") + "/docs"
    documents.export_documents(rel, out)
    assert spark.read.text(f"{out}/product=p/type=minor").count() == 1


def test_json_reader_rejects_bad_documents_and_wrong_types(spark):
    files = spark.createDataFrame([
        ("a.json", "p", '{"releases":[{"name":"minor-1.0","type":"minor","version":{"major":"1","minor":0}}]}'),
        ("b.json", "p", '{"items":[{"name":"x"}]}'),
        ("c.json", "p", '[{"name":"major-5","type":"major","version":{"major":5}}]'),
        ("d.json", "p", '{"releases":[{"name":'),
        ("e.json", "p", ""),
        ("f.json", "p", '{"releases":[{"name":"next","type":"next","version":{"major":"next"},"extra":1}]}'),
        ("g.yaml", "p", "releases: []"),
        ("h.json", "p", '{"releases":[{"name":"minor-2.0","lifecycle":"2024-01-01","git":{"commit":null}}]}'),
    ], "path string, product string, body string")
    rows, rejects = json_catalog.read_json_catalog(files)
    got = {(r["path"], r["seq"]): (r["name"], r["major"]) for r in rows.collect()}
    assert got == {("a.json", 0): ("minor-1.0", None), ("c.json", 0): ("major-5", 5), ("f.json", 0): ("next", None),
                   ("h.json", 0): ("minor-2.0", None)}
    bad = sorted((r["path"], r["reason"]) for r in rejects.collect())
    assert bad == [("a.json", "wrong_type:version.major"), ("d.json", "unparseable"), ("e.json", "unparseable"),
                   ("h.json", "wrong_type:lifecycle")]


def test_yaml_manifests_keep_missing_timestamps_and_read_unquoted_dates(spark):
    body = ("releases:\n"
            "  - name: major-41\n    type: major\n    version:\n      major: 41\n"
            "    lifecycle:\n      released:\n        isodate: 2021-04-10\n        timestamp: 1618012800\n"
            "      extended:\n        isodate: '2021-10-10'\n      eol:\n        isodate: 2022-01-10\n"
            "  - name: beta-1\n    type: beta\n")
    files = spark.createDataFrame([("m/releases-input.yaml", "p", body), ("n/releases-input.yaml", "p", "releases: []"),
                                   ("o/releases-input.yaml", "p", "releases: [unclosed")],
                                  "path string, product string, body string")
    rows, rejects = yaml_manifest.read_yaml_manifests(files)
    r = rows.collect()
    assert len(r) == 1 and r[0]["released_isodate"] == "2021-04-10" and r[0]["extended_ts"] is None
    assert r[0]["eol_isodate"] == "2022-01-10" and r[0]["released_ts"] == 1618012800
    assert sorted((x["path"][0], x["seq"], x["reason"]) for x in rejects.collect()) == [
        ("m", 1, "unknown_type"), ("n", None, "no_releases"), ("o", None, "unparseable")]


def test_nested_form_round_trips(spark):
    rel = _catalog(spark)
    again = nested(flat(rel))
    assert again.schema.simpleString().replace(" ", "") == spark.createDataFrame([], RELEASE_SCHEMA).schema.simpleString().replace(" ", "")
    assert _rows(again) == _rows(rel)


def test_documents_keep_present_but_empty_sections(spark):
    rel = releases(spark, [release("major-7", 1, released=moment("2024-01-01"), eol=(None, None), extended=None),
                           release("minor-7.1", 2, released=moment("2024-01-02"), commit=None, short=None)])
    bodies = {r["type"]: json.loads(r["body"])["releases"][0] for r in documents.envelopes(rel).collect()}
    assert bodies["major"]["lifecycle"] == {"released": {"isodate": "2024-01-01", "timestamp": 1704067200},
                                            "eol": {}}
    assert "git" not in bodies["minor"] and "extended" not in bodies["major"]["lifecycle"]


def test_hand_written_minors_keep_their_whole_record(spark):
    commit = "ab12" * 10
    body = ("releases:\n  - name: minor-41.2\n    type: minor\n    version:\n      major: 41\n      minor: 2\n"
            f"    git:\n      commit: {commit}\n      commit_short: {commit[:8]}\n"
            "    github:\n      release: https://code.example.net/41.2\n"
            "    flavors: [aws-x-amd64, kvm-x-arm64]\n    attributes:\n      source_repo: true\n")
    files = spark.createDataFrame([("m.yaml", "p", body)], "path string, product string, body string")
    r = manifest_records(files).first()
    assert (r["major"], r["minor"], r["patch"], r["commit"], r["commit_short"]) == (41, 2, None, commit, commit[:8])
    assert r["flavors"] == ["aws-x-amd64", "kvm-x-arm64"] and r["source_repo"] is True
    assert r["github_release"] == "https://code.example.net/41.2"
