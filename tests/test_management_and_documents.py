"""Merging manifests, repairing and previewing catalogs, and documents for people and machines.

All releases, manifests and requests here are made up for the tests.
"""

from __future__ import annotations

import json
from pathlib import Path

import pytest
import yaml
from pyspark.sql import functions as F

from relcat import jobs, session
from relcat.operators import notes
from relcat.operators.artifacts import reclaimable_storage
from relcat.operators.catalog import FLAT_COLUMNS, flat
from relcat.plans import manage, migrate, query
from relcat.sources import documents
from tests.builders import hexsha, moment, release, releases, ts
from tests.conftest import data_dir

FILES = "path string, product string, body string"


def minor(name, seq, released, eol=None, i=1, **more):
    return release(name, seq, released=moment(released), eol=moment(eol), commit=hexsha(i), short=hexsha(i)[:8],
                   github=f"https://code.example.net/p/{name}", **more)


def major(name, seq, released="2024-01-01", eol="2025-01-01", **more):
    return release(name, seq, released=moment(released), extended=moment("2024-07-01"), eol=moment(eol), **more)


# Manifests

MANIFEST = """
releases:
- name: major-10
  type: major
  version: {major: 10}
  lifecycle:
    released: {isodate: 2024-01-01}
    extended: {isodate: '2024-07-01'}
    eol: {isodate: '2025-06-01'}
- name: minor-10.1
  type: minor
  version: {major: 10, minor: 1}
  lifecycle: {released: {isodate: '2024-03-01'}}
  git: {commit: '%s', commit_short: '1234e567'}
  github: {release: page}
  flavors: [b, a, b]
  attributes: {source_repo: true}
- name: minor-10.9
  type: minor
  version: {major: 10, minor: '9'}
  lifecycle: soon
- type: major
- name: beta-1
  type: beta
""" % hexsha(5)


def manifests(spark, *bodies):
    return spark.createDataFrame([(f"{i}.yaml", "p", body) for i, body in enumerate(bodies)], FILES)


def test_merging_the_same_manifests_again_changes_nothing(spark):
    rel, files = (spark.read.parquet(str(data_dir() / "sf0.01" / f"{t}.parquet")) for t in ("releases", "catalog_files"))
    once = manage.manage_manifests(rel, files).catalog
    again = manage.manage_manifests(once, files)
    cols = [c for c in FLAT_COLUMNS if c != "seq"]
    assert sorted(map(str, once.select(*cols).collect())) == sorted(map(str, again.catalog.select(*cols).collect()))
    assert again.diff.isEmpty()


# Repair, preview and requests


def test_records_without_a_type_are_kept_and_refused(spark):
    untyped = release("major-11", 1, released=moment("2024-01-01"), type_="major")
    stored = releases(spark, [major("major-10", 0), (*untyped[:3], None, *untyped[4:])])
    assert {r["name"] for r in manage.rechain(flat(stored)).collect()} == {"major-10", "major-11"}
    res = manage.finish(flat(stored), flat(stored), spark.createDataFrame([], "reason string"),
                        session.new_folder(spark, "test"))
    assert [(r["name"], r["field"]) for r in res.violations.collect()] == [("major-11", "type")]
    assert res.published is None


def batch(spark, stored, patches=(), deletes=(), creates=()):
    """Tables of one management batch without exchanged files, history or flavors."""
    requests = "request_seq long, product string, name string, commit string, released string, extended string, eol string"
    return (stored, flat(stored).limit(0).withColumn("path", F.lit("")),
            spark.createDataFrame(list(patches), requests),
            spark.createDataFrame(list(deletes), "request_seq long, product string, name string"),
            spark.createDataFrame(list(creates), "request_seq long, product string, type string, version string, "
                                                 "commit string, released string, extended string, eol string"),
            spark.createDataFrame([], "product string, branch string, commit string, committed_at timestamp"),
            spark.createDataFrame([], "product string, commit string, flavor string"),
            spark.createDataFrame([], "product string, flavor string, version_string string, commit_short string"))


def test_preview_lists_what_requests_and_relinking_change(spark):
    stored = releases(spark, [major("major-10", 0), minor("minor-10.0", 0, "2024-02-01", "2024-03-01"),
                              minor("minor-10.1", 1, "2024-03-01", "2024-04-01", 2),
                              minor("minor-10.2", 2, "2024-04-01", "2025-01-01", 3)])
    tables = batch(spark, stored, deletes=[(1, "p", "minor-10.1")],
                   creates=[(1, "p", "major", "12", None, "2024-05-01", None, None)])
    got = {tuple(r) for r in manage.preview_changes(*tables).collect()}
    assert got == {("p", "minor-10.1", "deleted", None, None, None), ("p", "major-12", "created", None, None, None),
                   ("p", "minor-10.0", "updated", "lifecycle.eol.isodate", "2024-03-01", "2024-04-01"),
                   ("p", "minor-10.0", "updated", "lifecycle.eol.timestamp", str(ts("2024-03-01")), str(ts("2024-04-01")))}
    assert manage.preview_changes(*batch(spark, stored)).isEmpty()


def test_outcomes_agree_with_the_rejects_of_the_batch(spark):
    stored = releases(spark, [major("major-10", 0), minor("minor-10.0", 0, "2024-02-01", "2025-01-01")])
    patches = [(1, "p", "minor-10.0", None, "2024-02-02", None, None),   # deleted by the same batch
               (2, "p", "major-12", None, "2024-05-02", None, None),     # created by the same batch
               (3, "p", "major-10", None, None, None, None)]
    deletes = [(1, "p", "minor-10.0"), (2, "p", "minor-7.0")]
    creates = [(1, "p", "major", "12", None, None, None, None), (2, "p", "beta", None, None, None, None, None)]
    tables = batch(spark, stored, patches, deletes, creates)
    outcome = manage.request_batch_outcome(tables[4], tables[2], tables[3], stored).collect()
    rejected = {(r["kind"], r["request_seq"], r["reason"]) for r in outcome if r["outcome"] == "rejected"}
    assert len(outcome) == 7
    assert rejected == {("patch", 1, "unknown_name"), ("patch", 3, "no_fields"), ("delete", 2, "unknown"),
                        ("create", 2, "unknown_type")}
    rejects = manage.apply_changes(*tables).rejects.collect()
    assert {(r["kind"], r["request_seq"], r["reason"]) for r in rejects} == rejected


def test_migrating_one_version_twice_changes_nothing_more(spark):
    stored = releases(spark, [release("minor-2460.0", 0, commit=hexsha(1), short=hexsha(1)[:8], flavors=["old"]),
                              release("minor-2461.0.0", 1, commit=hexsha(2), short=hexsha(2)[:8], flavors=["old"])])
    declared = spark.createDataFrame([("p", hexsha(i), "new") for i in (1, 2)], "product string, commit string, flavor string")
    listing = batch(spark, stored)[-1]
    for repair, name, flavors in ((True, "minor-2460.0.0", ["new"]), (False, "minor-2460.0", ["old"])):
        once = migrate.migrate_catalog(stored, declared, listing, version="2460.0.0", repair=repair).catalog
        got = {r["name"]: (r["flavors"], r["source_repo"]) for r in once.collect()}
        assert got == {name: (flavors, True if repair else None), "minor-2461.0.0": (["old"], None)}
        again = migrate.migrate_catalog(once, declared, listing, version="2460.0.0", repair=repair).rows
        assert again.where("changed").isEmpty()


def test_published_versions_are_added_once(spark):
    stored = releases(spark, [major("major-10", 0), minor("minor-10.0", 0, "2024-02-01", "2025-01-01"),
                              minor("minor-10.3.0", 1, "2024-05-01", "2025-01-01", version=(10, 3, None))])
    tags = [("10", 1), ("10.0", 2), ("10.1", 3), ("10.2", None), ("10.3", 4), ("11", 5), ("10.9", 6), ("latest", 7)]
    published = spark.createDataFrame(
        [("p", t, None if t == "10.9" else "2024-04-01 10:00:00", "u", False) for t, _ in tags],
        "product string, tag_name string, at string, html_url string, prerelease boolean").select(
        "product", "tag_name", F.to_timestamp("at").alias("published_at"), "html_url", "prerelease")
    commits = spark.createDataFrame([("p", t, hexsha(i)) for t, i in tags if i], "product string, tag_name string, commit string")
    declared = spark.createDataFrame([("p", hexsha(3), "a-x")], "product string, commit string, flavor string")
    tables = published, commits, declared, batch(spark, stored)[-1]
    once = manage.sync_published_releases(stored, *tables, session.new_folder(spark, "test"))
    got = {r["name"]: r for r in once.catalog.collect()}
    assert {n for n, r in got.items() if r["added"]} == {"minor-10.1", "major-11"}
    assert len(got) == 5 and [tuple(r) for r in once.rejects.collect()] == [("p", "10.2", "no_commit")]
    new = got["minor-10.1"]
    assert (new["flavors"], new["source_repo"], new["eol_isodate"]) == (["a-x"], True, "2024-05-01")
    assert got["minor-10.0"]["eol_isodate"] == "2024-04-01"
    assert (got["major-11"]["extended_isodate"], got["major-11"]["eol_isodate"]) == ("2024-10-01", "2025-01-01")
    again = manage.sync_published_releases(once.catalog.drop("added"), *tables)
    assert again.diff.isEmpty() and not any(r["added"] for r in again.catalog.collect())


def test_release_notes_tell_what_changed_and_where_it_is(spark):
    short = hexsha(2)[:8]
    rel = releases(spark, [
        minor("minor-10.0", 0, "2024-02-01", flavors=["a-x", "b-x"]), minor("minor-10.1", 1, "2024-02-10", i=9),
        minor("minor-10.1", 1, "2024-03-01", i=2, flavors=["b-x", "c-x", "container-x", "b-x"])])
    history = spark.createDataFrame(
        [("p", "main", hexsha(i), hexsha(i - 1), f"2024-02-{day} 00:00:00", f"subject {i}")
         for i, day in ((5, "20"), (4, "15"), (4, "15"), (3, "01"))] + [("p", "rel-10", hexsha(7), None, "2024-02-16 00:00:00", "x")],
        "product string, branch string, commit string, parent string, at string, subject string").withColumn(
        "committed_at", F.to_timestamp("at"))
    stem = f"b-x-10.1-{short}"
    listing = spark.createDataFrame([("p", f"objects/{stem}/{stem}.raw", 1)], "product string, path string, size_bytes long")
    folder = session.new_folder(spark, "test")
    got = {r["name"]: r.asDict(recursive=True) for r in notes.write_release_notes(
        notes.release_notes(rel, history, listing), folder).collect()}
    first, second = got["minor-10.0"], got["minor-10.1"]
    assert first["prev_name"] is None and first["changes"] == first["flavors_added"] == first["flavors_removed"] == []
    assert first["downloads"] == {} and second["prev_name"] == "minor-10.0"
    assert second["changes"] == [{"commit": hexsha(i), "subject": f"subject {i}"} for i in (4, 5)]
    assert (second["flavors_added"], second["flavors_removed"]) == (["c-x", "container-x"], ["a-x"])
    assert set(second["downloads"]) == {"b-x", "container-x"} and second["downloads"]["b-x"].endswith(f"{stem}.raw")
    written = spark.read.text(f"{folder}/product=p/name=minor-10.1").first()[0]
    assert json.loads(written)["changes"] == second["changes"]


def test_release_notes_are_dealt_evenly_and_by_product(spark, monkeypatch):
    monkeypatch.setattr(notes, "PER_TASK", 20)
    rows = [(f"p{i:02d}", f"minor-{i}.{j}", "text") for i in range(20) for j in range(10)]
    folder = session.new_folder(spark, "test")
    written = notes.write_release_notes(spark.createDataFrame(rows, "product string, name string, note string"), folder)
    assert written.count() == len(rows)
    files = sorted(Path(folder).glob("product=*/name=*/part-*"))
    assert [(f.parts[-3][8:], f.parts[-2][5:]) for f in files] == sorted(r[:2] for r in rows)
    tasks = [f.name.split("-")[1] for f in files]  # a file's name begins with the number of its task
    assert tasks == sorted(tasks)
    assert len(set(tasks)) >= 10 and max(map(tasks.count, tasks)) <= 40


# Storage

def test_only_folders_of_ended_minors_are_reclaimable(spark):
    short = {i: f"{i:08x}" for i in range(6)}

    def build(name, seq, i, flavors, eol=None):
        return release(name, seq, released=moment("2024-02-01"), eol=moment(eol), commit=hexsha(i), short=short[i],
                       flavors=flavors)

    rel = releases(spark, [build("minor-10.0", 0, 1, ["a-x", "b-x", "c-x"], "2024-06-01"),
                           build("minor-10.0", 0, 1, ["a-x", "b-x", "c-x"], "2024-06-01"),
                           build("nightly-10.0", 0, 1, ["b-x"]), build("minor-11.0", 1, 2, ["a-x"]),
                           build("minor-12.0", 2, 3, ["a-x"], "2030-01-01")])
    paths = [("a-x-10.0-" + short[1], "raw", 5), ("a-x-10.0-" + short[1], "raw", 5), ("a-x-10.0-" + short[1], "log", None),
             ("b-x-10.0-" + short[1], "raw", 7), ("c-x-10.0-" + short[1], "raw", None), ("a-x-11.0-" + short[2], "raw", 7),
             ("a-x-12.0-" + short[3], "raw", 7), ("a-x-13.0-" + short[4], "raw", 7)]
    listing = spark.createDataFrame([("p", f"objects/{d}/{d}.{ext}", size) for d, ext, size in paths],
                                    "product string, path string, size_bytes long")
    got = {tuple(r) for r in reclaimable_storage(listing, rel).collect()}
    assert got == {("p", f"{f}-x", "10.0", short[1], ts("2024-06-01"), n, size) for f, n, size in (("a", 2, 5), ("c", 1, 0))}


# Documents

def without_nulls(value):
    if not isinstance(value, dict):
        return value
    return {k: without_nulls(v) for k, v in value.items() if v is not None}


def plain(row):
    """A stored row as the record that a document should hold."""
    out = without_nulls({k: v for k, v in row.asDict(recursive=True).items() if k not in ("product", "seq")})
    if row["type"] == "next" and "version" in out:
        out["version"] = {"major": "next", **out["version"]}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yaml_documents_give_back_the_same_records(spark, folder):
    rows = spark.read.parquet(str(data_dir() / folder / "releases.parquet"))
    stored = rows.collect()
    got = {r["product"]: r for r in documents.yaml_documents(rows).collect()}
    assert sum(r["rows"] for r in got.values()) == len(stored)
    rank = {t: i for i, t in enumerate(["next", "major", "minor", "nightly", "dev"])}
    for product, r in got.items():
        records = yaml.safe_load(r["body"])["releases"]
        mine = [s for s in stored if s["product"] == product]
        assert sorted(map(repr, records)) == sorted(repr(plain(s)) for s in mine)
        kinds = [rank.get(rec.get("type"), 5) for rec in records]
        assert kinds == sorted(kinds) and "&" not in r["body"].split("releases:")[0]


def test_yaml_keeps_text_that_looks_like_something_else(spark):
    odd = ["1234e567", "12345678", "null", "yes", "2024-01-01", "a: b # c", "\"q\" \\ '", "é 日本 😀", "a\nb\tc", "x\x7f\x85 ﻿y", ""]
    rows = releases(spark, [release("major-10", 0, short="1234e567", flavors=odd),
                            release("major-11", 1, flavors=[], released=(None, None))])
    folder = session.new_folder(spark, "test")
    documents.export_yaml_catalog(rows, folder)
    written = "\n".join(r[0] for r in spark.read.text(f"{folder}/product=p").collect())
    first, second = yaml.safe_load(written)["releases"]
    assert first["flavors"] == odd and first["git"] == {"commit_short": "1234e567"}
    assert second["flavors"] == [] and second["lifecycle"] == {"released": {}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_documents_hold_the_selected_releases_in_version_order(spark, folder):
    root = str(data_dir() / folder)
    rel = spark.read.parquet(f"{root}/releases.parquet")
    order = {(r["product"], r["pos"]): r["Name"] for r in query.query_catalog(rel).collect()}
    links = {(r["product"], r["seq"], r["name"]): r for r in jobs.enriched_records(spark, root).collect()}
    stored = {}
    for r in rel.collect():
        stored.setdefault((r["product"], r["name"]), []).append(r)
    docs = query.query_documents(rel).collect()
    assert sum(d["rows"] for d in docs) == len(order)
    for d in docs:
        for pos, record in enumerate(json.loads(d["body"])["releases"]):
            assert record["name"] == order[d["product"], pos]
            wanted = []
            for s in stored[d["product"], record["name"]]:
                more = links[s["product"], s["seq"], s["name"]]
                wanted.append({**plain(s), "flavors": more["flavor_urls"], "oci": more["oci"]})
            assert record in wanted


def test_one_json_document_per_product_or_per_type(spark):
    rows = releases(spark, [release("minor-10.1", 0), release("major-10", 0), release("next", 0)])
    whole = documents.envelopes(rows, by_type=False).first()
    assert [r["name"] for r in json.loads(whole["body"])["releases"]] == ["next", "major-10", "minor-10.1"]
    assert documents.envelopes(rows).count() == 3
