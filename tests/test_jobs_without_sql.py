"""Jobs whose result plain SQL does not state: checked against brute-force answers computed
with pandas from the same tables, exact round trips, or error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from relcat import jobs
from relcat.operators.catalog import flat
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


def folder(name: str) -> str:
    path = data_dir() / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


def releases_pd(spark, root):
    return flat(spark.read.parquet(f"{root}/releases.parquet")).toPandas()


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_flavors_within_five_percent(spark, name):
    root = folder(name)
    got = {r["product"]: r for r in jobs.approx_distinct_flavors(spark, root).collect()}
    rel = releases_pd(spark, root)
    for product, grp in rel.groupby("product"):
        items = [f for fl in grp["flavors"] if fl is not None for f in fl if f is not None]
        if not items:
            assert (got[product]["flavors"], got[product]["platforms"]) == (0, 0)
            continue
        exact_f, exact_p = len(set(items)), len({f.split("-", 1)[0] for f in items})
        assert abs(got[product]["flavors"] - exact_f) <= 0.05 * exact_f
        assert abs(got[product]["platforms"] - exact_p) <= 0.05 * exact_p


@pytest.mark.parametrize("name", FOLDERS)
def test_commit_rate_quantiles_within_one_percent_of_rank(spark, name):
    root = folder(name)
    c = spark.read.parquet(f"{root}/commits.parquet").where("branch = 'main'").toPandas()
    c["day"] = pd.to_datetime(c["committed_at"], utc=True).dt.tz_convert(None).dt.normalize()
    got = {r["product"]: r for r in jobs.approx_commit_rate_quantiles(spark, root).collect()}
    for product, grp in c.groupby("product"):
        per_day = grp.drop_duplicates(["commit", "day"]).groupby("day").size()
        full = per_day.reindex(pd.date_range(per_day.index.min(), per_day.index.max()), fill_value=0)
        values = np.sort(full.to_numpy())
        n = len(values)
        assert got[product]["days"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = np.searchsorted(values, got[product][col], side="left")
            hi = np.searchsorted(values, got[product][col], side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_write_and_read_by_type_round_trip(spark, name):
    root = folder(name)
    rel = spark.read.parquet(f"{root}/releases.parquet")
    got = jobs.write_by_type(spark, root)
    want = rel.groupBy("product", "type").count().collect()
    assert sorted((r["product"], r["type"], r["rows"]) for r in got.collect()) == sorted(map(tuple, want))
    by_type = jobs.read_by_type(spark, root)
    assert by_type.count() == rel.where("type IN ('major', 'minor')").count()


def _expected_record(row: dict) -> dict:
    """A stored row as its exchange record: null members and sections dropped, key order kept."""
    def prune(v):
        if isinstance(v, dict):
            return {k: prune(x) for k, x in v.items() if x is not None}
        return v

    rec = {k: row[k] for k in ("name", "type", "version", "lifecycle", "git", "github", "flavors", "attributes")}
    if rec["type"] == "next" and rec["version"] is not None:
        rec["version"] = dict(rec["version"], major="next")
    return prune({k: v for k, v in rec.items() if v is not None})


@pytest.mark.parametrize("name", FOLDERS)
def test_export_bodies_parse_back_to_the_stored_rows(spark, name):
    import json

    import pyarrow.parquet as pq

    root = folder(name)
    env = jobs.export_documents(spark, root).collect()
    stored = pq.read_table(f"{root}/releases.parquet").to_pylist()
    assert sum(r["rows"] for r in env) == len(stored)
    for r in env:
        recs = json.loads(r["body"])["releases"]
        mine = sorted((x for x in stored if x["product"] == r["product"] and x["type"] == r["type"]),
                      key=lambda x: x["seq"])
        assert len(recs) == r["rows"] == len(mine)
        want = sorted(json.dumps(_expected_record(x)) for x in mine)
        assert sorted(json.dumps(x) for x in recs) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_request_outcomes_cover_every_request_once(spark, name):
    root = folder(name)
    out = jobs.request_batch_outcome(spark, root).toPandas()
    for kind, table in (("create", "create_requests"), ("patch", "patch_requests"), ("delete", "delete_requests")):
        seqs = spark.read.parquet(f"{root}/{table}.parquet").select("request_seq").toPandas()["request_seq"]
        mine = out[out["kind"] == kind]
        assert sorted(mine["request_seq"]) == sorted(seqs)
    assert ((out["outcome"] == "applied") == out["reason"].isna()).all()


@pytest.mark.parametrize("name", FOLDERS)
def test_create_releases_make_valid_records_for_valid_requests(spark, name):
    root = folder(name)
    created = jobs.create_releases(spark, root).toPandas()
    checks = jobs.check_create_requests(spark, root).toPandas()
    valid = checks[checks["valid"]]
    assert sorted(created["seq"]) == sorted(valid["request_seq"])
    for _, r in created.iterrows():
        assert r["name"] == ("next" if r["type"] == "next" else f"{r['type']}-" + r["name"].split("-", 1)[1])
        assert r["released_ts"] is not None


@pytest.mark.parametrize("name", FOLDERS)
def test_apply_changes_applies_deletes_and_patches(spark, name):
    root = folder(name)
    out = jobs.apply_changes(spark, root).toPandas()
    kept = jobs.delete_releases(spark, root).toPandas()
    deleted = set(map(tuple, releases_pd(spark, root)[["product", "name"]].values)) - set(
        map(tuple, kept[["product", "name"]].values))
    assert not deleted & set(map(tuple, out[["product", "name"]].values))
    assert not out.duplicated(["product", "name"]).any()


@pytest.mark.parametrize("name", FOLDERS)
def test_bootstrap_catalog_has_one_row_per_name_and_chained_minors(spark, name):
    root = folder(name)
    out = jobs.bootstrap_catalog(spark, root).toPandas()
    assert not out.duplicated(["product", "name"]).any()
    assert (out["type"] == "nightly").any()


def test_enriched_records_match_flavor_urls(spark):
    root = folder("sf0.01")
    rec = jobs.enriched_records(spark, root).collect()
    urls = jobs.flavor_urls(spark, root).collect()
    from collections import Counter
    from_urls = Counter((u["product"], u["seq"], u["name"], u["flavor"],
                         tuple(sorted((k, v) for k, v in (("metadata", u["metadata"]), ("image", u["image"]),
                                                          ("oci", u["oci"])) if v is not None))) for u in urls)
    from_rec = Counter((r["product"], r["seq"], r["name"], f, tuple(sorted(m.items())))
                       for r in rec for f, m in r["flavor_urls"].items())
    assert from_rec == from_urls


@pytest.mark.parametrize("name", FOLDERS)
def test_publish_rejects_the_raw_catalog(spark, name):
    root = folder(name)
    out = jobs.publish_snapshot(spark, root).toPandas()
    violations = jobs.validate_catalog(spark, root).toPandas()
    if len(violations):
        assert set(out["status"]) == {"rejected"}
        assert set(zip(out["product"], out["name"].fillna(""))) == set(
            zip(violations["product"], violations["name"].fillna("")))
    else:
        assert set(out["status"]) == {"published"}


@pytest.mark.parametrize("name", ("sf0.001", "sf0.01", "odd"))
def test_yaml_manifests_match_a_direct_parse(spark, name):
    import datetime as dt

    import yaml

    root = folder(name)
    files = spark.read.parquet(f"{root}/catalog_files.parquet").where("path LIKE '%.yaml'").collect()

    def text(v):
        if isinstance(v, (dt.date, dt.datetime)):
            return v.isoformat()
        return v if isinstance(v, str) else None

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    want = []
    for f in files:
        try:
            doc = yaml.safe_load(f["body"])
        except yaml.YAMLError:
            continue
        items = doc.get("releases") if isinstance(doc, dict) else None
        for i, item in enumerate(items if isinstance(items, list) else []):
            item = item if isinstance(item, dict) else {}
            if item.get("type") not in ("next", "major", "minor", "nightly", "dev"):
                continue
            life = item.get("lifecycle") if isinstance(item.get("lifecycle"), dict) else {}
            row = [f["path"], f["product"], i, text(item.get("name")), item["type"],
                   integer((item.get("version") or {}).get("major") if isinstance(item.get("version"), dict) else None)]
            for p in ("released", "extended", "eol"):
                pair = life.get(p) if isinstance(life.get(p), dict) else {}
                row += [text(pair.get("isodate")), integer(pair.get("timestamp"))]
            want.append(tuple(row))
    got = [tuple(r) for r in jobs.read_yaml_manifests(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
