"""Reading documents and object stores from folders. The files are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

from relcat.sources import documents, files, json_catalog, yaml_manifest
from tests.builders import moment, release, releases


def _put(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_document_tree_reads_json_and_yaml(spark):
    root = tempfile.mkdtemp(prefix="relcat-docs-")
    _put(root, "catalogs/alpha-os/releases-major.json",
         json.dumps({"releases": [{"name": "major-5", "type": "major", "version": {"major": 5}}]}))
    _put(root, "manifests/alpha-os/releases-input.yaml", "releases:\n  - name: major-6\n    type: major\n")
    _put(root, "catalogs/alpha-os/notes.txt", "ignored")
    df = files.read_document_files(spark, root)
    assert sorted((r["path"], r["product"]) for r in df.collect()) == [
        ("catalogs/alpha-os/releases-major.json", "alpha-os"), ("manifests/alpha-os/releases-input.yaml", "alpha-os")]
    rows, _ = json_catalog.read_json_catalog(df)
    assert [r["name"] for r in rows.collect()] == ["major-5"]
    yrows, _ = yaml_manifest.read_yaml_manifests(df)
    assert [r["name"] for r in yrows.collect()] == ["major-6"]


def test_exported_documents_read_back_by_type(spark):
    rel = releases(spark, [release("major-1", 1, released=moment("2024-01-01")),
                           release("minor-1.0", 2, released=moment("2024-01-02"))])
    out = tempfile.mkdtemp(prefix="relcat-export-") + "/docs"
    documents.export_documents(rel, out)
    back = files.read_exported_documents(spark, out, ["minor"])
    assert "PartitionFilters" in back._jdf.queryExecution().executedPlan().toString()
    rows, rejects = json_catalog.read_json_catalog(back.drop("type"))
    assert [r["name"] for r in rows.collect()] == ["minor-1.0"] and rejects.count() == 0


def test_store_listing_feeds_the_artifact_checks(spark):
    from relcat.operators.artifacts import missing_artifacts

    root = tempfile.mkdtemp(prefix="relcat-store-")
    stem = "aws-x-amd64-1592.6-abcdef12"
    _put(root, f"p/objects/{stem}/{stem}.manifest", "m")
    rel = releases(spark, [release("minor-1592.6", 1, commit="a" * 40, short="abcdef12",
                                   flavors=["aws-x-amd64", "gcp-x-amd64"])])
    got = {(r["flavor"], r["has_manifest"], r["has_image"])
           for r in missing_artifacts(rel, files.list_store(spark, root)).collect()}
    assert got == {("aws-x-amd64", True, False), ("gcp-x-amd64", False, False)}
