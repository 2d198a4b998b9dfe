"""Release notes: what changed since the release before, and where to download it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat.operators.analytics import minor_pairs
from relcat.operators.artifacts import with_existence
from relcat.operators.catalog import flat
from relcat.operators.changes import last_rows
from relcat.operators.history import changelog_entries
from relcat.operators.reports import flavor_urls
from relcat.session import stable
from relcat.sources.documents import write_documents

#: Notes that one task writes. Making a file takes far longer than filling it, so tasks get equal
#: numbers of notes, whatever their length.
PER_TASK = 500
CHANGES = "array<struct<commit:string,subject:string>>"


def _flavors(column: str) -> Column:
    return F.array_distinct(F.array_compact(F.coalesce(F.col(column), F.array().cast("array<string>"))))


def release_notes(releases: DataFrame, commits: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per minor release: the commits that landed and the flavors that came and went since
    its predecessor within the major, and a download link for every flavor that is stored.

    A name that is stored twice counts with its last row. The first minor of a major, and one
    without a major, has no predecessor and so no changes.
    """
    minors = stable(last_rows(flat(releases).where("type = 'minor'")))
    paired = minor_pairs(minors, ("name", "flavors")).unionByName(minors.where("major is null"), allowMissingColumns=True)
    now, before = _flavors("flavors"), _flavors("prev_flavors")

    def since(items: Column) -> Column:
        return F.when(F.col("prev_name").isNotNull(), F.array_sort(items)).otherwise(F.array().cast("array<string>"))

    notes = paired.select("product", "name", "prev_name", since(F.array_except(now, before)).alias("flavors_added"),
                          since(F.array_except(before, now)).alias("flavors_removed"))
    landed = changelog_entries(minors, commits).groupBy("product", "name").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("committed_at", "commit", "subject"))),
        lambda c: F.struct(c["commit"].alias("commit"), c["subject"].alias("subject"))).alias("changes"))
    links = with_existence(flavor_urls(minors), listing, "image", "stored").where("oci is not null or stored")
    downloads = links.groupBy("product", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("flavor", F.coalesce("oci", "image")))).alias("downloads"))
    return (notes.join(landed, ["product", "name"], "left").join(downloads, ["product", "name"], "left")
            .select("product", "name", "prev_name", F.coalesce("changes", F.array().cast(CHANGES)).alias("changes"),
                    "flavors_added", "flavors_removed",
                    F.coalesce("downloads", F.create_map().cast("map<string,string>")).alias("downloads")))


def write_release_notes(notes: DataFrame, folder: str) -> DataFrame:
    """Write each release's notes as one JSON document under ``folder``; return the notes.

    A task writes neighbouring releases, so that most products' folders are made by one task and
    moved into place whole.
    """
    notes = stable(notes)
    dealt = notes.repartitionByRange(notes.count() // PER_TASK + 1, "product", "name")
    write_documents(dealt.select("product", "name", F.to_json(F.struct(*notes.columns)).alias("body")), folder, dealt=True)
    return notes
