"""Keyed changes to a catalog: union, upsert, delete, patch and the snapshot diff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat.functions import dates as D
from relcat.functions import names as N
from relcat.functions import versions as V
from relcat.functions.positions import with_position
from relcat.operators.catalog import FLAT_COLUMNS, PAIRS, flat
from relcat.operators.quality import CHECK_PATCH_REQUESTS_SQL, SPLIT_NAME_SQL, check_patch_requests
from relcat.session import stable
from relcat.sources.json_catalog import READ_JSON_CATALOG_SQL

#: Stored rows of one type or file that are numbered together.
POSITIONS_TOGETHER = 1000


def union_catalogs(releases: DataFrame, file_rows: DataFrame) -> DataFrame:
    """UNION ALL of stored rows and exchanged file rows, each tagged with its source."""
    cols = ["product", "name", "type", "major", "minor", "patch"]
    stored = flat(releases).select(F.lit("stored").alias("source"), *cols)
    files = file_rows.select(F.lit("file").alias("source"), *cols)
    return stored.unionByName(files).select("product", "source", *cols[1:])


def merge_releases(releases: DataFrame, file_rows: DataFrame | None = None) -> DataFrame:
    """Merge file rows into the stored rows by (product, name); the last writer wins.

    The sequence is the stored rows by (type rank, seq) followed by the file rows by
    (path, seq). A name's result is its last row, kept at the position of its first one.
    Returns one row per name with ``first`` (the order key of that position), the winning row's ``source``, ``src_path`` and
    ``src_seq`` and all flat columns of the winning row.
    """
    def keyed(df: DataFrame, src: int, path: Column, rank: Column) -> DataFrame:
        order = F.struct(F.lit(src).alias("s"), rank.alias("r"), F.coalesce(path, F.lit("")).alias("p"),
                         F.col("seq").alias("q"))
        return df.select(order.alias("order"), F.lit("stored" if src == 0 else "file").alias("source"),
                         path.alias("src_path"), *FLAT_COLUMNS)

    seq_rows = keyed(flat(releases), 0, F.lit(None).cast("string"), V.type_rank("type"))
    if file_rows is not None:
        seq_rows = seq_rows.unionByName(keyed(file_rows, 1, F.col("path"), F.lit(0)))
    seq_rows = seq_rows.where(F.col("name").isNotNull())
    rest = [c for c in seq_rows.columns if c not in ("order", "product", "name")]
    merged = seq_rows.groupBy("product", "name").agg(
        F.min("order").alias("first"),
        F.max(F.struct(F.col("order"), *[F.col(c) for c in rest])).alias("w"))
    return merged.select("product", "name", "first", *[F.col(f"w.{c}").alias(c) for c in rest],
                         F.col("w.order.q").alias("src_seq"))


def upsert_releases(releases: DataFrame, file_rows: DataFrame) -> DataFrame:
    """``merge_releases`` with ``pos``, each name's position within its product."""
    # stored before it is numbered: numbering reads its rows twice
    return in_place(stable(merge_releases(releases, file_rows))).drop("first")


def in_place(merged: DataFrame) -> DataFrame:
    """Rows of ``merge_releases`` with ``pos``, each name's position within its product."""
    first = F.col("first")
    stretch = F.coalesce(F.floor(first["q"] / POSITIONS_TOGETHER), F.lit(-1))
    return with_position(merged, ["product"], [first["s"], first["r"], first["p"], stretch], [first, F.col("name")])


def last_rows(releases: DataFrame) -> DataFrame:
    """The last stored row of every (product, name), in flat form; rows without a name are left out."""
    return merge_releases(releases).select(*FLAT_COLUMNS)


def delete_releases(releases: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove rows named by valid delete requests; reject malformed and unknown names."""
    rel = flat(releases)
    names = rel.select("product", "name").distinct().withColumn("_known", F.lit(True))
    req = (requests.select("request_seq", "product", "name",
                           N.split_name("name")["reason"].alias("_parse"))
           .join(names, ["product", "name"], "left"))
    reason = (F.when(F.col("_parse").isNotNull(), F.lit("malformed"))
              .when(F.col("_known").isNull(), F.lit("unknown")))
    req = req.withColumn("reason", reason)
    valid = req.where(F.col("reason").isNull()).select("product", "name").distinct()
    kept = rel.join(valid, ["product", "name"], "left_anti")
    rejects = req.where(F.col("reason").isNotNull()).select("request_seq", "product", "name", "reason")
    return kept, rejects


def last_values(requests: DataFrame, fields) -> DataFrame:
    """Per (product, name), each field's last non-null value by request_seq."""
    aggs = [F.max(F.struct(F.when(F.col(f).isNotNull(), F.col("request_seq")).alias("k"),
                           F.col(f).alias("v")))["v"].alias(f) for f in fields]
    return requests.groupBy("product", "name").agg(*aggs)


def patch_releases(releases: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid patch requests; every stored row of a patched name is patched.

    A date sets both members of its pair (UTC), a commit sets commit and its 8-character
    short form; fields not patched keep their stored values. Returns (rows, rejects).
    """
    rel = flat(releases)
    checked = check_patch_requests(requests, rel)
    valid = requests.join(checked.where("valid").select("request_seq"), "request_seq", "left_semi")
    fields = ["released", "extended", "eol", "commit"]
    last = last_values(valid, fields)
    patched = rel.join(last.select("product", "name", *[F.col(f).alias(f"_p_{f}") for f in fields]),
                       ["product", "name"], "left")
    cols = {}
    for p in PAIRS:
        ts = D.parse_request_time(F.col(f"_p_{p}"))
        has = F.col(f"_p_{p}").isNotNull()
        cols[f"{p}_isodate"] = F.when(has, F.date_format(ts, "yyyy-MM-dd")).otherwise(F.col(f"{p}_isodate"))
        cols[f"{p}_ts"] = F.when(has, F.unix_seconds(ts)).otherwise(F.col(f"{p}_ts"))
    has_c = F.col("_p_commit").isNotNull()
    cols["commit"] = F.when(has_c, F.col("_p_commit")).otherwise(F.col("commit"))
    cols["commit_short"] = F.when(has_c, F.substring("_p_commit", 1, 8)).otherwise(F.col("commit_short"))
    out = patched.withColumns(cols).select(*rel.columns)
    rejects = checked.where(~F.col("valid")).select("request_seq", "product", "reason")
    return out, rejects


COMPARED = ("type", "major", "minor", "patch", "released_isodate", "released_ts",
            "extended_isodate", "extended_ts", "eol_isodate", "eol_ts", "commit", "commit_short",
            "github_release", "source_repo")
PATHS = {
    "type": "type", "major": "version.major", "minor": "version.minor", "patch": "version.patch",
    "released_isodate": "lifecycle.released.isodate", "released_ts": "lifecycle.released.timestamp",
    "extended_isodate": "lifecycle.extended.isodate", "extended_ts": "lifecycle.extended.timestamp",
    "eol_isodate": "lifecycle.eol.isodate", "eol_ts": "lifecycle.eol.timestamp",
    "commit": "git.commit", "commit_short": "git.commit_short", "github_release": "github.release",
    "source_repo": "attributes.source_repo",
}


def _flavor_set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.coalesce(c, F.array().cast("array<string>"))))


def diff_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two catalogs by (product, name), one row per name on either side.

    Each side keeps a name's last row: highest seq (files: last path, then seq).
    """
    def side(df: DataFrame, tag: str, with_path: bool) -> DataFrame:
        order = [F.col("path"), F.col("seq")] if with_path else [F.col("seq")]
        cols = list(COMPARED) + ["flavors"]
        best = F.max(F.struct(*order, *[F.col(c) for c in cols]))
        return (df.where(F.col("name").isNotNull()).groupBy("product", "name").agg(best.alias(tag))
                .withColumn(f"{tag}_exists", F.lit(True)))

    o = side(flat(old), "o", False)
    n = side(new, "n", "path" in new.columns)
    j = o.join(n, ["product", "name"], "full_outer")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    same = same & (_flavor_set(F.col("o.flavors")) == _flavor_set(F.col("n.flavors")))
    change = (F.when(F.col("o_exists").isNull(), "created").when(F.col("n_exists").isNull(), "deleted")
              .when(same, "unchanged").otherwise("updated"))
    return j.withColumn("change", change)


def diff_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    return diff_pairs(old, new).select("product", "name", "change")


def _changed_fields() -> Column:
    """The fields in which the two sides of a ``diff_pairs`` row differ, as (path, old, new)."""
    def change(path: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(path).alias("path"), old.cast("string").alias("old"), new.cast("string").alias("new"))

    leaves = F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")),
                              change(PATHS[c], F.col(f"o.{c}"), F.col(f"n.{c}"))) for c in COMPARED])
    old, new, none = _flavor_set(F.col("o.flavors")), _flavor_set(F.col("n.flavors")), F.lit(None)
    return F.concat(F.array_compact(leaves),
                    F.transform(F.array_except(new, old), lambda f: change("flavors+", none, f)),
                    F.transform(F.array_except(old, new), lambda f: change("flavors-", f, none)))


def diff_fields(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per changed leaf (path, old, new) of names updated between two catalogs;
    flavors give 'flavors+' and 'flavors-' rows per added or removed item."""
    updated = diff_pairs(old, new).where(F.col("change") == "updated")
    return updated.select("product", "name", F.inline(_changed_fields()))


def diff_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one catalog into another: a row per created or deleted name, and one per changed
    field of the updated ones (``change``, with ``path``, ``old`` and ``new`` as in ``diff_fields``)."""
    differing = diff_pairs(old, new).where(F.col("change") != "unchanged")
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("path", "old", "new")]))
    rows = F.when(F.col("change") == "updated", _changed_fields()).otherwise(nothing)
    return differing.select("product", "name", "change", F.inline(rows))


# Cross-check SQL (DuckDB, tables as views) for the keyed changes above.
TYPE_RANK_SQL = ("CASE type WHEN 'next' THEN 0 WHEN 'major' THEN 1 WHEN 'minor' THEN 2 WHEN 'nightly' THEN 3 "
                  "WHEN 'dev' THEN 4 ELSE 5 END")

UNION_CATALOGS_SQL = f"""
SELECT product, 'stored' AS source, name, type, version.major AS major, version.minor AS minor, version.patch AS patch
FROM releases
UNION ALL
SELECT product, 'file', name, type, major, minor, patch FROM ({READ_JSON_CATALOG_SQL})
"""

UPSERT_RELEASES_SQL = f"""
WITH s AS (
  SELECT product, name, type, 0 AS s, {TYPE_RANK_SQL} AS r, '' AS p, seq AS q, 'stored' AS source,
         CAST(NULL AS VARCHAR) AS src_path FROM releases
  UNION ALL
  SELECT product, name, type, 1, 0, path, seq, 'file', path FROM ({READ_JSON_CATALOG_SQL})),
g AS (SELECT product, name, min((s, r, p, q)) AS first,
             arg_max((source, src_path, q, type), (s, r, p, q)) AS w
      FROM s WHERE name IS NOT NULL GROUP BY ALL)
SELECT product, name, row_number() OVER (PARTITION BY product ORDER BY first, name) - 1 AS pos,
       w[1] AS source, w[2] AS src_path, w[3] AS src_seq, w[4] AS type
FROM g
"""

DELETE_RELEASES_SQL = f"""
WITH n AS (SELECT DISTINCT product, name FROM releases),
v AS (SELECT DISTINCT d.product, d.name FROM delete_requests d JOIN n ON d.product = n.product AND d.name = n.name
      WHERE ({SPLIT_NAME_SQL.format('d.name')}) IS NULL)
SELECT r.product, r.seq, r.name, r.type FROM releases r
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.product = r.product AND v.name = r.name)
"""

REQUEST_TIME_SQL = r"""CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({0}, '%Y-%m-%d')
  WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
  THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%S') END"""


def _patched_pair_sql(p: str) -> str:
    ts = REQUEST_TIME_SQL.format(f"l.{p}")
    return (f"CASE WHEN l.{p} IS NOT NULL THEN strftime({ts}, '%Y-%m-%d') ELSE r.lifecycle.{p}.isodate END "
            f"AS {p}_isodate, CASE WHEN l.{p} IS NOT NULL THEN CAST(epoch({ts}) AS BIGINT) "
            f"ELSE r.lifecycle.{p}.\"timestamp\" END AS {p}_ts")


PATCH_RELEASES_SQL = f"""
WITH ok AS (SELECT request_seq FROM ({CHECK_PATCH_REQUESTS_SQL}) WHERE valid),
q AS (SELECT p.* FROM patch_requests p JOIN ok USING (request_seq)),
l AS (SELECT product, name,
        arg_max(released, request_seq) FILTER (WHERE released IS NOT NULL) AS released,
        arg_max(extended, request_seq) FILTER (WHERE extended IS NOT NULL) AS extended,
        arg_max(eol, request_seq) FILTER (WHERE eol IS NOT NULL) AS eol,
        arg_max("commit", request_seq) FILTER (WHERE "commit" IS NOT NULL) AS "commit"
      FROM q GROUP BY ALL)
SELECT r.product, r.seq, r.name, {", ".join(_patched_pair_sql(p) for p in PAIRS)},
  COALESCE(l."commit", r.git."commit") AS "commit",
  CASE WHEN l."commit" IS NOT NULL THEN left(l."commit", 8) ELSE r.git.commit_short END AS commit_short
FROM releases r LEFT JOIN l ON r.product = l.product AND r.name = l.name
"""

_DIFF_COLS = [("type", "type", "type"), ("major", "version.major", "version.major"),
              ("minor", "version.minor", "version.minor"), ("patch", "version.patch", "version.patch")]
_DIFF_COLS += [(f"{p}_isodate", f"lifecycle.{p}.isodate", f"lifecycle.{p}.isodate") for p in PAIRS]
_DIFF_COLS += [(f"{p}_ts", f'lifecycle.{p}."timestamp"', f"lifecycle.{p}.timestamp") for p in PAIRS]
_DIFF_COLS += [("commit", 'git."commit"', "git.commit"), ("commit_short", "git.commit_short", "git.commit_short"),
               ("github_release", "github.release", "github.release"),
               ("source_repo", "attributes.source_repo", "attributes.source_repo")]

DIFF_PAIRS_SQL = f"""
WITH fr AS ({READ_JSON_CATALOG_SQL}),
scope AS (SELECT DISTINCT product, type FROM fr),
o AS (SELECT product, name, arg_max(({", ".join(f"{e}" for _, e, _ in _DIFF_COLS)}, flavors), seq) AS v
      FROM releases r WHERE name IS NOT NULL AND EXISTS (SELECT 1 FROM scope WHERE scope.product = r.product
                                                         AND scope.type = r.type) GROUP BY ALL),
n AS (SELECT product, name, arg_max(({", ".join(c if c != "commit" else '"commit"' for c, _, _ in _DIFF_COLS)}, flavors),
                                    (path, seq)) AS v
      FROM fr WHERE name IS NOT NULL GROUP BY ALL)
SELECT COALESCE(o.product, n.product) AS product, COALESCE(o.name, n.name) AS name, o.v AS ov, n.v AS nv
FROM o FULL OUTER JOIN n ON o.product = n.product AND o.name = n.name
"""

_N = len(_DIFF_COLS) + 1


def _flavor_set_sql(v: str) -> str:
    return f"list_sort(list_distinct(COALESCE({v}[{_N}], CAST([] AS VARCHAR[]))))"


_SAME_SQL = " AND ".join(f"ov[{i + 1}] IS NOT DISTINCT FROM nv[{i + 1}]" for i in range(len(_DIFF_COLS)))

DIFF_KEYS_SQL = f"""
SELECT product, name, CASE WHEN ov IS NULL THEN 'created' WHEN nv IS NULL THEN 'deleted'
  WHEN {_SAME_SQL} AND {_flavor_set_sql('ov')} = {_flavor_set_sql('nv')} THEN 'unchanged' ELSE 'updated' END AS change
FROM ({DIFF_PAIRS_SQL})
"""

DIFF_FIELDS_SQL = f"""
WITH u AS (SELECT * FROM ({DIFF_KEYS_SQL}) JOIN ({DIFF_PAIRS_SQL}) USING (product, name) WHERE change = 'updated')
""" + " UNION ALL ".join(
    [f"SELECT product, name, '{path}' AS path, CAST(ov[{i + 1}] AS VARCHAR) AS old, CAST(nv[{i + 1}] AS VARCHAR) AS new "
     f"FROM u WHERE ov[{i + 1}] IS DISTINCT FROM nv[{i + 1}]" for i, (_, _, path) in enumerate(_DIFF_COLS)]
    + [f"SELECT product, name, 'flavors+', NULL, unnest(list_filter({_flavor_set_sql('nv')}, "
       f"lambda x: NOT list_contains({_flavor_set_sql('ov')}, x))) FROM u",
       f"SELECT product, name, 'flavors-', unnest(list_filter({_flavor_set_sql('ov')}, "
       f"lambda x: NOT list_contains({_flavor_set_sql('nv')}, x))), NULL FROM u"])
