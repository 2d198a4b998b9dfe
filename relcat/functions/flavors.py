"""Download locations of a release flavor ('{platform}-{features}-{arch}')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relcat import config as C


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def platform(flavor) -> Column:
    """Text of a flavor before its first '-'."""
    return F.substring_index(_c(flavor), "-", 1)


def architecture(flavor) -> Column:
    """Text of a flavor after its last '-'."""
    return F.substring_index(_c(flavor), "-", -1)


def group_rank(flavor) -> Column:
    """Listing group of a flavor: downloadable files 0, container and bare images 1."""
    p = platform(flavor)
    return F.when(p.isin(C.CONTAINER_PLATFORM, C.BARE_PLATFORM), 1).otherwise(0)


def image_extension(flavor) -> Column:
    """File extension of a flavor's disk image, chosen by platform."""
    pairs = []
    for k, v in C.IMAGE_EXTENSIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), platform(flavor)),
                      F.lit(C.DEFAULT_IMAGE_EXTENSION))


def urls(flavor, vs, commit_short) -> Column:
    """Struct {metadata, image, oci} for one flavor of a release with version string ``vs``."""
    flavor, vs, commit_short = _c(flavor), _c(vs), _c(commit_short)
    p = platform(flavor)
    stem = F.concat(flavor, F.lit("-"), vs, F.lit("-"), F.coalesce(commit_short, F.lit("")))
    folder = F.concat(F.lit(f"{C.ARTIFACT_BASE_URL}/{C.ARTIFACT_PREFIX}"), stem, F.lit("/"), stem, F.lit("."))
    base = F.when(F.instr(flavor, "-") > 0, F.regexp_replace(flavor, "-[^-]*$", "")).otherwise(F.lit(""))
    is_container, is_bare = p == C.CONTAINER_PLATFORM, p == C.BARE_PLATFORM
    files = ~(is_container | is_bare)
    return F.struct(
        F.when(files, F.concat(folder, F.lit("manifest"))).alias("metadata"),
        F.when(files, F.concat(folder, image_extension(flavor))).alias("image"),
        F.when(is_container, F.concat(F.lit(C.REGISTRY + ":"), vs))
         .when(is_bare, F.concat(F.lit(C.REGISTRY + "/"), base, F.lit(":"), vs)).alias("oci"),
    )


def url_map(u: Column) -> Column:
    """The flavor's locations as a map: metadata and image, or oci."""
    return F.map_filter(
        F.map_from_arrays(F.array(F.lit("metadata"), F.lit("image"), F.lit("oci")),
                          F.array(u["metadata"], u["image"], u["oci"])),
        lambda k, v: v.isNotNull())


def ordered_distinct(flavors) -> Column:
    """Distinct non-null flavors, downloadable ones first, each group by code point."""
    items = F.array_distinct(F.array_compact(_c(flavors)))
    keyed = F.transform(items, lambda f: F.struct(group_rank(f).alias("g"), f.alias("f")))
    return F.transform(F.array_sort(keyed), lambda s: s["f"])


def object_path(url) -> Column:
    """Store path of an artifact URL (the text after the artifact base URL)."""
    return F.substring(_c(url), len(C.ARTIFACT_BASE_URL) + 2, 1 << 30)
