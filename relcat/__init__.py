"""relcat: release-catalog analytics on Apache Spark.

The library keeps the release catalogs of many operating-system products at once: it finds
active, archived and latest releases, derives support windows and end-of-life dates, matches
builds to commits, tags and stored artifacts, and validates, merges, patches, compares and
migrates catalog snapshots. Every operator is a function from DataFrames to DataFrames; nothing
is collected to the driver.
"""

__all__ = ["config", "session", "tables"]
