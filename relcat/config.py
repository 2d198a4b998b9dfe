"""Constants shared by the catalog operators.

Values that define the catalog's conventions (version boundary, day-number base, maintenance
lengths, build cut-off) live here so that every operator reads the same ones.
"""

from __future__ import annotations

# Release types in their canonical order; the position is the type rank used for tie-breaking.
RELEASE_TYPES = ("next", "major", "minor", "nightly", "dev")
BUILD_TYPES = ("minor", "nightly", "dev")
OTHER_TYPE_RANK = 5

# From this major on, build versions carry a third (patch) part.
THREE_PART_MAJOR = 2017

# Automatic majors count days since this date.
DAY_ZERO_ISO = "2020-03-31"

# Default maintenance lengths of a major, in calendar months after its release.
EXTENDED_MONTHS = 6
EOL_MONTHS = 9

# Nightly builds take the newest commit of this branch up to this time of day (UTC).
BUILD_BRANCH = "main"
BUILD_CUTOFF = "06:00:00"
BUILD_CUTOFF_SECONDS = 6 * 3600

# First nightly day when a product has no major to start from.
FALLBACK_FIRST_NIGHTLY = "2020-06-09"

# Default instant for activity questions: 2026-01-01 00:00:00 UTC.
DEFAULT_AS_OF = 1767225600
# Default last day of generated calendars.
DEFAULT_CALENDAR_END = "2026-12-31"

# Versions from 1592.4 on are built from the public source repository.
SOURCE_REPO_SINCE = (1592, 4)

# Average month length used to express maintenance spans in months.
DAYS_PER_MONTH = 30.44

# Publishing endpoints.
REGISTRY = "registry.example.net/os"
ARTIFACT_BASE_URL = "https://artifacts.example.net"
ARTIFACT_PREFIX = "objects/"
CODE_BASE_URL = "https://code.example.net"

# Image file extension by flavor platform; platforms not listed use "raw".
IMAGE_EXTENSIONS = {
    "ali": "qcow2",
    "openstack": "qcow2",
    "openstackbaremetal": "qcow2",
    "lima": "qcow2",
    "azure": "vhd",
    "gcp": "gcpimage.tar.gz",
    "gdch": "gcpimage.tar.gz",
    "vmware": "ova",
}
DEFAULT_IMAGE_EXTENSION = "raw"

# Flavor platforms that ship as container images instead of downloadable files.
CONTAINER_PLATFORM = "container"
BARE_PLATFORM = "bare"
