"""Stable 64-bit ids from names.

A skill's vertex id is derived from the MD5 digest of its UTF-8 name, shaped
like a name-based (version 3) UUID: the high nibble of byte 6 is set to
``0011``, and bytes 0..7 are read big-endian as a signed 64-bit integer.
The id never depends on partitioning or on which other skills exist, so graphs
built from different batches share ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_id(col: Column | str) -> Column:
    """Signed 64-bit id of a string column (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.encode(c, "UTF-8"))
    # hex digits 0..15 are bytes 0..7; digit 12 is the high nibble of byte 6
    hex16 = F.concat(F.substring(digest, 1, 12), F.lit("3"), F.substring(digest, 14, 3))
    # a negative target base makes conv return the two's-complement signed value
    return F.conv(hex16, 16, -10).cast("bigint")
