"""Join-key normalisation for station and line spellings.

Station names and line names are spelled differently in the station list and
in the ridership file.  Both sides are reduced to the same keys by pure
column expressions, so the rule runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_key(name) -> Column:
    """Trim; drop every '(...)' group; drop one trailing '역'; drop all white space."""
    s = F.regexp_replace(_c(name), r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, "역$", "")
    return F.regexp_replace(s, r"\s+", "")


def line_key(line) -> Column:
    """Drop spaces and parentheses; '<digits>호선…' becomes the digits."""
    s = F.regexp_replace(_c(line), r"[\s()]", "")
    return F.when(s.rlike("^[0-9]+호선"), F.regexp_extract(s, "^([0-9]+)호선", 1)).otherwise(s)


def clean_text_key(name) -> Column:
    """Station key used to match a second operator report (same rule as station_key)."""
    return station_key(name)
