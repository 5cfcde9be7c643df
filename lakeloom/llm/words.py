"""Word columns: words are runs of anything but space and the controls 9 to 13."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of ``text``; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: str = "text") -> Column:
    """The words of ``text`` in order; an empty array if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")
