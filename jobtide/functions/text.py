"""Text cleaning, search text and fingerprints as Column expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: all code points for which
# str.isspace() is true (ASCII white space, \x1c-\x1f, NEL, no-break spaces,
# the Unicode space separators, line and paragraph separators).
WHITESPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    # Trimming by a set of characters walks through the whole text, and most texts have nothing to trim.
    clean = F.substring(col, 1, 1).between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(clean, col).otherwise(F.btrim(col, F.lit(WHITESPACE_CHARS)))


def clean_text(col: Column) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    stripped = strip_text(col)
    return F.when(stripped != "", stripped)


def search_text(title: Column, description: Column, location: Column) -> Column:
    """Lower-cased title, description and location joined by single spaces.

    NULL and empty parts are skipped; all three missing gives "".
    """
    parts = [F.when(c != "", c) for c in (title, description, location)]
    return F.lower(F.concat_ws(" ", *parts))


def fingerprint(title: Column, company: Column, location: Column, job_id: Column) -> Column:
    """Case-insensitive SHA-256 (lower-case hex) of `title|company|location|job_id`.

    A NULL part is written as `none`, so two postings with the same four values
    always share a fingerprint whatever their case.
    """
    parts = [F.coalesce(c, F.lit("none")) for c in (title, company, location, job_id)]
    return F.sha2(F.lower(F.concat_ws("|", *parts)), 256)
