"""ISO-8601 date handling as Column expressions.

Spark's own parsers are both looser (`2025`, `'yesterday'` in some modes) and
stricter (`2025/01/15`, basic format) than the feeds' rules, so the text's
shape is matched with a regex first and only well-shaped values are turned
into timestamps.  Invalid calendar values (`2026-13-45`) fail the timestamp
check and count as unreadable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date (extended or basic), optional time after `T` or a space, optional
# fraction, optional UTC offset.  Offsets need a time.
_ISO = (
    r"^(\d{4})-?(\d{2})-?(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,6}))?)?)?"
    r"([+-]\d{2}(?::?\d{2}(?::?\d{2})?)?)?)?$"
)
# The usual form, which Spark's own cast reads alike and much faster: whole
# seconds without an offset, or any time with one that Spark knows.
_USUAL = r"^[12]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d))?\z"
# ISO text that is already in its normal form, apart from a bare date's missing time.
_NORMAL = r"^[12]\d{3}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:[+-](?:0\d|1[0-7]):[0-5]\d)?)?\z"
_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"


def _g(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, computing `value` a single time for each row however often `use` mentions it.

    Catalyst copies a column into every place that names it.  Parsing a date
    names each step's result several times, so the copies multiply.
    """
    return F.transform(F.array(value), use)[0]


def iso_parts(text: Column) -> Column:
    """Parse ISO-8601 text (a `Z` means +00:00) into a struct, NULL when the text is not ISO.

    Fields: `local` (TIMESTAMP_NTZ wall-clock time), `micros` (fraction as
    microseconds), `offset` (normalised `+HH:MM[:SS]` text, NULL when naive),
    `offset_seconds`.  One regex rewrites the text to a fixed `|`-separated
    layout; the parts are then read by position.
    """

    def shaped(t: Column) -> Column:
        # Extended and basic forms must not be mixed in the date.
        return t.rlike(_ISO) & (t.rlike(r"^\d{4}-\d{2}-\d{2}") | t.rlike(r"^\d{8}(?:$|[T ])"))

    def parts(t: Column) -> Column:
        return F.split(F.regexp_replace(t, _ISO, "$1|$2|$3|$4|$5|$6|$7|$8"), r"\|", -1)

    def read(t: Column) -> Column:
        found = once(parts(t), lambda p: once(F.regexp_replace(_part(p, 8), ":", ""), lambda off: _fields(p, off)))
        return F.when(shaped(t), once(found, lambda f: F.when(f["local"].isNotNull(), f)))

    return once(F.replace(text, F.lit("Z"), F.lit("+00:00")), read)


def _part(parts: Column, i: int) -> Column:
    return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit(""))


def _fields(parts: Column, off: Column) -> Column:
    """The fields of `iso_parts`; `local` is NULL when the date, time or offset does not exist."""

    def or_zero(c: Column) -> Column:
        return F.when(c == "", "00").otherwise(c)

    date, time = [_part(parts, i) for i in (1, 2, 3)], [or_zero(_part(parts, i)) for i in (4, 5, 6)]
    stamp = F.concat(F.concat_ws("-", *date), F.lit(" "), F.concat_ws(":", *time))
    local = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    frac = _part(parts, 7)
    micros = F.when(frac == "", 0).otherwise(F.rpad(frac, 6, "0").cast("int"))
    # Offset digits: sign, HH, optional MM, optional SS; filled up, as casting empty text is slow to fail.
    off_h, off_m, off_s = [F.substring(F.rpad(off, 7, "0"), i, 2).cast("int") for i in (2, 4, 6)]
    sign = F.when(F.substring(off, 1, 1) == "-", -1).otherwise(1)
    naive = off == ""
    offset_text = F.when(
        ~naive,
        F.concat(
            F.substring(off, 1, 1),
            F.lpad(off_h.cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(off_m.cast("string"), 2, "0"),
            F.when(F.length(off) >= 7, F.concat(F.lit(":"), F.substring(off, 6, 2))).otherwise(F.lit("")),
        ),
    )
    offset_seconds = F.when(naive, 0).otherwise(sign * (off_h * 3600 + off_m * 60 + off_s))
    off_valid = naive | ((off_h < 24) & (off_m < 60) & (off_s < 60))
    return F.struct(
        F.when(off_valid, local).alias("local"),
        micros.alias("micros"),
        offset_text.alias("offset"),
        offset_seconds.alias("offset_seconds"),
    )


def _render(local: Column, micros: Column, offset: Column) -> Column:
    base = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise("")
    return F.concat(base, frac, F.coalesce(offset, F.lit("")))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text as a TIMESTAMP instant (offset honoured, naive taken as UTC); NULL otherwise."""

    def instant(p: Column) -> Column:
        utc_micros = _ntz_to_epoch_micros(p["local"])
        return F.timestamp_micros(utc_micros + p["micros"] - p["offset_seconds"].cast("long") * 1_000_000)

    usual = F.concat(text, F.when(F.length(text) == 19, "+00:00").otherwise("")).try_cast("timestamp")
    return F.when(text.rlike(_USUAL), usual).otherwise(once(iso_parts(text), lambda p: F.when(p.isNotNull(), instant(p))))


def _ntz_to_epoch_micros(local: Column) -> Column:
    # Seconds since the epoch of a wall-clock time read as UTC, independent
    # of the session time zone.
    days = F.datediff(F.to_date(local), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    return (days * 86400 + secs.cast("long")) * 1_000_000


def normalise_posted_at(value_kind: Column, value_text: Column, value_double: Column) -> Column:
    """Bring a posting date to ISO text.

    Arguments describe one JSON value: its kind (see `jsonvalues.kind`), its
    Python text rendering and its numeric value.  A number is epoch seconds,
    written in UTC with `+00:00`.  ISO text keeps its offset (`Z` becomes
    `+00:00`); naive stays naive; a bare date gains `T00:00:00`; `YYYY/MM/DD`
    becomes `YYYY-MM-DDT00:00:00`.  Anything else is returned stripped.
    Falsy values give NULL.
    """
    from jobtide.functions.text import strip_text

    epoch_micros = F.round(value_double * 1_000_000).cast("long")
    epoch_text = _render(
        _epoch_to_ntz(epoch_micros),
        F.pmod(epoch_micros, F.lit(1_000_000)).cast("int"),
        F.lit("+00:00"),
    )

    def iso_text(p: Column) -> Column:
        return _render(p["local"], p["micros"], p["offset"])

    def slash_text(s: Column) -> Column:
        date = F.try_to_timestamp(
            F.concat_ws("-", _g(s, _SLASH, 1), F.lpad(_g(s, _SLASH, 2), 2, "0"), F.lpad(_g(s, _SLASH, 3), 2, "0")),
            F.lit("yyyy-MM-dd"),
        )
        return F.when(s.rlike(_SLASH), F.concat(F.date_format(date.cast("timestamp_ntz"), "yyyy-MM-dd"), F.lit("T00:00:00")))

    def from_text(s: Column) -> Column:
        return once(iso_parts(s), lambda p: F.when(p.isNotNull(), iso_text(p)).otherwise(F.coalesce(slash_text(s), s)))

    return (
        F.when(value_kind.isin("int", "float"), F.when(value_double != 0, epoch_text))
        .when(value_kind == "bool", F.when(value_text == "True", value_text))
        .when(value_kind.isNull() | (value_kind == "null"), F.lit(None).cast("string"))
        .when(value_text == "", F.lit(None).cast("string"))
        .when(
            value_text.rlike(_NORMAL) & F.left(value_text, F.lit(19)).try_cast("timestamp_ntz").isNotNull(),
            F.concat(value_text, F.when(F.length(value_text) == 10, "T00:00:00").otherwise("")),
        )
        .otherwise(once(strip_text(value_text), from_text))
    )


def _epoch_to_ntz(epoch_micros: Column) -> Column:
    # Wall-clock UTC time of an epoch instant, as TIMESTAMP_NTZ, without
    # depending on the session time zone.
    secs = F.floor(epoch_micros / 1_000_000)
    days = F.floor(secs / 86400).cast("int")
    sod = (secs - days.cast("long") * 86400).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("decimal(8,6)"),
    )


def days_between(earlier: Column, later: Column) -> Column:
    """Whole days (rounded down) from one TIMESTAMP to another."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)).cast("long")


def iso_utc_text(ts: Column) -> Column:
    """A TIMESTAMP as ISO text in UTC with `+00:00`; fraction only when non-zero."""
    micros = F.unix_micros(ts)
    return _render(_epoch_to_ntz(micros), F.pmod(micros, F.lit(1_000_000)).cast("int"), F.lit("+00:00"))
