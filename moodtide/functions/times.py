"""Post times as written by the collector, parsed to UTC instants.

Accepted, after trimming surrounding white space:

* ``YYYY-MM-DD HH:MM:SS+HH:MM`` (or ``-HH:MM``): the archive's usual form; the offset is applied.
* ``YYYY-MM-DDTHH:MM:SS[.f]Z`` with a fraction of 1 to 6 digits: the search service's form.

Anything else -- impossible dates or times, empty strings, header text, null -- gives null.  The
check is a regular expression, the conversion Spark's strict ``try_to_timestamp``; both are
built-in expressions, so parsing never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.text import WHITE_SPACE

OFFSET_FORM = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$"
ZULU_FORM = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z$"
CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(col: Column | str) -> Column:
    return F.regexp_replace(_col(col), rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def parse_post_time(col: Column | str) -> Column:
    """The written post time as a ``timestamp`` (UTC instant), or null when not accepted."""
    s = trim_white_space(col)
    offset_form = F.concat(
        F.regexp_extract(s, OFFSET_FORM, 1), F.lit(" "), F.regexp_extract(s, OFFSET_FORM, 2),
        F.lit(".000000"), F.regexp_extract(s, OFFSET_FORM, 3))
    fraction = F.substring(F.regexp_extract(s, ZULU_FORM, 3), 2, 6)
    zulu_form = F.concat(
        F.regexp_extract(s, ZULU_FORM, 1), F.lit(" "), F.regexp_extract(s, ZULU_FORM, 2),
        F.lit("."), F.rpad(fraction, 6, "0"), F.lit("+00:00"))
    canonical = (F.when(s.rlike(OFFSET_FORM), offset_form)
                 .when(s.rlike(ZULU_FORM), zulu_form))
    return F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT))


def utc_day(col: Column | str) -> Column:
    """The UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(_col(col))
