"""Post-text cleaning as ``Column -> Column`` expressions.

Every step is a built-in Spark expression (``regexp_replace``, ``lower``, ``regexp_extract_all``,
``filter``), so cleaning runs inside the JVM with no Python worker.  The steps must run in the
order of :func:`clean_text_steps`: removing mentions before links, and punctuation before digits,
changes the tokens that come out.

Java regular expressions differ from the usual scripting-language defaults in two ways that matter
here, so both are spelled out:

* ``\\s`` misses Unicode spaces such as the no-break space, so white space is the explicit class
  :data:`WHITE_SPACE`.
* ``.`` also stops at ``\\r`` and other line separators, so "any character but a newline" is
  ``[^\\n]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: ASCII tab..carriage return, the file/group/record/unit separators, NEL, and every
# Unicode space, line and paragraph separator.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A user or hash-tag name: an ASCII letter, then one or more ASCII letters, digits, '_' or '-'.
NAME = r"[A-Za-z][A-Za-z0-9_-]+"

# Punctuation turned into a space by normalisation ('#' and backslash are not in it).
PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~•"

# Media labels deleted from post text, case-sensitive, in this order.
MEDIA_LABELS = ("VIDEO:", "AUDIO:")

# The link marker deleted from post text.
LINK_MARKER = "[link]"

# Token characters: Unicode letters, letter numbers and other numerals.
TOKEN_PATTERN = r"[\p{L}\p{Nl}\p{No}]+"
MIN_TOKEN_LEN = 2
MAX_TOKEN_LEN = 15


def _regex_class(chars: str) -> str:
    """A Java character class matching exactly ``chars`` (ASCII punctuation escaped)."""
    return "[" + "".join("\\" + c if c.isascii() else c for c in chars) + "]"


PUNCTUATION_RUN = _regex_class(PUNCTUATION) + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(col: Column | str) -> Column:
    """Delete retweet prefixes 'RT @name' (one white-space character between), then '@name'."""
    c = _col(col)
    c = F.regexp_replace(c, rf"RT[{WHITE_SPACE}]@{NAME}", "")
    return F.regexp_replace(c, f"@{NAME}", "")


def strip_links(col: Column | str, trim_chars: bool = False) -> Column:
    """Delete http links, bit.ly links, the '[link]' marker and pic.twitter links, in that order.

    ``trim_chars=True`` is the literal variant: instead of deleting the marker, strip any of the
    characters ``[ l i n k ]`` from both ends of the text, so 'link stock' becomes ' stoc'.
    """
    c = _col(col)
    c = F.regexp_replace(c, rf"http[^{WHITE_SPACE}]+", "")
    c = F.regexp_replace(c, rf"bit[^\n]ly/[^{WHITE_SPACE}]+", "")
    if trim_chars:
        c = F.btrim(c, F.lit(LINK_MARKER))
    else:
        c = F.replace(c, F.lit(LINK_MARKER), F.lit(""))
    return F.regexp_replace(c, rf"pic[^\n]twitter[^{WHITE_SPACE}]+", "")


def strip_hashtags(col: Column | str) -> Column:
    """Delete a hashtag together with its word."""
    return F.regexp_replace(_col(col), f"#{NAME}", "")


def strip_media_labels(col: Column | str) -> Column:
    """Delete the media labels, case-sensitive, wherever they stand."""
    c = _col(col)
    for label in MEDIA_LABELS:
        c = F.replace(c, F.lit(label), F.lit(""))
    return c


def strip_noise(col: Column | str, trim_chars: bool = False) -> Column:
    """Mentions, links, hashtags and media labels removed; nothing else changes."""
    return strip_media_labels(strip_hashtags(strip_links(strip_mentions(col), trim_chars)))


def lowercase(col: Column | str) -> Column:
    return F.lower(_col(col))


def strip_punctuation(col: Column | str) -> Column:
    """Each run of punctuation becomes one space."""
    return F.regexp_replace(_col(col), PUNCTUATION_RUN, " ")


def collapse_whitespace(col: Column | str) -> Column:
    """Each run of white space becomes one space; the ends are not trimmed."""
    return F.regexp_replace(_col(col), f"[{WHITE_SPACE}]+", " ")


def strip_digits(col: Column | str) -> Column:
    """Delete ASCII digits, so 'b2b' becomes 'bb'."""
    return F.regexp_replace(_col(col), "[0-9]+", "")


def normalize(col: Column | str) -> Column:
    """Lower-case, punctuation and white-space runs to one space, digits deleted."""
    return strip_digits(collapse_whitespace(strip_punctuation(lowercase(col))))


def tokenize(col: Column | str, min_len: int = MIN_TOKEN_LEN, max_len: int = MAX_TOKEN_LEN) -> Column:
    """Maximal runs of letters, kept when ``min_len <= length <= max_len`` (longer runs dropped)."""
    runs = F.regexp_extract_all(_col(col), F.lit(TOKEN_PATTERN), 0)
    return F.filter(runs, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def clean_text_steps(col: Column | str, trim_chars: bool = False) -> Column:
    """Raw post text to its token array, before stop words and lemmas."""
    return tokenize(normalize(strip_noise(col, trim_chars)))


def join_tokens(col: Column | str) -> Column:
    """Tokens joined with single spaces; no tokens gives an empty string."""
    return F.array_join(F.coalesce(_col(col), F.array().cast("array<string>")), " ")


def split_tokens(col: Column | str) -> Column:
    """A space-separated token string as an array; empty pieces dropped, null gives []."""
    pieces = F.split(F.coalesce(_col(col), F.lit("")), " ")
    return F.filter(pieces, lambda t: F.length(t) > 0)
