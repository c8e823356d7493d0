"""Text cleaning for usernames, ad names, captions and export cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# Cell texts that spreadsheet exports use for "no value" (the default
# missing-value tokens of the pandas CSV reader).
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Ad-name fragments deleted, in this order, before alias lookup.
AD_NAME_DELETIONS = ["c3_influencer_", " – Copy", "_PA"]

# Export post types and the content type shown in the snapshot.
CONTENT_TYPES = {
    "IG reel": "Reel",
    "IG carousel": "Carousel",
    "IG image": "Static",
    "IG story": "Story",
}


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return c.isNull() | (strip(c) == F.lit(""))


def clean_ad_name(ad_name: Column) -> Column:
    """Creator name hidden in an ad name.

    Deletes every ``c3_influencer_``, then every `` – Copy``, then every
    ``_PA`` (case-sensitive, anywhere), strips, turns underscores into spaces
    and strips again. NULL stays NULL.
    """
    c = ad_name
    for token in AD_NAME_DELETIONS:
        c = F.replace(c, F.lit(token), F.lit(""))
    return strip(F.replace(strip(c), F.lit("_"), F.lit(" ")))


def clean_username(username: Column) -> Column:
    """Stripped username, ``''`` for NULL."""
    return F.coalesce(strip(username), F.lit(""))


def handle(clean_user: Column) -> Column:
    """``@user`` for a non-empty cleaned username, else ``''``."""
    return F.when(clean_user == F.lit(""), F.lit("")).otherwise(F.concat(F.lit("@"), clean_user))


def clip_text(c: Column, limit: int = 200) -> Column:
    """First ``limit`` code points; NULL becomes ``''``."""
    return F.substring(F.coalesce(c, F.lit("")), 1, limit)


def content_type(post_type: Column) -> Column:
    """Snapshot content type of an export post type; others pass, NULL is ``''``."""
    mapping = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, post_type), post_type, F.lit(""))


def metric_cell(cell: Column) -> tuple[Column, Column]:
    """Parse one raw metric cell into ``(value, bad)``.

    The cell is stripped; NULL, empty text and missing-value tokens give 0;
    other text is read as a decimal number and truncated toward zero. ``bad``
    is true when the text is neither a number nor a missing token, and the
    value is then NULL.
    """
    t = strip(cell)
    missing = t.isNull() | (t == F.lit("")) | t.isin(MISSING_TOKENS)
    number = t.try_cast("decimal(38,18)").try_cast("bigint")
    value = F.when(missing, F.lit(0).cast("bigint")).otherwise(number)
    bad = (~missing) & number.isNull()
    return value, bad
