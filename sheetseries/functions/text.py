"""Text rules: blanks, trimming, tokens, safe names and masks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip() sees it.
_LEAD_TRAIL_WS = r"(?U)^\s+|\s+$"
_ALL_WS = r"(?U)\s+"
_BLANK = r"(?U)^\s*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer white space (tabs and Unicode spaces too, unlike ``trim``)."""
    return F.regexp_replace(col_(c), _LEAD_TRAIL_WS, "")


def remove_ws(c) -> Column:
    """Remove every white space character."""
    return F.regexp_replace(col_(c), _ALL_WS, "")


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    c = col_(c)
    return c.isNull() | F.regexp_like(c, F.lit(_BLANK))


def blank_to_null(c) -> Column:
    """The value unchanged, or NULL when it is blank."""
    c = col_(c)
    return F.when(~is_blank(c), c)


def stripped_or_null(c) -> Column:
    """The value with outer white space removed, or NULL when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def fold_ascii(c) -> Column:
    """Lower-case A-Z only, leaving every other character as it is.

    Snapshot listings sort by this so that ordering matches a NOCASE collation.
    """
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def safe_name(c) -> Column:
    """Path-safe name: runs of \\ / : * ? " < > | become one _, outer spaces and dots go."""
    replaced = F.regexp_replace(col_(c), r'[\\/:*?"<>|]+', "_")
    return F.regexp_replace(replaced, r"^[ .]+|[ .]+$", "")


def mask_address(c) -> Column:
    """Mask the local part of an address: ``emea@x`` -> ``e**a@x``; short parts become stars.

    Text without ``@`` is returned unchanged and NULL stays NULL.
    """
    c = col_(c)
    at = F.instr(c, "@")
    local = F.substring_index(c, "@", 1)
    rest = F.substr(c, at)
    n = F.length(local)
    masked_local = F.when(n <= 2, F.repeat(F.lit("*"), n)).otherwise(
        F.concat(
            F.substr(local, F.lit(1), F.lit(1)),
            F.repeat(F.lit("*"), F.greatest(n - 2, F.lit(1))),
            F.substr(local, n, F.lit(1)),
        )
    )
    return F.when(c.isNull(), F.lit(None)).when(at == 0, c).otherwise(F.concat(masked_local, rest))
