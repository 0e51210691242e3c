"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed from both ends of a text value: tab, line feed,
# vertical tab, form feed, carriage return, the file/group/record/unit separators,
# space, next line, no-break space, ogham space mark, the en quad to hair space
# range U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.  Spark's one-argument ``trim``
# removes spaces only and would leave tabs behind.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space; NULL stays NULL, blank becomes ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def is_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^[0-9]+$")


def contract_code(market: Column | str, tier: Column | str) -> Column:
    """Contract code: the market followed by the tier digits, e.g. ``QW1``."""
    m = F.col(market) if isinstance(market, str) else market
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.concat(m, t.cast("string"))
