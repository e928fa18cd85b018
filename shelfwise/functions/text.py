"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), the set Java's (?U)\s matches:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space. Plain ``trim`` only removes ASCII spaces.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A review token: a maximal run of letters, decimal digits and apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACE))


def is_shouted(token: Column | str) -> Column:
    """True for a token written in capitals: two or more letters, none lower case."""
    t = F.col(token) if isinstance(token, str) else token
    letters = F.regexp_replace(t, r"[^\p{L}]", "")
    return (F.length(letters) >= 2) & ~t.rlike(r"\p{Ll}")
