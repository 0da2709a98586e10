"""Text expressions for raw filed records."""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space (tabs, no-break
# space and the other Unicode spaces included), built from the Unicode table
# rather than listed by hand.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction) and an optional exponent.  Words such as 'nan', 'inf',
# suffixes such as '1d' and units such as '360 months' do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(WHITESPACE))


def null_if_in(c: Column, values: Iterable[str]) -> Column:
    """NULL when the whole value equals one of ``values`` (case-sensitive)."""
    vals = list(values)
    if not vals:
        return c
    return F.when(~c.isin(vals), c)


def plain_number(c: Column) -> Column:
    """Parse text as a double only when it is a plain decimal number."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
