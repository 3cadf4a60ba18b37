"""Lenient parsing of amounts exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.config import NUMBER_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``).

    NULL text gives false.  Tokens Spark's own cast would accept, such as
    ``NaN``, ``inf`` or ``12d``, are not numbers here.
    """
    c = _col(c)
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def parse_amount(c: str | Column) -> Column:
    """Parse an amount; blank, missing or unreadable text becomes 0.0.

    Thousands separators (``1,299.00``) and tokens such as ``n.a.`` are
    unreadable and so count as zero, which is how the billing job treats them.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    parsed = F.when(is_number_text(c), stripped.try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))
