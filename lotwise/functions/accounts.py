"""Region routing and billing-account rules as native column expressions.

The rules are data (``REGION_RULES``); these functions fold them into one
``CASE WHEN`` chain, so Catalyst evaluates each row once in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.config import (
    DEFAULT_ACCOUNT_NAME,
    DEFAULT_ACCOUNT_NUMBER,
    REGION_RULES,
    RegionRule,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_with_any(fc: Column, prefixes: Sequence[str]) -> Column:
    """Case-sensitive prefix test on the raw centre code; NULL fc gives false."""
    tests = [F.coalesce(fc.startswith(p), F.lit(False)) for p in prefixes]
    return reduce(lambda a, b: a | b, tests)


def route_region(fc: str | Column, rules: Sequence[RegionRule] = REGION_RULES) -> Column:
    """Stock region of a centre code by prefix alone; NULL when no rule matches."""
    fc = _col(fc)
    expr = None
    for rule in rules:
        test = _starts_with_any(fc, rule.prefixes)
        expr = F.when(test, F.lit(rule.region)) if expr is None else expr.when(test, F.lit(rule.region))
    return expr.otherwise(F.lit(None).cast("string"))


def _account(
    fc: str | Column,
    state: str | Column,
    pick,
    default: str,
    rules: Sequence[RegionRule],
) -> Column:
    fc, state = _col(fc), _col(state)
    upper_state = F.upper(state)
    expr = None
    for rule in rules:
        test = _starts_with_any(fc, rule.prefixes) & F.coalesce(
            upper_state == F.lit(rule.region), F.lit(False)
        )
        value = F.lit(pick(rule))
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return expr.otherwise(F.lit(default))


def account_name(
    fc: str | Column, state: str | Column, rules: Sequence[RegionRule] = REGION_RULES
) -> Column:
    """Billing account name: the region's account when the centre prefix and the
    upper-cased (untrimmed) buyer state agree, otherwise the default account."""
    return _account(fc, state, lambda r: r.account_name, DEFAULT_ACCOUNT_NAME, rules)


def account_number(
    fc: str | Column, state: str | Column, rules: Sequence[RegionRule] = REGION_RULES
) -> Column:
    """Ten-digit account number (text) under the same rule as ``account_name``."""
    return _account(fc, state, lambda r: r.account_number, DEFAULT_ACCOUNT_NUMBER, rules)
