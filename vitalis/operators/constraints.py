"""Table constraints as data-quality checks.

Each check returns the violating rows instead of failing a write: one row per
(row, broken rule), so a load can quarantine exactly the bad rows and keep the
rest.  A check scans its table once: all rules of a table are evaluated
together into an array of the rules that fail, which is then exploded.
:func:`enforce` turns a non-empty result into an error for loads that must be
all-or-nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """Raised by :func:`enforce` when a check finds violating rows."""


@dataclass(frozen=True)
class Rule:
    """A named rule; ``broken`` is true on a violating row and false otherwise
    (a rule whose test is null passes, as a SQL CHECK does)."""

    name: str
    broken: Column
    value: Column | None = None


def _strict(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_violations(df: DataFrame, keys: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """One row per (row, broken rule): the key columns, ``rule`` and ``value``
    (the offending value as text, null for not-null rules)."""
    entries = [
        F.when(_strict(r.broken), F.struct(F.lit(r.name).alias("rule"),
                                          (r.value.cast("string") if r.value is not None
                                           else F.lit(None).cast("string")).alias("value")))
        for r in rules
    ]
    failed = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (df.select(*keys, F.explode(failed).alias("_v"))
            .select(*keys, F.col("_v.rule").alias("rule"), F.col("_v.value").alias("value")))


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break none of ``rules``."""
    any_broken = F.lit(False)
    for r in rules:
        any_broken = any_broken | _strict(r.broken)
    return df.filter(~any_broken)


def null_violations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column that is null there): ``key`` and ``column_name``."""
    rules = [Rule(c, F.col(c).isNull()) for c in columns]
    return rule_violations(df, [key], rules).select(key, F.col("rule").alias("column_name"))


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values that occur on two or more rows, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key (exact match)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return (child.filter(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_parent_key"), "left_anti"))


def length_violations(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per (row, text column longer than its limit), counting Unicode
    characters and ignoring trailing spaces: ``key``, ``column_name``, ``length``."""
    entries = [
        F.when(F.length(F.rtrim(F.col(c))) > n,
               F.struct(F.lit(c).alias("column_name"), F.length(F.rtrim(F.col(c))).alias("length")))
        for c, n in limits.items()
    ]
    failed = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (df.select(key, F.explode(failed).alias("_v"))
            .select(key, F.col("_v.column_name").alias("column_name"), F.col("_v.length").cast("int").alias("length")))


def within_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    ok = F.lit(True)
    for c, n in limits.items():
        ok = ok & F.coalesce(F.length(F.rtrim(F.col(c))) <= n, F.lit(True))
    return df.filter(ok)


def enforce(violations: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` if ``violations`` has any row."""
    sample = violations.limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{what}: violations found, for example {[r.asDict() for r in sample]}")
