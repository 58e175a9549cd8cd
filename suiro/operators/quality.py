"""Row expectations: named rules that drop, count or quarantine rows.

A rule is a boolean Column that is true for rows that pass; a null result
fails the row.  Counting happens in one aggregation pass (partial
aggregation on every executor), never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes(rule: Column) -> Column:
    """True only when ``rule`` evaluates to true (null fails)."""
    return F.coalesce(rule, F.lit(False))


def expect_or_drop(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Keep rows passing every rule, like an ``EXPECT ... ON VIOLATION DROP ROW``."""
    out = df
    for rule in rules.values():
        out = out.where(rule)  # a null result fails, and the plain rule can reach the scan
    return out


def rule_metrics(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows checked and failed per rule, with rules applied in order.

    A rule checks only the rows that passed the rules before it, which is how
    chained drop expectations behave.  One aggregation over ``df``.
    """
    aggs = []
    prior = F.lit(True)
    for name, rule in rules:
        ok = passes(rule)
        aggs.append(F.count_if(prior).alias(f"{name}__checked"))
        aggs.append(F.count_if(prior & ~ok).alias(f"{name}__failed"))
        prior = prior & ok
    counts = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"{name}__checked").cast("bigint").alias("checked"),
                    F.col(f"{name}__failed").cast("bigint").alias("failed"),
                )
                for name, _ in rules
            ]
        )
    )
    return counts.select(stacked)


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule a row fails, or null when it passes all."""
    expr = None
    for name, rule in reversed(rules):
        expr = F.when(~passes(rule), F.lit(name)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def quarantine(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reason") -> DataFrame:
    """Rows failing any rule, each with the name of the first rule it fails."""
    return df.withColumn(reason_col, first_failure(rules)).where(F.col(reason_col).isNotNull())
