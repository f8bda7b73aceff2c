"""Data-quality rules checked over every bronze row.

Each rule reports ``element_count`` (rows checked), ``missing_count`` (null,
or NaN for a number), ``unexpected_count`` and ``success``; the suite passes
when every rule does.  ``not_null`` counts missing values as unexpected;
``between`` and ``in_set`` count only present values outside the range or set.
All rules are evaluated in one aggregate, one pass over the table.  Nothing
is filtered or sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.schemas import OPERATING_MODES


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()
    numeric: bool = False

    def missing(self) -> Column:
        c = F.col(self.column)
        return (c.isNull() | F.isnan(c)) if self.numeric else c.isNull()

    def unexpected(self) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return self.missing()
        if self.rule == "between":
            return ~self.missing() & ~c.between(self.low, self.high)
        return ~self.missing() & ~c.isin(*self.values)


# The seven telemetry rules: required ids, plausible ranges, known modes.
TELEMETRY_RULES = [
    Rule("not_null", "timestamp"),
    Rule("not_null", "site_id"),
    Rule("not_null", "asset_id"),
    Rule("between", "temperature", -10, 50, numeric=True),
    Rule("between", "humidity", 0, 100, numeric=True),
    Rule("between", "power_consumption", 0, 1000, numeric=True),
    Rule("in_set", "operating_mode", values=tuple(OPERATING_MODES)),
]


def rule_counts(bronze: DataFrame, rules: list[Rule] = TELEMETRY_RULES) -> DataFrame:
    """One row of counters: element_count and, per rule i, m<i> and u<i>."""
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(rule.missing()).alias(f"m{i}"))
        aggs.append(F.count_if(rule.unexpected()).alias(f"u{i}"))
    return bronze.agg(*aggs)


def report_from_counts(counts: DataFrame, rules: list[Rule] = TELEMETRY_RULES) -> DataFrame:
    """Turn the counter row into one report row per rule."""
    entries = F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column"),
                 F.col("element_count").cast("bigint").alias("element_count"),
                 F.col(f"m{i}").cast("bigint").alias("missing_count"),
                 F.col(f"u{i}").cast("bigint").alias("unexpected_count"))
        for i, r in enumerate(rules)
    ])
    suite = F.lit(True)
    for i in range(len(rules)):
        suite = suite & (F.col(f"u{i}") == 0)
    return (counts.select(F.inline(entries), suite.alias("suite_success"))
            .select("rule", "column", "element_count", "missing_count", "unexpected_count",
                    (F.col("unexpected_count") == 0).alias("success"), "suite_success"))


def quality_report(bronze: DataFrame, rules: list[Rule] = TELEMETRY_RULES) -> DataFrame:
    """Run the rules on all bronze rows; report only, drop nothing."""
    return report_from_counts(rule_counts(bronze, rules), rules)
