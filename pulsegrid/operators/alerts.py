"""Threshold rules on window averages, and routing of rows to topics.

Rules are data, ``Rule(column, comparator, threshold)``; a profile is a list of
rules. Every operator here is a projection, filter or explode: no shuffle.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.time import utc_text

_COMPARATORS = {">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt}


@dataclass(frozen=True)
class Rule:
    column: str
    comparator: str
    threshold: float

    def fires(self) -> Column:
        """True when the rule fires; a null or NaN value never fires."""
        c = F.col(self.column)
        return (c.isNotNull() & ~F.isnan(c)
                & _COMPARATORS[self.comparator](c, F.lit(self.threshold)))


# Alert rule profiles: thresholds on the window averages. ``current`` is the
# default; only ``csv`` uses strict comparisons.
PROFILES: dict[str, list[Rule]] = {
    "current": [
        Rule("avgbpm", ">=", 130), Rule("avgtemp", ">=", 39), Rule("avgpressao", ">=", 14),
        Rule("avgrespiracao", ">=", 20), Rule("avgglicemia", ">=", 160),
        Rule("avgsaturacao_oxigenio", "<=", 93),
    ],
    "notebook_messages": [
        Rule("avgbpm", ">=", 120), Rule("avgtemp", ">=", 38), Rule("avgpressao", ">=", 13),
        Rule("avgrespiracao", ">=", 20), Rule("avgglicemia", ">=", 100),
        Rule("avgsaturacao_oxigenio", "<=", 94),
    ],
    "notebook_gate": [Rule("avgbpm", ">=", 120), Rule("avgtemp", ">=", 39)],
    "backup_gate": [Rule("avgbpm", ">=", 120), Rule("avgtemp", ">=", 38)],
    "csv": [Rule("avgbpm", ">", 100), Rule("avgtemp", ">", 38)],
}


def rules_of(rules: str | list[Rule]) -> list[Rule]:
    """The rules of a named profile, or the given rules."""
    return PROFILES[rules] if isinstance(rules, str) else rules


def check_rules(df: DataFrame, rules: str | list[Rule]) -> None:
    """Fail early when a rule names a column the input lacks."""
    missing = sorted({r.column for r in rules_of(rules)} - set(df.columns))
    if missing:
        raise ValueError(f"alert rules need columns {missing}, input has {df.columns}")


def any_rule_fires(rules: str | list[Rule]) -> Column:
    """True when any rule fires, false otherwise (never null)."""
    cond = F.lit(False)
    for r in rules_of(rules):
        cond = cond | r.fires()
    return cond


def alert_filter(df: DataFrame, rules: str | list[Rule] = "current") -> DataFrame:
    """Keep rows on which any rule fires; each kept row is passed on unchanged."""
    check_rules(df, rules)
    return df.where(any_rule_fires(rules))


def alert_messages(df: DataFrame, rules: str | list[Rule] = "current",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per rule that fires (0 to len(rules) per input row), with the
    rule's column name as ``rule`` and the value that fired as ``value``."""
    check_rules(df, rules)
    keep = keep if keep is not None else [c for c in df.columns]
    fired = F.array_compact(F.array(*[
        F.when(r.fires(), F.struct(F.lit(r.column).alias("rule"),
                                   F.col(r.column).cast("double").alias("value")))
        for r in rules_of(rules)]))
    return (df.select(*keep, F.explode(fired).alias("_fired"))
            .select(*keep, "_fired.rule", "_fired.value"))


def fan_out(df: DataFrame, routes: list[tuple[str, Column | None]]) -> DataFrame:
    """One copy of each row per matching route, with the route's ``topic``.

    ``routes`` pairs a topic with a condition; ``None`` means always.
    """
    targets = F.array_compact(F.array(*[
        F.lit(topic) if cond is None else F.when(cond, F.lit(topic)) for topic, cond in routes]))
    return df.withColumn("topic", F.explode(targets))


def email_route(df: DataFrame, topic: str = "EMAIL") -> DataFrame:
    """Every row goes to the e-mail route, unfiltered."""
    return fan_out(df, [(topic, None)])


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def summary_line(pairs: list[tuple[str, Column]], sep: str = " / ") -> Column:
    """``label:value`` pairs joined by ``sep``; a null value reads ``null``."""
    return F.concat_ws(sep, *[F.concat(F.lit(f"{label}:"), _text(value)) for label, value in pairs])


def average_summary(df: DataFrame) -> Column:
    """The one-line summary of a window average row."""
    return summary_line([
        ("eventTime", utc_text(F.col("eventTime"))), ("nome", F.col("nome")),
        ("bpm", F.col("avgbpm")), ("temp", F.col("avgtemp")), ("pressao", F.col("avgpressao")),
        ("respiracao", F.col("avgrespiracao")), ("glicemia", F.col("avgglicemia")),
        ("saturacao_oxigenio", F.col("avgsaturacao_oxigenio")),
    ])
