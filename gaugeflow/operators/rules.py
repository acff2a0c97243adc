"""Window rules: how a window's statistics become a status and a message.

A rule is a condition over the merged window statistics (``n``,
``max_value``, ``min_value``, ``sum_value``, ``value_range``,
``avg_value``) plus the message shown when it holds.  Every rule shares the
same precedence: an empty window (``n = 0``) is ``no_data`` first, then the
rule's own condition decides between ``alert`` and ``ok``.

Rules live in a :class:`RuleRegistry`; users register their own next to the
built-in ones.  Applying the registry folds all rules into one ``CASE WHEN``
expression keyed on the config row's rule name, so evaluation stays a single
JVM-side projection.

A :class:`SlotRule` sees more than merged statistics: it gets the window's
buckets in order, as an array, and folds them to a number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow import settings

NO_DATA_MESSAGE = "No data"


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


@dataclass(frozen=True)
class Rule:
    """A named alert condition.  ``condition`` maps the statistics columns to a boolean column."""

    name: str
    condition: Callable[[dict[str, Column]], Column]
    message: str
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class SlotRule:
    """A named alert condition over the ordered slots of a window.

    ``measure`` maps an array of slots, oldest first, to a whole number.  A slot
    is null if its bucket has no reading, else it has ``max_value, min_value,
    sum_value`` and ``n``.  The rule alerts when the number is ``least`` or more.
    """

    name: str
    measure: Callable[[Column], Column]
    least: int
    message: str
    aliases: tuple[str, ...] = ()


def rising_rule(buckets: int = 3) -> SlotRule:
    """Alert when the maximum has risen from bucket to bucket over the last ``buckets`` ones, none of them empty."""
    start = F.struct(F.lit(0).alias("run"), F.lit(None).cast("long").alias("last"))

    def step(seen: Column, slot: Column) -> Column:
        run = F.when(slot.isNull(), 0).when(slot["max_value"] > seen["last"], seen["run"] + 1).otherwise(1)
        return F.struct(run.alias("run"), slot["max_value"].alias("last"))

    return SlotRule("rising", lambda slots: F.aggregate(slots, start, step, lambda seen: seen["run"]), buckets,
                    f"Rising for {buckets} buckets")


def range_rule(threshold: float = settings.RANGE_THRESHOLD) -> Rule:
    """Alert when the window's max minus min is above ``threshold``."""
    return Rule("range", lambda c: c["value_range"] > F.lit(threshold),
                f"Range more than {_fmt(threshold)}", aliases=("seriesA_alert",))


def low_average_rule(threshold: float = settings.LOW_AVG_THRESHOLD) -> Rule:
    """Alert when the reading-weighted average of the window is below ``threshold``."""
    return Rule("low_avg", lambda c: c["avg_value"] < F.lit(threshold),
                f"Average is < {_fmt(threshold)}", aliases=("seriesB_alert",))


def max_above_rule(name: str, threshold: float) -> Rule:
    """Alert when the window's largest value is above ``threshold``."""
    return Rule(name, lambda c: c["max_value"] > F.lit(threshold), f"Max more than {_fmt(threshold)}")


class RuleRegistry:
    """Named rules; config lines may only name registered rules or their aliases."""

    def __init__(self, rules: list[Rule | SlotRule] | None = None):
        self._rules: dict[str, Rule | SlotRule] = {}
        for r in rules or []:
            self.register(r)

    @classmethod
    def default(cls, range_threshold: float = settings.RANGE_THRESHOLD,
                low_avg_threshold: float = settings.LOW_AVG_THRESHOLD) -> "RuleRegistry":
        return cls([range_rule(range_threshold), low_average_rule(low_avg_threshold)])

    def register(self, rule: Rule | SlotRule) -> "RuleRegistry":
        self._rules[rule.name] = rule
        return self

    def with_rule(self, rule: Rule | SlotRule) -> "RuleRegistry":
        """A copy of this registry with one more rule."""
        return RuleRegistry(list(self._rules.values()) + [rule])

    def spellings(self) -> dict[str, str]:
        """Every accepted rule spelling in config lines, mapped to its rule name."""
        out: dict[str, str] = {}
        for r in self._rules.values():
            out[r.name] = r.name
            for a in r.aliases:
                out[a] = r.name
        return out

    def names(self) -> list[str]:
        return list(self._rules)

    def slot_rules(self) -> list[SlotRule]:
        return [r for r in self._rules.values() if isinstance(r, SlotRule)]

    def status_and_message(self, stats: dict[str, Column], rule: Column) -> tuple[Column, Column]:
        """Status (``ok``, ``alert``, ``no_data``) and message columns for one row, by the rules over merged statistics."""
        empty = F.coalesce(stats["n"], F.lit(0)) == 0
        status = F.when(empty, F.lit("no_data"))
        message = F.when(empty, F.lit(NO_DATA_MESSAGE))
        for r in (r for r in self._rules.values() if isinstance(r, Rule)):
            hit = (rule == F.lit(r.name)) & F.coalesce(r.condition(stats), F.lit(False))
            status = status.when(hit, F.lit("alert"))
            message = message.when(hit, F.lit(r.message))
        return status.otherwise(F.lit("ok")), message


def apply_rules(windows: DataFrame, registry: RuleRegistry) -> DataFrame:
    """Add ``value_range``, ``avg_value``, ``status`` and ``message`` to merged window statistics."""
    w = windows.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    w = (w.withColumn("value_range", F.try_subtract(F.col("max_value"), F.col("min_value")))
          .withColumn("avg_value", F.when(F.col("n") > 0, F.try_divide(F.col("sum_value"), F.col("n")))))
    stats = {c: F.col(c) for c in ("n", "max_value", "min_value", "sum_value", "value_range", "avg_value")}
    status, message = registry.status_and_message(stats, F.col("rule"))
    return w.withColumn("status", status).withColumn("message", message)
