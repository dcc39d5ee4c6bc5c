"""Weather conditions decided by rules that users write in a text file.

Each line of the file is a rule: a name, a colon, and one or more comparisons of an element
with a number, joined by commas. The first rule that holds names the day's condition:

    Snow: SNOW > 0
    Freezing Rain: PRCP > 0, TMIN < 0, TMIN >= -900

Empty lines and lines that begin with # are left out.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast.plans import report as rp
from farcast.plans.climate import place_year
from farcast.settings import DEFAULT_SETTINGS, REPORT_ELEMENTS, ReportSettings
from farcast.sources import sinks

COMPARISONS = {"<": operator.lt, "<=": operator.le, "=": operator.eq, ">=": operator.ge, ">": operator.gt}
COMPARISON = re.compile(r"\s*(\w+)\s*(<=|>=|<|=|>)\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*", re.ASCII)
OTHERWISE = "Sunny"


@dataclass(frozen=True)
class Rule:
    """A condition's name and the comparisons (element, sign, number) that must all hold."""

    condition: str
    comparisons: tuple[tuple[str, str, float], ...]


DEFAULT_RULES = (
    Rule("Snow", (("SNOW", ">", 0.0),)),
    Rule("Snow", (("SNWD", ">", 0.0),)),
    Rule("Freezing Rain", (("PRCP", ">", 0.0), ("TMIN", "<", 0.0), ("TMIN", ">=", -900.0))),
    Rule("Rain", (("PRCP", ">", 0.0),)),
)


def parse_rules(lines: list[str]) -> tuple[Rule, ...]:
    """The rules of a text in their order; fails with a list of all faulty ones."""
    rules, faults = [], []
    for number, line in enumerate(lines, 1):
        if not line.strip() or line.lstrip().startswith("#"):
            continue
        name, colon, rest = line.partition(":")
        found = [COMPARISON.fullmatch(part) for part in rest.split(",")]
        if not colon or not name.strip():
            fault = "has no name before a colon"
        elif not all(found):
            fault = "has a part that doesn't compare an element with a number"
        elif unknown := [m[1] for m in found if m[1] not in REPORT_ELEMENTS]:
            fault = f"names unknown elements: {', '.join(unknown)}"
        else:
            rules.append(Rule(name.strip(), tuple((m[1], m[2], float(m[3])) for m in found)))
            continue
        faults.append(f"line {number} ({line.strip()}) {fault}")
    if faults:
        raise ValueError("faulty rules: " + "; ".join(faults))
    return tuple(rules)


def read_rules(spark: SparkSession, path: str) -> tuple[Rule, ...]:
    """The rules of a text file at any path that Spark can read."""
    text = spark.read.text(path, wholetext=True).first()
    return parse_rules(text["value"].splitlines() if text else [])


def conditions_by_rules(inputs: rp.ReportInputs, rules: tuple[Rule, ...] = DEFAULT_RULES, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """place, day_key, condition and rule for every place on every baseline day.

    rule is the place of the first rule that holds, from 1. A missing element satisfies no
    comparison. Where no rule holds, the condition is Sunny and rule is null.
    """
    holds = [
        F.coalesce(reduce(operator.and_, (COMPARISONS[sign](F.col(element.lower()), F.lit(number)) for element, sign, number in rule.comparisons)), F.lit(False))
        for rule in rules
    ]
    first = F.coalesce(*(F.when(held, F.lit(at)) for at, held in enumerate(holds, 1)), F.lit(None).cast("int"))
    names = F.array(*(F.lit(rule.condition) for rule in rules), F.lit(OTHERWISE))
    days = place_year(inputs, settings).select("place", "day_key", first.alias("rule"))
    return days.select("place", "day_key", F.element_at(names, F.coalesce("rule", F.lit(-1))).alias("condition"), "rule")


def run_conditions_by_rules(
    spark: SparkSession, data_dir: str, rules_path: str | None = None, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decide all conditions by the rules at rules_path, or the default ones.

    With out_dir the table is also written there, after all rules were found to be right.
    """
    rules = read_rules(spark, rules_path) if rules_path else DEFAULT_RULES
    found = conditions_by_rules(rp.load_inputs(spark, data_dir), rules, settings)
    if out_dir is None:
        return found
    sinks.replace_table(found, out_dir)
    return spark.read.schema(found.schema).parquet(out_dir)
