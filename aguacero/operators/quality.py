"""Declared data checks evaluated per group on the four models.

Checks come as rows of a rules table (``rule_id, model, column_name, check_name,
accepted_values``). The rules are few and fixed, so they are read once on the
driver to shape the plan; the data itself is only aggregated on executors. All
rules of one model share a single pass: a two-level aggregation with map-side
combining, so one large group is split by value before it is counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aguacero.sources.tables import DEFAULT_KEYS

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
CHECKS = (NOT_NULL, UNIQUE, ACCEPTED_VALUES)


class RuleError(ValueError):
    """A rule names a model, column or check that does not exist."""


def load_rules(rules: DataFrame, check: str | None = None) -> list[Row]:
    """The rules as driver-side rows, optionally of one check, ordered by id."""
    if check is not None:
        rules = rules.where(F.col("check_name") == check)
    return sorted(rules.collect(), key=lambda r: r["rule_id"])


def _validate(models: dict[str, DataFrame], rules: Sequence[Row]) -> None:
    for r in rules:
        if r["check_name"] not in CHECKS:
            raise RuleError(f"rule {r['rule_id']}: unknown check {r['check_name']!r}")
        if r["model"] not in models:
            raise RuleError(f"rule {r['rule_id']}: unknown model {r['model']!r}")
        if r["column_name"] not in models[r["model"]].columns:
            raise RuleError(f"rule {r['rule_id']}: model {r['model']!r} has no column {r['column_name']!r}")


def _count_failures(df: DataFrame, rules: Sequence[Row], keys: Sequence[str]) -> DataFrame:
    """One row per group with the failures of each rule of a model, from one pass over its rows.

    A row counts once for its NULLs, and once more under each column whose values a
    rule compares. Equal values are counted together before anything is shuffled.
    """
    columns = {r["column_name"] for r in rules if r["check_name"] == NOT_NULL}
    compared = sorted({r["column_name"] for r in rules if r["check_name"] != NOT_NULL})
    nulls = {c: f"__null_{i}" for i, c in enumerate(sorted(columns))}
    values = {c: f"__value_{i}" for i, c in enumerate(compared)}
    part = F.col("__part")
    uses = F.array_compact(F.array(F.lit(-1), *[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(compared)]))
    rows = df.select(*keys, F.explode(uses).alias("__part"), *[F.col(c).isNull().alias(n) for c, n in nulls.items()],
                     *[F.col(c).alias(v) for c, v in values.items()])
    own = rows.withColumns({v: F.when(part == i, F.col(v)) for i, v in enumerate(values.values())}) if values else rows
    counted = own.groupBy(*keys, "__part", *values.values()).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if((part == -1) & F.col(n)).alias(n) for n in nulls.values()])

    def failures(r: Row):
        if r["check_name"] == NOT_NULL:
            return F.coalesce(F.sum(nulls[r["column_name"]]), F.lit(0))
        here = part == compared.index(r["column_name"])
        if r["check_name"] == UNIQUE:
            return F.count_if(here & (F.col("__n") > 1))
        accepted = list(r["accepted_values"] or [])
        return F.count_if(here & ~F.col(values[r["column_name"]]).isin(*accepted) if accepted else here)

    return counted.groupBy(*keys).agg(*[failures(r).alias(f"__r{r['rule_id']}") for r in rules])


def _per_rule_rows(wide: DataFrame, keys: Sequence[str], ids: Sequence[int]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(i).cast("int").alias("rule_id"), F.col(f"__r{i}").cast("long").alias("failures"))
        for i in ids
    ])
    return wide.select(F.inline(rows), *keys)


def evaluate(models: dict[str, DataFrame], rules: Sequence[Row],
             keys: Sequence[str] = DEFAULT_KEYS, aligned: dict[str, str] | None = None) -> DataFrame | None:
    """Failures per rule and group: ``rule_id, *keys, failures``.

    A group appears for a rule when it has at least one row in the rule's model.
    ``aligned`` maps a model to another that holds each of its rows exactly once
    with the shared columns unchanged; rules on such columns are evaluated with
    the other model's, so both are checked in one pass over the data. Returns
    None when there is no rule.
    """
    _validate(models, rules)
    aligned = aligned or {}
    by_model: dict[str, list[Row]] = defaultdict(list)
    for r in rules:
        target = aligned.get(r["model"])
        shared = target in models and r["column_name"] in models[target].columns
        by_model[target if shared else r["model"]].append(r)
    parts = [_per_rule_rows(_count_failures(models[name], found, keys), keys, [r["rule_id"] for r in found])
             for name, found in by_model.items()]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_id", *keys, "failures", (F.col("failures") == 0).alias("passed"))


def check(models: dict[str, DataFrame], rules: DataFrame, check_name: str,
          keys: Sequence[str] = DEFAULT_KEYS, aligned: dict[str, str] | None = None) -> DataFrame:
    """Failures per rule of one check and per group."""
    selected = load_rules(rules, check_name)
    out = evaluate(models, selected, keys, aligned)
    if out is None:
        spark = rules.sparkSession
        schema = "rule_id INT, " + ", ".join(f"{k} BIGINT" for k in keys) + ", failures BIGINT, passed BOOLEAN"
        return spark.createDataFrame([], schema)
    return out


def quality_report(models: dict[str, DataFrame], rules: DataFrame,
                   keys: Sequence[str] = DEFAULT_KEYS, aligned: dict[str, str] | None = None) -> DataFrame:
    """One row per rule with failures summed over groups; a rule passes at 0 failures."""
    all_rules = load_rules(rules)
    per_group = evaluate(models, all_rules, keys, aligned)
    base = rules.select("rule_id", "model", "column_name", "check_name")
    if per_group is None:
        return base.select("*", F.lit(0).cast("long").alias("failures"), F.lit(True).alias("passed"))
    totals = per_group.groupBy("rule_id").agg(F.sum("failures").alias("failures"))
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return (
        base.join(F.broadcast(totals), "rule_id", "left")
        .select("rule_id", "model", "column_name", "check_name", failures.alias("failures"),
                (failures == 0).alias("passed"))
    )
