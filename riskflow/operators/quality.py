"""Named quality rules ("expectations") and their row-level application.

A rule is a name and a boolean SQL predicate over curated columns. A row that
makes the predicate FALSE or NULL fails the rule; ``expect_or_drop`` keeps only
rows that pass every rule of their dataset. Counting per rule is one aggregate
(``rule_counts``) or, while a table is written, ``DataFrame.observe``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def passes(self) -> Column:
        """TRUE when the row satisfies the rule; a NULL outcome is a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


# Rules of each curated dataset, in the order they are reported.
TRANSACTION_RULES = (
    Rule("transaction_id_valido", "transaction_id IS NOT NULL"),
    Rule("user_id_valido", "user_id IS NOT NULL"),
    Rule("merchant_id_valido", "merchant_id IS NOT NULL"),
    Rule("monto_positivo", "amount > 0"),
    Rule("fecha_valida", "transaction_date IS NOT NULL"),
)
MERCHANT_RULES = (
    Rule("merchant_id_valido", "merchant_id IS NOT NULL"),
    Rule("nombre_valido", "merchant_name IS NOT NULL"),
)
USER_RULES = (
    Rule("user_id_valido", "user_id IS NOT NULL"),
    Rule("email_valido", "email IS NOT NULL"),
)

RULES_BY_DATASET = {
    "transactions": TRANSACTION_RULES,
    "merchants": MERCHANT_RULES,
    "users": USER_RULES,
}


def all_pass(rules) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    return cond


def expect_or_drop(df: DataFrame, rules) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.filter(all_pass(rules))


def failed_rule_names(rules) -> Column:
    """Names of the rules a row fails, in rule order, joined by ', ' (NULL if none)."""
    names = F.concat_ws(", ", *[F.when(r.fails(), F.lit(r.name)) for r in rules])
    return F.when(names != "", names)


def rule_count_columns(rules, prefix: str = "") -> list[Column]:
    """Aggregate columns: input rows, failures per rule, rows failing any rule."""
    cols = [F.count(F.lit(1)).alias(f"{prefix}input")]
    cols += [F.count_if(r.fails()).alias(f"{prefix}fail_{i}") for i, r in enumerate(rules)]
    cols.append(F.count_if(~all_pass(rules)).alias(f"{prefix}dropped"))
    return cols


def rule_counts(df: DataFrame, dataset: str, rules) -> DataFrame:
    """One row per rule: dataset, rule, input, failed, dropped and output records.

    One pass over ``df`` computes every count (a global aggregate with partial
    aggregation on each partition), then the row is unpivoted per rule.
    """
    agg = df.agg(*rule_count_columns(rules))
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"fail_{i}").alias("failed_records"))
        for i, r in enumerate(rules)
    ])
    return (agg
            .select(F.col("input").alias("input_records"), F.col("dropped").alias("dropped_records"),
                    F.inline(per_rule))
            .select(F.lit(dataset).alias("dataset"), "rule", "input_records",
                    "failed_records", "dropped_records",
                    (F.col("input_records") - F.col("dropped_records")).alias("output_records")))
