"""Header handling: normalize delivered header names and map them to raw columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import normalize_header


@dataclass(frozen=True)
class HeaderRule:
    """One mapping rule on a normalized header name.

    It holds when the name contains every part of ``contains``, at least one of
    ``any_of`` (if given), none of ``excludes``, and, if ``equals`` is given, is
    exactly one of those names.
    """

    target: str
    contains: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    excludes: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()

    def holds(self, n: Column) -> Column:
        cond = F.lit(True)
        for part in self.contains:
            cond = cond & n.contains(part)
        if self.any_of:
            any_cond = F.lit(False)
            for part in self.any_of:
                any_cond = any_cond | n.contains(part)
            cond = cond & any_cond
        for part in self.excludes:
            cond = cond & ~n.contains(part)
        if self.equals:
            cond = cond & n.isin(*self.equals)
        return cond


# The loader's header rules, tried in this order; the first that holds wins.
HEADER_RULES: tuple[HeaderRule, ...] = (
    HeaderRule("order_date", contains=("order", "date")),
    HeaderRule("order_id", equals=("order_id", "id")),
    HeaderRule("customer_id", contains=("customer",)),
    HeaderRule("region", contains=("region",)),
    HeaderRule("amount", any_of=("amount", "sales")),
    HeaderRule("profit", contains=("profit",)),
    HeaderRule("quantity", any_of=("quantity", "qty")),
    HeaderRule("product_id", contains=("product", "id")),
    HeaderRule("category", contains=("category",), excludes=("sub",)),
    HeaderRule("sub_category", contains=("sub", "category")),
)

# Overrides for header names the rules miss or misplace: normalized header to
# target, or to None to drop the column.
DEFAULT_OVERRIDES: dict[str, str | None] = {
    "orderid": "order_id",
    "id": "order_id",
    "date": "order_date",
    "client": "customer_id",
    "sale_amount": "amount",
    "profit_amount": "profit",
    "margin": "profit",
    "units": "quantity",
    "product_code": "product_id",
    "cat": "category",
    "sub_cat": "sub_category",
    "segment": "sub_category",
}

# The canonical columns each kind of delivered file should supply, by file-name prefix.
EXPECTED_TARGETS: dict[str, tuple[str, ...]] = {
    "orders_": ("order_id", "order_date", "customer_id", "region"),
    "details_": ("order_id", "amount", "profit", "quantity", "product_id", "category", "sub_category"),
}


def rule_target(n: Column, rules: tuple[HeaderRule, ...] = HEADER_RULES) -> Column:
    """The target of the first rule that holds for normalized name ``n``, else NULL."""
    expr = F.lit(None).cast("string")
    for rule in reversed(rules):
        expr = F.when(rule.holds(n), F.lit(rule.target)).otherwise(expr)
    return expr


def _override_map(overrides: Mapping[str, str | None]) -> Column:
    keys = list(overrides)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.lit(overrides[k]).cast("string") for k in keys]),
    )


def normalized_headers(headers: DataFrame) -> DataFrame:
    """``extract_headers`` with the normalized name of each header."""
    return headers.select("file_name", "position", "header", normalize_header(F.col("header")).alias("normalized"))


def mapped_headers(headers: DataFrame, overrides: Mapping[str, str | None] | None = None) -> DataFrame:
    """Each header row with its target column and whether it is the pairing key.

    Without overrides only a header normalizing exactly to ``order_id`` is a
    pairing key. With overrides, a header found in the map takes the mapped
    target (or none), and an ``order_id`` target that came from the map is a
    pairing key as well.
    """
    n = F.col("normalized")
    by_rule = rule_target(n)
    exact_key = n == F.lit("order_id")
    if overrides:
        m = _override_map(overrides)
        in_map = F.map_contains_key(m, n)
        target = F.when(in_map, F.element_at(m, n)).otherwise(by_rule)
        is_key = exact_key | (in_map & (F.element_at(m, n) == F.lit("order_id")))
    else:
        target = by_rule
        is_key = exact_key
    return normalized_headers(headers).select(
        "file_name",
        "position",
        "header",
        "normalized",
        target.alias("target"),
        F.coalesce(is_key & target.eqNullSafe(F.lit("order_id")), F.lit(False)).alias("is_key"),
    )


def header_collisions(headers: DataFrame, overrides: Mapping[str, str | None] | None = None) -> DataFrame:
    """Files whose headers map two or more positions onto one target.

    The grouping is per (file, target), so each group holds at most a file's
    header width of rows.
    """
    m = mapped_headers(headers, overrides).where(F.col("target").isNotNull())
    pairs = F.array_sort(F.collect_list(F.struct("position", "header")))
    return (
        m.groupBy("file_name", "target")
        .agg(F.count("*").alias("_n"), pairs.alias("_pairs"))
        .where(F.col("_n") >= 2)
        .select(
            "file_name",
            "target",
            F.col("_pairs.position").alias("positions"),
            F.col("_pairs.header").alias("headers"),
        )
    )


def missing_columns(headers: DataFrame, overrides: Mapping[str, str | None] | None = None) -> DataFrame:
    """Per file, each expected target that no position of the file maps to."""
    m = mapped_headers(headers, overrides)
    name = F.col("file_name")
    expected = F.lit(None).cast("array<string>")
    for prefix, targets in reversed(list(EXPECTED_TARGETS.items())):
        expected = F.when(name.startswith(prefix), F.array(*[F.lit(t) for t in targets])).otherwise(expected)
    wanted = (
        m.select("file_name")
        .distinct()
        .select("file_name", F.explode(expected).alias("missing"))
    )
    supplied = m.where(F.col("target").isNotNull()).select("file_name", F.col("target").alias("missing"))
    return wanted.join(supplied, ["file_name", "missing"], "left_anti")


def file_mappings(headers: DataFrame, targets: tuple[str, ...], overrides: Mapping[str, str | None] | None = None) -> DataFrame:
    """One row per delivered file: the position feeding each target, the pairing-key
    position and whether two positions collide on one target.

    The result has one row per file, far smaller than the extracts it is joined to.
    """
    m = mapped_headers(headers, overrides)
    t = F.col("target")
    aggs = [F.min(F.when(t == F.lit(name), F.col("position"))).alias(f"pos_{name}") for name in targets]
    aggs.append(F.min(F.when(F.col("is_key"), F.col("position"))).alias("key_pos"))
    aggs.append((F.count(t) > F.count_distinct(t)).alias("collides"))
    return m.groupBy("file_name").agg(*aggs)
