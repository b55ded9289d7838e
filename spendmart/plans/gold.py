"""Gold layer: fact rows and dimension members from silver, and the
insert-only load of the star.

A load runs in three phases so that it either writes everything or nothing:

1. *stage*: new members of each dimension (natural key not stored yet) get
   fresh ids and are written to a staging folder; then fact rows are resolved
   to ids through stored and staged members, rows whose transaction id is
   already stored are skipped, and the remaining rows are staged too;
2. *validate*: the staged rows were checked against the star's constraints while
   they were written (a new transaction id with two different rows, text widths, amount range,
   unresolved references); any violation rejects the load before a write;
3. *append*: staged members are appended to the five dimensions, and the
   staged fact rows last, so a fact row never references a missing member.

A load stopped between appends is finished by running it again: stored
members keep their ids and only what is still missing is staged and added.

Deliveries that follow one another are staged together, each as the load of its own that
it would be after those before it. So many small deliveries take few jobs.
"""

from __future__ import annotations

import copy
import logging
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmart.functions.bands import age_group
from spendmart.functions.parsing import to_cents
from spendmart.model import (
    AMOUNT_LIMIT,
    DIM_CUSTOMER_PROFILE,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT,
    DIM_SEGMENT,
    DIMENSIONS,
    FACT_ROW_NAMES,
    FACT_TABLE,
    GOLD_SCHEMAS,
    GOLD_TABLES,
    TEXT_WIDTHS,
    Dimension,
)
from spendmart.operators.dimensions import lookup_ids, new_members_with_ids, with_keys_of
from spendmart.session import run_concurrently
from spendmart.sources.warehouse import Star, Warehouse

log = logging.getLogger("spendmart.gold")

FACT_COLUMNS = [f.name for f in GOLD_SCHEMAS[FACT_TABLE].fields]


class LoadRejected(ValueError):
    """A load broke a constraint of the star; nothing was written."""


def fact_rows(silver: DataFrame) -> DataFrame:
    """Fact rows a load would write, with natural attributes instead of ids:
    age band added, amounts in cents, rows identical in all twelve columns
    collapsed. A transaction id may still appear twice if its rows differ."""
    return priced_rows(silver).distinct()


def priced_rows(silver: DataFrame, *kept: str) -> DataFrame:
    """Silver rows as :func:`fact_rows` has them, but each for itself, with the columns ``kept``."""
    return silver.select(
        *kept,
        "transaction_id",
        F.col("transaction_date").alias("full_date"),
        "gender",
        F.col("age").cast("int").alias("age"),
        age_group("age").alias("age_group"),
        "marital_status",
        "employee_status",
        F.col("referral").cast("int").alias("referral"),
        "state_name",
        "payment_method",
        "segment",
        to_cents("amount_spent").alias("amount_spent"),
    )


def date_members(rows: DataFrame, column: str = "full_date") -> DataFrame:
    """One member per distinct timestamp (null included) with calendar parts."""
    return with_date_parts(rows.select(F.col(column).alias("full_date")).distinct())


def with_date_parts(dates: DataFrame) -> DataFrame:
    ts = F.col("full_date")
    return dates.withColumns({"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "quarter": F.quarter(ts)})


def profile_members(rows: DataFrame) -> DataFrame:
    """Distinct combinations of the six profile attributes, nulls equal."""
    return rows.select(
        "gender",
        F.col("age").cast("int").alias("age"),
        "age_group",
        "marital_status",
        "employee_status",
        F.col("referral").cast("int").alias("referral"),
    ).distinct()


def members(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Candidate members of a dimension from fact rows (or silver with an age band)."""
    if dim.table == DIM_DATE.table:
        return date_members(rows)
    if dim.table == DIM_CUSTOMER_PROFILE.table:
        return profile_members(rows)
    return rows.select(*dim.attributes).distinct()


def members_with_rows(silver: DataFrame, column: str) -> DataFrame:
    """Distinct values of a silver column (null included) with their row counts."""
    return silver.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def wide_view(star: Star, *kept: str) -> DataFrame:
    """Every fact row with the natural attributes of its five dimensions;
    attributes are null where a reference is null or unmatched. Columns ``kept`` of
    the fact follow."""
    out = star.fact
    for dim in DIMENSIONS:
        attrs = [a for a in dim.attributes if a in FACT_ROW_NAMES]
        known = star.dimension(dim.table).select(dim.id_column, *attrs)
        out = out.join(known if dim.grows_with_fact else F.broadcast(known), dim.fact_column, "left")
    return out.select(*FACT_ROW_NAMES, *kept)


class GoldLoad:
    """One insert-only load of silver rows into a warehouse (see module doc).

    If silver has a column ``delivery``, these are loads of several deliveries in its order:
    the first one that has a transaction id or a new member brings it. With ``apart``, their
    rows are staged in folders of their own, and :meth:`of` gives each delivery's load.

    Silver that is ``stored`` is read where it lies; else its rows are written once before
    members and lookups read them."""

    def __init__(self, warehouse: Warehouse, silver: DataFrame, apart: bool = False, stored: bool = False):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.silver = silver
        self.stage_root = f"{warehouse.root}/_staging/{uuid.uuid4().hex[:12]}"
        self.staged = False
        self.apart = apart
        self.stored = stored
        self.delivery: str | None = None
        # Rows and violations of each staged table, counted while it was written.
        self._counts: dict[str, dict[str, int]] = {}
        self._rows_of: dict[str, dict[str, int]] | None = None

    def staged_folder(self, name: str) -> str:
        """Where the rows are staged that this load adds to a gold table."""
        return f"{self.stage_root}/{name}" + (f"/delivery={self.delivery}" if self.delivery else "")

    def staged_table(self, name: str) -> DataFrame:
        """Rows this load adds to a gold table, as staged; with their ``delivery`` if they are staged apart."""
        schema = GOLD_SCHEMAS[name]
        if self.apart and not self.delivery:
            schema = T.StructType([*schema.fields, T.StructField("delivery", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.staged_folder(name))

    def of(self, delivery: str) -> "GoldLoad":
        """The load of one delivery, once all are validated and staged apart."""
        if self._rows_of is None:
            tables = {name: self.staged_table(name).groupBy("delivery").count() for name in GOLD_TABLES}
            counted = run_concurrently([rows.collect for rows in tables.values()])
            self._rows_of = {name: {r["delivery"]: r["count"] for r in rows} for name, rows in zip(tables, counted)}
        one = copy.copy(self)
        one.delivery = delivery
        one._counts = {name: counts | {"rows": self._rows_of[name].get(delivery, 0)} for name, counts in self._counts.items()}
        return one

    def stage(self) -> None:
        several = [c for c in self.silver.columns if c == "delivery"]
        rows = priced_rows(self.silver, *several)
        if not self.stored:
            rows_path = f"{self.stage_root}/_fact_rows"
            rows.write.mode("overwrite").parquet(rows_path)
            rows = self.spark.read.parquet(rows_path)

        def candidates(dim: Dimension) -> DataFrame:
            keys = rows.select(*dim.natural_key, *several)
            return keys.groupBy(*dim.natural_key).agg(F.min("delivery").alias("delivery")) if several else keys.distinct()

        def stage_members(dim: Dimension):
            def task():
                stored = self.warehouse.table(dim.table)
                # The calendar parts follow from the date, so they are added to numbered dates.
                fresh = new_members_with_ids(candidates(dim), stored, replace(dim, attributes=dim.natural_key), *several)
                fresh = with_date_parts(fresh) if dim is DIM_DATE else fresh
                too_long = {c: F.length(c) > width for table, c, width in TEXT_WIDTHS if table == dim.table}
                self._write_staged(dim.table, fresh, too_long)

            return task

        # The five dimensions are independent: their jobs run side by side.
        run_concurrently([stage_members(dim) for dim in DIMENSIONS])
        facts = self.new_facts(rows)
        checks = {
            "null_id": F.col("transaction_id").isNull(),
            "amount_range": F.col("amount_spent").isNull(),
            "unresolved": F.greatest(*[F.col(d.fact_column).isNull() for d in DIMENSIONS]),
            "conflicts": F.col("rows_of_id") > 1,
        }
        self._write_staged(FACT_TABLE, facts, checks)
        self.staged = True

    def _write_staged(self, table: str, rows: DataFrame, checks: dict[str, Column]) -> None:
        """Write a staged table and count, on the way, its rows and those that fail a check."""
        seen = Observation()
        apart = ["delivery"] if self.apart else []
        if apart:
            rows = rows.hint("rebalance", *apart)
        failing = [F.count(F.when(fails, True)).alias(name) for name, fails in checks.items()]
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *failing).select(*GOLD_SCHEMAS[table].names, *apart)
        counted.write.mode("overwrite").partitionBy(*apart).parquet(self.staged_folder(table))
        # Spark counts nothing if it finds beforehand that there are no rows.
        if not seen.get and not self.staged_table(table).isEmpty():
            raise RuntimeError(f"the staged rows of {table} were not checked")
        self._counts[table] = {"rows": 0, **dict.fromkeys(checks, 0), **seen.get}

    def new_facts(self, rows: DataFrame) -> DataFrame:
        """Fact rows not stored yet, with their members' ids and the number of rows that share
        their transaction id (``rows_of_id``); the new members are staged.

        Only the date dimension grows with the fact. The others are looked up first, without a
        shuffle, so that only ids, dates and amounts are moved: once by transaction id, to
        leave out what is stored or alike, and once by date, for what is left."""
        several = [c for c in rows.columns if c == "delivery"]

        def with_ids(found: DataFrame, dim: Dimension) -> DataFrame:
            stored = self.warehouse.table(dim.table)
            if dim.grows_with_fact:
                stored = with_keys_of(stored, rows, dim.natural_key)
            return lookup_ids(found, stored.unionByName(self.staged_table(dim.table).select(*dim.columns)), dim)

        resolved = reduce(with_ids, [d for d in DIMENSIONS if d is not DIM_DATE], rows)
        columns = [*(c for c in FACT_COLUMNS if c != DIM_DATE.fact_column), *DIM_DATE.natural_key, *several]
        # Only the stored ids that come again, by plain equality: they lie where the next join needs them.
        stored_ids = self.warehouse.table(FACT_TABLE).select("transaction_id").join(rows.select("transaction_id"), "transaction_id", "left_semi")
        # Alike rows go first: an anti join right after the lookups would be done before them, on rows with all texts.
        by_id = resolved.select(*columns).repartition("transaction_id").distinct()
        facts = by_id.join(stored_ids, "transaction_id", "left_anti").select(*columns)
        same_id = Window.partitionBy("transaction_id")
        if several:
            facts = facts.withColumn("first", F.min("delivery").over(same_id)).where("delivery = first")
        facts = facts.withColumn("rows_of_id", F.count(F.lit(1)).over(same_id))
        return with_ids(facts, DIM_DATE).select(*FACT_COLUMNS, *several, "rows_of_id")

    def violations(self) -> list[str]:
        """Constraint violations of the staged rows (empty when the load is valid)."""
        facts = self._counts[FACT_TABLE]
        out = []
        if facts["null_id"]:
            out.append(f"{facts['null_id']} fact rows without transaction_id")
        if facts["amount_range"]:
            out.append(f"{facts['amount_range']} amounts of {AMOUNT_LIMIT} or more in absolute value")
        if facts["unresolved"]:
            out.append(f"{facts['unresolved']} fact rows with an unresolved reference")
        if facts["conflicts"]:
            repeated = self.staged_table(FACT_TABLE).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            sample = [r["transaction_id"] for r in repeated.limit(5).collect()]
            out.append(f"transaction ids with two different fact rows, e.g. {sample}")
        for table, column, width in TEXT_WIDTHS:
            if self._counts[table][column]:
                out.append(f"{self._counts[table][column]} {table}.{column} values longer than {width}")
        return out

    def validate(self) -> None:
        if not self.staged:
            self.stage()
        problems = self.violations()
        if problems:
            raise LoadRejected("gold load rejected: " + "; ".join(problems))

    def _has_rows(self, table: str) -> bool:
        return self._counts[table]["rows"] > 0

    def append_dimensions(self, tables=None) -> None:
        chosen = [
            d.table for d in DIMENSIONS if (tables is None or d.table in tables) and self._has_rows(d.table)
        ]
        run_concurrently(
            [lambda t=t: self.warehouse.append(t, self.staged_table(t)) for t in chosen]
        )

    def append_fact(self) -> None:
        if self._has_rows(FACT_TABLE):
            self.warehouse.append(FACT_TABLE, self.staged_table(FACT_TABLE))

    def rows_added(self) -> dict[str, int]:
        """Rows this load adds (or added) per table."""
        return {name: self._counts[name]["rows"] for name in GOLD_TABLES}

    def added_folders(self) -> dict[str, str]:
        """The folders with the rows that this load adds, by table."""
        return {name: self.staged_folder(name) for name in GOLD_TABLES if self._has_rows(name)}

    def run(self) -> "GoldLoad":
        """Stage, validate, append members then facts (tables with nothing
        new are not written)."""
        self.validate()
        self.append_dimensions()
        self.append_fact()
        log.info("gold load appended staged rows from %s", self.stage_root)
        return self


def staged_in_order(
    warehouse: Warehouse, deliveries: list, silver_of: Callable[[list], DataFrame], apart: bool = False
) -> Iterator[tuple[list, GoldLoad]]:
    """Validated loads of ``deliveries``, and which of them each load has; it must be appended
    before the next is asked for.

    It is one load if all are valid. Else they are halved until the first delivery that fails
    stands alone: those before it are loaded, and its failure is raised."""
    if not deliveries:
        return
    try:
        load = GoldLoad(warehouse, silver_of(deliveries), apart)
        load.validate()
    except Exception as failure:
        if len(deliveries) == 1:
            raise
        log.warning("%d deliveries can't be loaded together: %s", len(deliveries), failure)
        half = len(deliveries) // 2
        yield from staged_in_order(warehouse, deliveries[:half], silver_of, apart)
        yield from staged_in_order(warehouse, deliveries[half:], silver_of, apart)
    else:
        yield deliveries, load


def load(warehouse: Warehouse, silver: DataFrame) -> dict[str, int]:
    """Insert-only load of ``silver`` into ``warehouse``; returns rows added per table."""
    return GoldLoad(warehouse, silver).run().rows_added()


def constraint_report(star: Star) -> DataFrame:
    """Violating rows per (table, rule) of the star's declared constraints,
    zero counts included. Nulls never violate uniqueness, reference or width
    rules.

    Per table, the null-id and text-width counts come from one aggregate. Each of
    the fact's references is counted per value, and those counts (not fact rows)
    are anti-joined with the dimension's ids."""
    tables = {name: star.table(name) for name in GOLD_TABLES}
    id_of = {d.table: d.id_column for d in DIMENSIONS}
    id_of[FACT_TABLE] = "transaction_id"
    widths = {}
    for table, column, width in TEXT_WIDTHS:
        widths.setdefault(table, []).append((column, width))

    def rows_of(table: str, counts: DataFrame) -> DataFrame:
        """(table_name, rule, violations) rows from a one-row aggregate whose
        columns are named by rule."""
        return counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations")) for c in counts.columns])
            ).alias("r")
        ).select(F.lit(table).alias("table_name"), "r.rule", "r.violations")

    def shared(df: DataFrame, column: str, rule: str) -> DataFrame:
        groups = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return groups.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias(rule))

    parts = []
    for name in GOLD_TABLES:
        df, pk = tables[name], id_of[name]
        checks = [F.count_if(F.col(pk).isNull()).alias("pk_null")]
        if name == FACT_TABLE:
            checks.append(F.count_if(F.abs(F.col("amount_spent")) >= F.lit(AMOUNT_LIMIT)).alias("amount_range"))
        checks += [F.count_if(F.length(c) > w).alias(f"length_{c}") for c, w in widths.get(name, [])]
        parts.append(rows_of(name, df.agg(*checks)))
        parts.append(rows_of(name, shared(df, pk, "pk_duplicate")))
    for dim in (DIM_DATE, DIM_LOCATION, DIM_PAYMENT, DIM_SEGMENT):
        parts.append(rows_of(dim.table, shared(tables[dim.table], dim.natural_key[0], "unique_natural_key")))
    for dim in DIMENSIONS:
        c = dim.fact_column
        values = tables[FACT_TABLE].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        ids = tables[dim.table].select(F.col(dim.id_column).alias(c))
        dangling = values.join(ids, c, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(f"fk_{c}"))
        parts.append(rows_of(FACT_TABLE, dangling))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def orphan_references(star: Star) -> DataFrame:
    """Fact references (non-null) that point to no dimension row."""
    parts = []
    for dim in DIMENSIONS:
        refs = star.fact.where(F.col(dim.fact_column).isNotNull()).select(
            "transaction_id", F.col(dim.fact_column).alias("value")
        )
        ids = star.dimension(dim.table).select(F.col(dim.id_column).alias("value"))
        parts.append(
            refs.join(ids, "value", "left_anti").select(
                "transaction_id", F.lit(dim.fact_column).alias("column_name"), "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unreferenced_members(star: Star) -> DataFrame:
    """Dimension members that no fact row references."""
    parts = []
    for dim in DIMENSIONS:
        ids = star.dimension(dim.table).select(F.col(dim.id_column).alias("member_id"))
        used = star.fact.select(F.col(dim.fact_column).alias("member_id")).where("member_id is not null").distinct()
        parts.append(
            ids.join(used, "member_id", "left_anti").select(F.lit(dim.table).alias("dimension"), "member_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reloaded_transactions(rows: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Incoming fact rows whose id is already stored, with both amounts."""
    incoming = rows.select("transaction_id", F.col("amount_spent").alias("incoming_amount")).distinct()
    stored = stored_fact.select("transaction_id", F.col("amount_spent").alias("stored_amount"))
    joined = incoming.join(stored, "transaction_id", "inner")
    return joined.select(
        "transaction_id",
        "incoming_amount",
        "stored_amount",
        (F.col("incoming_amount") != F.col("stored_amount")).alias("changed"),
    )


def conflicting_ids(silver: DataFrame) -> DataFrame:
    """Transaction ids on two or more silver rows, and whether their fact rows
    still differ (which would reject a load)."""
    silver_counts = silver.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    repeated = silver_counts.where(F.col("silver_rows") > 1)
    fact_counts = fact_rows(silver).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = repeated.join(fact_counts, "transaction_id", "left")
    return joined.select(
        "transaction_id",
        "silver_rows",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        (F.col("fact_rows") > 1).alias("conflict"),
    )
