"""Table validation against declarative unique key, not-null, length and foreign key constraints.

Values that violate a unique or foreign key are found first, reading only the key columns. There
are usually few, so they are broadcast to avoid shuffling the table. Larger sets of violations use
a join that salts hot keys.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.operators.relational.skew import find_hot_keys, is_small, lookup_join
from talkmart.session import run_concurrently
from talkmart.sources.scratch import materialize

KEY, LENGTH, NOT_NULL, REFERENCE = KINDS = ("key", "length", "not_null", "reference")


@dataclass(frozen=True)
class Rule:
    """A constraint on one or more columns of a table. Nulls pass every kind except ``not_null``.

    * ``not_null``: no column is null.
    * ``length``: no value exceeds ``limit`` code points.
    * ``reference``: the columns are a foreign key to the ``referenced_columns`` of the table
      ``references``, defaulting to its leading columns.
    * ``key``: the columns are a unique key. Among duplicates, the row with the highest value in
      the table's first column passes. Only one row passes, even if it has exact copies.
    """

    table: str
    kind: str
    columns: Sequence[str]
    limit: int | None = None
    references: str | None = None
    referenced_columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS or isinstance(self.columns, str) or not self.columns:
            raise ValueError(
                f"{self} needs a list of columns and a kind out of {KINDS}."
            )
        if (self.kind == LENGTH) != (self.limit is not None):
            raise ValueError(f"{self}: a length rule, and no other, has a limit.")
        if (self.kind == REFERENCE) != (self.references is not None):
            raise ValueError(
                f"{self}: a reference rule, and no other, names another table."
            )
        if (ref_cols := self.referenced_columns) is None:
            return
        if (
            self.kind != REFERENCE
            or isinstance(ref_cols, str)
            or len(ref_cols) != len(self.columns)
        ):
            raise ValueError(
                f"{self}: only a reference has referenced columns, one per column."
            )

    @property
    def name(self) -> str:
        """The identifier used in violation reasons, such as ``key:video_id+deploy_id``."""
        return f"{self.kind}:{'+'.join(self.columns)}"

    def places_in(self, parent: DataFrame) -> list[int]:
        """Return the indices of the referenced columns in the parent table."""
        ref_cols = self.referenced_columns or parent.columns[: len(self.columns)]
        if len(ref_cols) < len(self.columns) or not set(ref_cols) <= set(
            parent.columns
        ):
            raise ValueError(
                f"{self.references} lacks columns that {self.name} refers to."
            )
        return [parent.columns.index(column) for column in ref_cols]


def parse_rules(lines: Iterable[str]) -> list[Rule]:
    """Parse rules from JSON lines, each an object with the fields of a :class:`Rule`."""
    return [Rule(**json.loads(line)) for line in lines if line.strip()]


def group_by_dependency_order(rules: Sequence[Rule]) -> list[list[str]]:
    """Topologically sort the tables that have rules into groups, with parent tables first."""
    parents = {rule.table: [] for rule in rules}
    for rule in rules:
        if rule.references in parents:
            parents[rule.table].append(rule.references)
    sorter, groups = TopologicalSorter(parents), []
    try:
        sorter.prepare()
    except CycleError as error:
        raise ValueError(
            f"The references form a cycle: {', '.join(error.args[1])}."
        ) from error
    while sorter.is_active():
        groups.append(list(sorter.get_ready()))
        sorter.done(*groups[-1])
    return groups


def check_columns(
    df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame] | None = None
) -> None:
    """Raise ``ValueError`` if a rule refers to a missing column. Only schemas are inspected."""
    if missing := {column for rule in rules for column in rule.columns}.difference(
        df.columns
    ):
        raise ValueError(
            f"{rules[0].table} lacks the columns {', '.join(sorted(missing))}."
        )
    for rule in rules:
        if rule.references:
            rule.places_in(parents[rule.references])


def with_violation_reasons(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame] | None = None,
    output_col: str = "reasons",
) -> DataFrame:
    """Add a column with the sorted, comma-separated names of the rules each row violates, or ''.

    Every rule is evaluated on all rows, regardless of other violations. ``df`` is read several
    times, so it should be materialized. ``parents`` holds the referenced tables by name.
    """
    check_columns(df, rules, parents)
    # Positional aliases need no quoting and cannot collide with the helper columns.
    aliases = {column: f"_{i}" for i, column in enumerate(df.columns)}
    source = df.toDF(*aliases.values())
    checks = [
        _Check(rule, [aliases[column] for column in rule.columns], f"breaks_{i}")
        for i, rule in enumerate(sorted(rules, key=lambda rule: rule.name))
    ]

    flagged = source.withColumns(
        {c.flag: c.within_row() for c in checks if c.is_within_row}
    )
    cross_row_checks = [check for check in checks if not check.is_within_row]
    jobs = (
        partial(check.offending_values, source, parents) for check in cross_row_checks
    )
    results = run_concurrently(df.sparkSession, *jobs)
    for check, violations in zip(cross_row_checks, results, strict=True):
        flagged = check.mark(flagged, violations, source)
    flagged = _unflag_one_per_key(
        flagged, [check for check in checks if check.rule.kind == KEY]
    )

    violated_rules = F.array(
        *(F.when(F.col(check.flag), check.rule.name) for check in checks)
    )
    reasons = F.array_join(F.array_distinct(violated_rules.cast("array<string>")), ",")
    return flagged.select(*aliases.values(), reasons).toDF(*aliases, output_col)


@dataclass(frozen=True)
class _Check:
    """A rule bound to the aliased columns. The ``flag`` column is true for violating rows."""

    rule: Rule
    columns: list[str]
    flag: str

    @property
    def is_within_row(self) -> bool:
        return self.rule.kind in (NOT_NULL, LENGTH)

    def within_row(self) -> Column:
        if self.rule.kind == NOT_NULL:
            return _any(F.isnull(column) for column in self.columns)
        return _any(F.length(column) > self.rule.limit for column in self.columns)

    def offending_values(
        self, source: DataFrame, parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        has_null = _any(F.isnull(column) for column in self.columns)
        keys = source.filter(~has_null).groupBy(*self.columns).count()
        if self.rule.kind == KEY:
            keys = keys.filter(F.col("count") > 1)
        else:
            parent = parents[self.rule.references]
            aliased = parent.toDF(*(f"_{i}" for i in range(len(parent.columns))))
            parent_keys = aliased.select(
                *(f"_{i}" for i in self.rule.places_in(parent))
            )
            keys = keys.join(
                parent_keys.toDF(*self.columns).distinct(), self.columns, "left_anti"
            )
        return materialize(keys.select(*self.columns, F.lit(True).alias(self.flag)))

    def mark(
        self, df: DataFrame, violations: DataFrame, source: DataFrame
    ) -> DataFrame:
        if is_small(violations):
            return df.join(F.broadcast(violations), self.columns, "left")
        # Salt by input partition ID so that even identical rows are spread across tasks.
        tagged = df.withColumn("origin", F.spark_partition_id())
        hot = find_hot_keys(source, self.columns)
        return lookup_join(
            tagged, violations, self.columns, ["origin"], "left", hot
        ).drop("origin")


def _unflag_one_per_key(df: DataFrame, key_checks: Sequence[_Check]) -> DataFrame:
    """Clear the flag on one row per duplicate key. Only duplicates get a tie-breaking row ID."""
    if not key_checks:
        return df
    is_duplicate = _any(F.col(check.flag) for check in key_checks)
    row_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    row_id = F.monotonically_increasing_id().alias("serial")
    duplicates = resolved = materialize(
        df.filter(is_duplicate).select("*", row_hash, row_id)
    )
    for check in key_checks:
        max_row = F.max(F.struct("_0", "content", "serial")).alias("best")
        survivors = (
            duplicates.filter(F.col(check.flag)).groupBy(*check.columns).agg(max_row)
        )
        resolved = (
            resolved.join(
                survivors.selectExpr("best.serial", "true AS wins"), "serial", "left"
            )
            .withColumn(check.flag, F.col(check.flag) & F.isnull("wins"))
            .drop("wins")
        )
    return df.filter(~is_duplicate).unionByName(resolved.drop("content", "serial"))


def _any(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of ``conditions``, treating null as false."""
    return F.greatest(F.lit(False), *conditions)
