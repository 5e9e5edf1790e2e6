"""Validate tables against database-style constraints and split accepted from rejected rows."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.operators.relational.constraints import (
    KEY,
    LENGTH,
    NOT_NULL,
    REFERENCE,
    Rule,
    check_columns,
    group_by_dependency_order,
    parse_rules,
    with_violation_reasons,
)
from talkmart.schemas import (
    CATEGORIES,
    COMMENTS,
    DEPLOYS,
    FACTS,
    MAX_LENGTHS,
    RAW_METADATA,
    STAR_SCHEMA,
    VIDEOS,
    Table,
)
from talkmart.session import run_concurrently
from talkmart.sources import files
from talkmart.sources.scratch import scratch_dir, scratch_scope
from talkmart.sources.tables import literal_table, read_table, table_path, write_table

log = logging.getLogger(__name__)

CONSTRAINT_REPORT = Table(
    "constraint_report", ("table_name string", "accepted bigint", "rejected bigint")
)

DEFAULT_RULES = (
    Rule(RAW_METADATA.name, NOT_NULL, ["title"]),
    Rule(RAW_METADATA.name, NOT_NULL, ["published_at"]),
    Rule(RAW_METADATA.name, LENGTH, ["title"], limit=MAX_LENGTHS["title"]),
    Rule(RAW_METADATA.name, LENGTH, ["duration"], limit=MAX_LENGTHS["duration"]),
    Rule(RAW_METADATA.name, REFERENCE, ["category_id"], references=CATEGORIES.name),
    Rule(FACTS.name, KEY, ["video_id", "deploy_id"]),
    Rule(FACTS.name, REFERENCE, ["video_id"], references=VIDEOS.name),
    Rule(FACTS.name, REFERENCE, ["deploy_id"], references=DEPLOYS.name),
    Rule(FACTS.name, REFERENCE, ["category_id"], references=CATEGORIES.name),
    Rule(COMMENTS.name, KEY, ["comment_id"]),
    Rule(COMMENTS.name, NOT_NULL, ["text"]),
    Rule(COMMENTS.name, LENGTH, ["text"], limit=1000),
    Rule(COMMENTS.name, REFERENCE, ["video_id"], references=VIDEOS.name),
)

_TABLES_BY_NAME = {
    table.name: table for table in (*STAR_SCHEMA, RAW_METADATA, COMMENTS)
}


def enforce_constraints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_path: str | None = None,
    cascade: bool = False,
) -> DataFrame:
    """Split tables into accepted and rejected rows by key, not-null, length and foreign key rules.

    ``rules_path`` is a JSON Lines file of rules for any Parquet tables in ``data_dir``, such as
    ``{"table": "comments", "kind": "length", "columns": ["text"], "limit": 1000}``. The default
    rules cover the raw metadata, facts and comments. Accepted rows are written under the original
    table name, rejected rows with their ``reasons`` to ``rejected_<name>``, and both counts to
    ``constraint_report``. Returns each row's validation result, keyed by its first column.

    By default, a foreign key may match any input row. With ``cascade`` it must match an accepted
    row, which preserves referential integrity across the output tables, and circular references
    are not allowed. Invalid rules fail the job before anything is written.
    """
    out_dir = out_dir or scratch_dir(spark, "constraints")
    rules = (
        parse_rules(files.read_lines(spark, rules_path))
        if rules_path
        else DEFAULT_RULES
    )
    if not rules:
        raise ValueError(f"{rules_path} is missing or holds no rule.")
    rules_by_table = {
        rule.table: [r for r in rules if r.table == rule.table] for rule in rules
    }
    required_tables = {
        *rules_by_table,
        *(rule.references for rule in rules if rule.references),
    }
    tables = {
        name: _read_input_table(spark, data_dir, name) for name in required_tables
    }
    for name, table_rules in rules_by_table.items():
        check_columns(tables[name], table_rules, tables)

    names, results = [], []
    for group in (
        group_by_dependency_order(rules) if cascade else [list(rules_by_table)]
    ):
        with scratch_scope(spark):
            tasks = (
                partial(
                    _validate_and_write, tables, name, rules_by_table[name], out_dir
                )
                for name in group
            )
            accepted, group_results = zip(*run_concurrently(spark, *tasks), strict=True)
        tables.update(zip(group, accepted, strict=True))
        names += group
        results += group_results

    counts = F.count_if("accepted"), F.count_if(~F.col("accepted"))
    report = [
        (n, *df.agg(*counts).first()) for n, df in zip(names, results, strict=True)
    ]
    log.info("Rows accepted and rejected per table: %s", report)
    write_table(
        literal_table(spark, CONSTRAINT_REPORT, report), out_dir, CONSTRAINT_REPORT
    )
    if len({df.schema["row_key"].dataType for df in results}) > 1:
        string_key = F.col("row_key").cast("string")
        results = [df.withColumn("row_key", string_key) for df in results]
    return reduce(DataFrame.union, results)


def _read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in _TABLES_BY_NAME:
        return read_table(spark, data_dir, _TABLES_BY_NAME[name])
    return spark.read.parquet(table_path(data_dir, name))


def _validate_and_write(
    tables: Mapping[str, DataFrame], name: str, rules: Sequence[Rule], out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate one table and write its accepted and rejected rows.

    Returns the accepted rows and every row's validation result, read back from the written output.
    """
    df, spark, reasons_col = tables[name], tables[name].sparkSession, "reasons"
    while reasons_col in map(str.lower, df.columns):
        reasons_col += "_"
    validated = with_violation_reasons(df, rules, tables, reasons_col)
    is_accepted = F.col(reasons_col) == ""

    def write_output(output_df: DataFrame, output_name: str) -> DataFrame:
        if output_name in _TABLES_BY_NAME:
            return write_table(output_df, out_dir, _TABLES_BY_NAME[output_name])
        output_df.write.parquet(table_path(out_dir, output_name))
        return spark.read.schema(output_df.schema).parquet(
            table_path(out_dir, output_name)
        )

    accepted, rejected = run_concurrently(
        spark,
        lambda: write_output(validated.filter(is_accepted).drop(reasons_col), name),
        lambda: write_output(validated.filter(~is_accepted), f"rejected_{name}"),
    )
    all_rows = accepted.withColumn(reasons_col, F.lit("")).union(rejected)
    return accepted, all_rows.select(
        F.lit(name).alias("table_name"),
        F.col(f"`{df.columns[0].replace('`', '``')}`").alias("row_key"),
        F.col(reasons_col).alias("reasons"),
        is_accepted.alias("accepted"),
    )
