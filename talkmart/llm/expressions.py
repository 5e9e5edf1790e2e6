"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression inside a lambda for every element and reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def index_range(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    The offset doubles on each pass (Hillis-Steele). Appending to an accumulator would be quadratic.
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        passes = index_range(F.ceil(F.log2(F.size(items))).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort and merge overlapping or adjacent spans (structs of ``start`` and exclusive ``end``)."""

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def merge(ordered: Column, max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            in_bounds = i.between(1, F.size(ordered) - 1)
            return F.when(in_bounds, ordered[i]["start"] > max_ends[i - 1]).otherwise(
                True
            )

        starts = F.filter(ordered["start"], lambda _, i: has_gap_before(i))
        ends = F.filter(max_ends, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(starts, ends, make_span)

    return let(
        F.sort_array(
            F.transform(spans, lambda span: make_span(span["start"], span["end"]))
        ),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: merge(ordered, max_ends),
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge ``spans``, given as code point offsets, and replace each merged span in ``text``."""

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    def replace(merged_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            data = F.substring(utf32, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), data), "UTF-32")

        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, slice_text), replacement)

    return let(
        merge_spans(spans),
        lambda merged: F.when(
            F.size(merged) > 0,
            let(F.encode(text, "UTF-32"), lambda utf32: replace(merged, utf32)),
        ).otherwise(text),
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, recompute it for changed rows."""
    temp_col = get_unused_column_name(docs, "edited")
    updates = {"text": F.col(temp_col)}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col(temp_col) != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def document_key() -> Column:
    """Build a composite key shared only by duplicate rows, even when IDs are null or not unique.

    The key is never null, so it is safe as a join key. It sorts by ``doc_id``, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
