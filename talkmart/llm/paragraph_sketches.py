"""Document fingerprints from which the paragraphs that differ between two versions can be read.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the digests
of a text's paragraphs. Each digest is added to one cell in each of three rows. Subtracting two
tables cancels all shared paragraphs, however many there are. A cell that is left with one digest
reveals it; taking that out uncovers further cells, and so the difference is peeled off. If it is
too large for the table, both texts are sketched again with wider rows.

A paragraph is a line without its surrounding blanks, and a text is the set of its paragraphs. So
blank lines, order and repeats do not count, and a null text equals an empty one.

Everything is an expression over one row: there is no shuffle and no Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from talkmart.llm.expressions import index_range, let, null_to_empty

# Cells per row of a stored fingerprint. It reveals about a dozen differing paragraphs.
WIDTH = 8

_ROWS = 3
_GROWTH_FACTOR = 4
# The last of these attempts has more cells than the longest possible text has paragraphs.
_MAX_ATTEMPTS = 14
# A table that is not empty by then is nearly overloaded, and a wider one is quicker.
_PEELING_PASSES = 16

# The fields of a cell, with the hex digits that each takes in a fingerprint.
_CELL_DIGITS = {"count": 8, "digest": 16, "check": 8}
_CELL_LENGTH = sum(_CELL_DIGITS.values())
_CELLS_SCHEMA = "array<struct<count:bigint, digest:bigint, check:bigint>>"
_DIFFERENCE_SCHEMA = (
    "struct<removed:array<bigint>, added:array<bigint>, likeness:double>"
)


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs: the ``xxhash64`` of each."""
    paragraphs = F.regexp_extract_all(
        null_to_empty(text), F.lit(r"\S(?:[^\r\n]*\S)?"), 0
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def sketch(text: Column, width: int = WIDTH) -> Column:
    """A struct of the text's ``fingerprint``, in hex, and the paragraph ``digests`` behind it."""

    def hex_cell(cell: Column) -> Column:
        return F.concat(
            *(F.lpad(F.hex(cell[name]), n, "0") for name, n in _CELL_DIGITS.items())
        )

    def of_digests(digests: Column) -> Column:
        cells = F.transform(_build_table(digests, F.lit(width)), hex_cell)
        return F.struct(
            F.array_join(cells, "").alias("fingerprint"), digests.alias("digests")
        )

    return let(paragraph_digests(text), of_digests)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """As :func:`compare`, from two stored fingerprints of the same width alone.

    It is null where the difference is too large for that width or, rarely, where two paragraphs of
    it share all their cells.
    """
    return let(
        F.array(_parse_fingerprint(old), _parse_fingerprint(new)), _compute_difference
    )


def compare(old: Column, new: Column) -> Column:
    """How two results of :func:`sketch` differ, widening the tables until peeling succeeds.

    The struct has the sorted digests of the ``removed`` and ``added`` paragraphs, and ``likeness``:
    the shared paragraphs as a part of all. Two texts without paragraphs have likeness 1.
    """

    def reconcile(both: Column) -> Column:
        first_width = F.length(both[0]["fingerprint"]) / (_CELL_LENGTH * _ROWS)
        least_difference = F.abs(
            F.size(both[0]["digests"]) - F.size(both[1]["digests"])
        )

        def attempt(result: Column, number: Column) -> Column:
            width = (first_width * F.pow(_GROWTH_FACTOR, number)).cast("int")

            def table_of(version: Column) -> Column:
                wider = let(
                    width, lambda cells: _build_table(version["digests"], cells)
                )
                return F.when(
                    number == 0, _parse_fingerprint(version["fingerprint"])
                ).otherwise(wider)

            difference = let(F.transform(both, table_of), _compute_difference)
            return F.coalesce(
                result, F.when(width * _ROWS > least_difference, difference)
            )

        return F.aggregate(
            index_range(F.lit(_MAX_ATTEMPTS)),
            F.lit(None).cast(_DIFFERENCE_SCHEMA),
            attempt,
        )

    return let(F.array(old, new), reconcile)


def _make_cell(count: Column, digest: Column, check: Column) -> Column:
    fields = zip((count, digest, check), _CELL_DIGITS, strict=True)
    return F.struct(*(value.cast("bigint").alias(name) for value, name in fields))


def _compute_checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _combine_cells(one: Column, other: Column, sign: int) -> Column:
    return _make_cell(
        one["count"] + sign * other["count"],
        one["digest"].bitwiseXOR(other["digest"]),
        one["check"].bitwiseXOR(other["check"]),
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    return F.zip_with(table, other, lambda cell, part: _combine_cells(cell, part, -1))


def _entries(digests: Column, count: int) -> Column:
    return F.transform(
        digests,
        lambda digest: _make_cell(F.lit(count), digest, _compute_checksum(digest)),
    )


def _build_table(digests: Column, width: Column) -> Column:
    return let(_entries(digests, 1), lambda entries: _scatter_entries(entries, width))


def _scatter_entries(entries: Column, width: Column) -> Column:
    """The table that holds the entries, each a cell with one digest.

    Sorting brings a cell's entries together, so the work does not grow with cells times entries.
    What is sorted are numbers with the cell in the high half and the entry, from 1, in the low
    half. Each cell starts with a marker that has no entry, and one more marker ends the table.
    """

    def placements(entry: Column, index: Column) -> Column:
        cells = (
            row * width + F.pmod(F.xxhash64(entry["digest"], F.lit(row)), width)
            for row in range(_ROWS)
        )
        return F.array(*(F.shiftleft(cell, 32) + index + 1 for cell in cells))

    def entry_number(placement: Column) -> Column:
        return placement.bitwiseAND(0xFFFFFFFF).cast("int")

    def sums(placed: Column, starts: Column) -> Column:
        empty = _make_cell(F.lit(0), F.lit(0), F.lit(0))

        def add(total: Column, place: Column) -> Column:
            return _combine_cells(
                total, F.element_at(entries, entry_number(placed[place])), 1
            )

        def sum_of(cell: Column) -> Column:
            first = starts[cell] + 1
            last = starts[cell + 1] - 1
            total = F.aggregate(F.sequence(first, last), empty, add)
            return F.when(first <= last, total).otherwise(empty)

        return F.transform(F.sequence(F.lit(0), _ROWS * width - 1), sum_of)

    def marker_places(placed: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(placed) - 1)
        return F.filter(places, lambda place: entry_number(placed[place]) == 0)

    step = F.lit(1 << 32)
    markers = F.sequence(F.lit(0).cast("bigint"), step * _ROWS * width, step)
    return let(
        F.sort_array(F.concat(markers, F.flatten(F.transform(entries, placements)))),
        lambda placed: let(marker_places(placed), lambda starts: sums(placed, starts)),
    )


def _parse_fingerprint(fingerprint: Column) -> Column:
    def cell(digits: Column) -> Column:
        fields, start = [], 1
        for length in _CELL_DIGITS.values():
            fields.append(F.conv(F.substring(digits, start, length), 16, -10))
            start += length
        return _make_cell(*fields)

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(f".{{{_CELL_LENGTH}}}"), 0), cell
    )


def _peel_table(table: Column) -> Column:
    """The entries of a subtracted table, each counting 1 or -1; null if some stay hidden."""

    def alone_in_a_cell(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["check"] == _compute_checksum(cell["digest"])
            )

        return _entries(F.array_distinct(F.filter(cells, is_pure)["digest"]), count)

    def state(cells: Column, found: Column, advances: Column) -> Column:
        return F.struct(
            cells.alias("cells"), found.alias("found"), advances.alias("advances")
        )

    def peel(now: Column, _pass: Column) -> Column:
        cells = now["cells"]

        def without(exposed: Column) -> Column:
            advances = F.size(exposed) > 0
            width = (F.size(cells) / _ROWS).cast("int")
            rest = F.when(
                advances, _subtract_tables(cells, _scatter_entries(exposed, width))
            ).otherwise(cells)
            return state(rest, F.concat(now["found"], exposed), advances)

        pure = F.concat(alone_in_a_cell(cells, 1), alone_in_a_cell(cells, -1))
        return F.when(now["advances"], let(pure, without)).otherwise(now)

    def if_emptied(last: Column) -> Column:
        empty = _make_cell(F.lit(0), F.lit(0), F.lit(0))
        return F.when(
            F.forall(last["cells"], lambda cell: cell == empty), last["found"]
        )

    first = state(table, F.array().cast(_CELLS_SCHEMA), F.lit(True))
    return F.aggregate(index_range(F.lit(_PEELING_PASSES)), first, peel, if_emptied)


def _compute_difference(tables: Column) -> Column:
    old, new = tables[0], tables[1]

    def summary(entries: Column) -> Column:
        def digests(count: int) -> Column:
            return F.sort_array(
                F.filter(entries, lambda one: one["count"] == count)["digest"]
            )

        counts = F.concat(old["count"], new["count"])
        paragraphs = (
            F.aggregate(counts, F.lit(0.0), lambda total, count: total + count) / _ROWS
        )
        likeness = F.try_divide(
            paragraphs - F.size(entries), paragraphs + F.size(entries)
        )
        result = F.struct(
            digests(1).alias("removed"),
            digests(-1).alias("added"),
            F.coalesce(likeness, F.lit(1.0)).alias("likeness"),
        )
        return F.when(entries.isNotNull(), result)

    return let(_peel_table(_subtract_tables(old, new)), summary)
