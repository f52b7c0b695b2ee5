"""Finding and replacing spans of text with built-in expressions, within each row.

Places are code points from 0, and an end is exclusive.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.columns import let

CONTEXT_CHARS = 40
# Spans are items of one list if no more than this stands between them.
_MAX_LIST_GAP = len(", and ")


def find_match_spans(
    text: Column, pattern: str, only_if: Column | None = None
) -> Column:
    """The leftmost, non-overlapping matches of a pattern that cannot match nothing.

    Each has ``start``, ``end`` and its ``value``. The text is split by the same pattern, and the
    lengths of gaps and matches add up to the places; that stays fast however many matches there
    are. ``only_if`` is a cheap test that all matching texts pass.
    """

    def located(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda value, i: F.length(gaps[i]) + F.length(value))
        return F.transform(
            prefix_scan(steps),
            lambda end, i: F.struct(
                (end - F.length(found[i])).alias("start"),
                end.alias("end"),
                found[i].alias("value"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    spans = let(
        values if only_if is None else F.when(only_if, values),
        lambda found: F.when(
            F.array_size(found) > 0,
            let(F.split(text, pattern), lambda gaps: located(found, gaps)),
        ),
    )
    return F.coalesce(spans, F.array())


def with_context(text: Column, spans: Column) -> Column:
    """Give sorted spans a ``context``: the text on both sides, and before the list they are in."""

    def described(found: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def before(place: Column) -> Column:
            return between(F.greatest(place - CONTEXT_CHARS, F.lit(0)), place)

        def opening(span: Column, i: Column) -> Column:
            goes_on = span["start"] - F.get(found, i - 1)["end"] <= _MAX_LIST_GAP
            return F.when(goes_on, 0).otherwise(span["start"])

        def one(span: Column, list_start: Column) -> Column:
            after = between(span["end"], span["end"] + CONTEXT_CHARS)
            sides = F.concat_ws("\n", before(list_start), before(span["start"]), after)
            return span.withField("context", sides)

        return F.zip_with(
            found, prefix_scan(F.transform(found, opening), F.greatest), one
        )

    def of_all(found: Column) -> Column:
        # With four bytes to every character, a place is reached without walking up to it.
        wide = F.when(F.size(found) > 0, F.encode(text, "UTF-32"))
        return let(wide, lambda encoded: described(found, encoded))

    return let(spans, of_all)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Running totals (or maxima) of non-negative integers, in logarithmically many passes."""

    def widen(totals: Column, exponent: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - back), F.lit(0))
            ),
        )

    def passes(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(passes(array), array, widen))


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by ``start``, with ``[KIND]``; overlapping ones share the first tag."""

    def rebuilt(chars: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def up_to(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_apart = span["start"] >= covered[i]
            return F.when(is_apart, F.concat(between(covered[i], span["start"]), tag))

        tail = between(F.element_at(covered, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), tail)

    reached = prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)
    changed = let(
        F.split(text, ""), lambda chars: let(reached, lambda c: rebuilt(chars, c))
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def span_summary(spans: Column, counted_kinds: Sequence[str]) -> list[Column]:
    """``n_<kind>`` and ``base_sha256`` for some kinds, and all ``spans`` as ``kind:start:end``."""

    def listed(some: Column) -> Column:
        each = F.transform(
            some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(each, ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(listed(of_kind(*counted_kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
