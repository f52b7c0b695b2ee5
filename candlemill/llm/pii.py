"""Detect PII in text using regex matching, checksum validation and context-based scoring.

All logic uses row-level built-in expressions, so the scan needs no Python UDFs or shuffles.
Patterns are possessive and match only at the start of a run, which keeps matching time linear.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import let
from candlemill.llm.corpus import text_or_empty
from candlemill.llm.spans import find_match_spans, with_context

_SUPPORT, _DOUBT = 0.35, 0.25
# Context words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|test|version|order|invoice|serial|isbn|tracking"
)
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


def _digit_sum(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over the digits, indexed from 0 at the right."""
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    return F.aggregate(F.transform(digits, term_fn), F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(value, weight_digit) % 10 == 0


def passes_routing_check(value: Column) -> Column:
    """Check whether the digits pass the US bank (ABA) routing number checksum."""
    return (
        _digit_sum(value, lambda digit, pos: digit * F.lit([1, 7, 3])[pos % 3]) % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether an uppercase alphanumeric value passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.when(
        _has_digit_count(value, min_digits, max_digits), passes_luhn(value)
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


def _number_pattern(first_char: str, rest: str) -> str:
    """Build a regex for a standalone number from patterns for its first character and the rest."""
    return rf"{first_char}(?<![\w+].)(?<![0-9)][ .-].){rest}(?![ .-]?[0-9]|\w)"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        kind: Name of the PII type.
        pattern: Regex that finds candidate spans.
        confirm: Validates a candidate value; invalid candidates are dropped.
        score: Base confidence for a valid value, before context adjustments.
        context: Regex alternation of context words that raise the score.
        sign: A character every match contains, used as a prefilter. None means any digit.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    sign: str | None = None


_CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

# These formats are distinctive enough that negative context never lowers their score below 0.5.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.9,
        "mail|email|contact|write|courriel|correo",
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.75,
        "ip|address|host|client|server|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(14, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 10, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
        sign="+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        _number_pattern("[0-9]", "[0-9]{2}-[0-9]{2}-[0-9]{4}"),
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        _number_pattern("[0-9]", "[0-9]{8}"),
        passes_routing_check,
        0.3,
        "routing|aba|transit",
    ),
    Recognizer(
        "short_card",
        _number_pattern("[0-9]", "(?:[ -]?[0-9]){11,12}"),
        _make_card_validator(12, 13),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        _number_pattern(
            "[0-9(]", r"(?:(?<=\()[0-9]{2,4}\)|(?<!\()[0-9]{2,4})(?:[ .-][0-9]{3,4}){2}"
        ),
        lambda value: _has_digit_count(value, 9, 11),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def with_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: tuple[Recognizer, ...] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``personal_data`` column of (``start``, ``end``, ``kind``, ``score``) PII spans.

    Spans are sorted by start, then by recognizer order, and spans of different kinds may overlap.
    Null and empty texts have no spans. Every row is scanned in full, including duplicates. An
    existing ``personal_data`` column is overwritten. Empty input produces empty output.
    """
    text = text_or_empty()

    def find_all_spans(has_digit: Column) -> Column:
        return F.concat(
            *(
                _find_scored_spans(text, has_digit, *entry)
                for entry in enumerate(recognizers)
            )
        )

    matches = F.filter(
        let(text.rlike("[0-9]"), find_all_spans), lambda s: s["score"] >= min_score
    )
    spans = F.transform(F.sort_array(matches), lambda span: span.dropFields("order"))
    return docs.withColumn("personal_data", spans)


def _find_scored_spans(
    text: Column, has_digit: Column, order: int, recognizer: Recognizer
) -> Column:
    def score_match(match: Column) -> Column:
        def context_contains(words: str) -> Column:
            return match["context"].rlike(rf"(?iU)\b(?:{words})s?\b").cast("int")

        adjustment = _SUPPORT * context_contains(
            recognizer.context
        ) - _DOUBT * context_contains(_NEGATIVE_CONTEXT_WORDS)
        return F.struct(
            match["start"].alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2).alias(
                "score"
            ),
        )

    may_match = has_digit if recognizer.sign is None else text.contains(recognizer.sign)
    candidates = find_match_spans(text, recognizer.pattern, may_match)
    valid_matches = F.filter(
        candidates, lambda match: recognizer.confirm(match["value"])
    )
    return F.transform(with_context(text, valid_matches), score_match)
