"""Detect and redact PII using only native Spark expressions, with no shuffles or Python UDFs.

A regex finds candidate spans, a validator such as Luhn or mod-97 checks them, and context words raise or lower their
score. The patterns run in linear time and constant stack space, even on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.arrays import let, prefix_scan
from dealdesk.llm.frames import text_of

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
CONTEXT_CHARS = 40

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "sku",
    "isbn",
    "ean",
    "tracking",
    "version",
    "commit",
    "checksum",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A ``pattern`` match that passes the ``confirm`` validator gets the base ``score``, plus a bonus if a context word
    from ``cues`` is nearby. ``hint`` is a cheap prefilter regex that every match contains; texts without it are skipped.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), 0)


def digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Return a validator that accepts matches with ``min_digits`` to ``max_digits`` digits, inclusive."""
    return lambda match: F.regexp_count(match, F.lit("[0-9]")).between(
        min_digits, max_digits
    )


def luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks the digit count and the Luhn checksum."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def validate(match: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(_extract_digits(match)), apply_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return digit_count_validator(min_digits, max_digits)(match) & (
            checksum % 10 == 0
        )

    return validate


def mod_97(match: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(match, "^(.{4})(.*)$", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.size(rotated).between(15, 34) & (
        F.aggregate(rotated, F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _looks_random(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & (F.regexp_count(match, F.lit("[0-9]+")) >= 3)


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# These formats are distinctive enough that negative context never drops their score below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        cues=("email", "mail", "contact", "kontakt", "courriel", "correo"),
    ),
    Recognizer(
        kind="ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        cues=("ip", "ipv4", "address", "host", "client", "server"),
        confirm=_has_valid_octets,
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_CONTEXT_WORDS,
        luhn_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        digit_count_validator(8, 15),
    ),
)

# Except for IBANs, these need a nearby context word to reach MIN_SCORE.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        hint="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        score=0.6,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirm=mod_97,
    ),
    Recognizer(
        "short_card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        _CARD_CONTEXT_WORDS,
        luhn_validator(13, 15),
    ),
    Recognizer(
        kind="local_phone",
        hint="[0-9]",
        pattern=r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)(?:[ ().-]{0,2}[0-9])++",
        score=0.3,
        cues=_PHONE_CONTEXT_WORDS,
        confirm=digit_count_validator(7, 12),
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        cues=("ssn", "social", "security", "taxpayer"),
        confirm=_is_valid_ssn,
    ),
    Recognizer(
        kind="credential",
        hint="[0-9]",
        pattern=r"(?<![\w-])[\w-]{20,}+",
        score=0.3,
        cues=("token", "key", "apikey", "secret", "password", "bearer"),
        confirm=_looks_random,
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def _find_candidates(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's matches and the text around them (``gaps``), or null if no match passes validation."""

    def build_match_struct(match: Column) -> Column:
        is_valid = recognizer.confirm(match) if recognizer.confirm else F.lit(True)
        return F.struct(F.length(match).alias("length"), is_valid.alias("confirmed"))

    def build_candidates(matches: Column) -> Column:
        fields = {
            "kind": F.lit(recognizer.kind),
            "score": F.lit(recognizer.score),
            "cues": F.split(F.lit(" ".join(recognizer.cues)), " "),
            "matches": matches,
            "gaps": F.split(text, recognizer.pattern),
        }
        candidates = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(F.array_contains(matches["confirmed"], True), candidates)

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_match_struct
    )
    return F.when(text.rlike(recognizer.hint), let(matches, build_candidates))


def _score_spans(found: Column) -> Column:
    """Convert candidate matches to scored spans.

    Offsets are cumulative sums of gap and match lengths. The context is the nearest ``CONTEXT_CHARS`` characters of
    the gap on each side of a match.
    """
    matches, gaps = found["matches"], found["gaps"]

    def adjust_score(words: Column) -> Column:
        has_cue = F.arrays_overlap(words, found["cues"]).cast("int")
        has_negative_cue = F.arrays_overlap(
            words, F.lit(list(NEGATIVE_CONTEXT_WORDS))
        ).cast("int")
        return F.round(
            F.least(
                found["score"]
                + CONTEXT_BONUS * has_cue
                - NEGATIVE_CONTEXT_PENALTY * has_negative_cue,
                F.lit(1.0),
            ),
            6,
        )

    def build_span(end: Column, index: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(gaps[index], F.lit(CONTEXT_CHARS)),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
        )
        score = let(
            F.regexp_extract_all(F.lower(context), F.lit(r"[\p{L}0-9]+"), 0),
            adjust_score,
        )
        return F.struct(
            found["kind"].alias("kind"),
            (end - matches[index]["length"]).alias("start"),
            end.alias("end"),
            F.when(matches[index]["confirmed"], score).alias("score"),
        )

    offset_deltas = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + match["length"]
    )
    return F.transform(
        prefix_scan(offset_deltas, lambda left, right: left + right), build_span
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = F.array_compact(
        F.array(*(_find_candidates(text, recognizer) for recognizer in recognizers))
    )
    return F.filter(
        F.flatten(F.transform(candidates, _score_spans)),
        lambda span: span["score"] >= min_score,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder.

    Slices in UTF-32 for constant-time indexing; with UTF-8, each slice would rescan the text from the start.
    """

    def build_redacted_text(bindings: Column) -> Column:
        def slice_utf32(start: Column, end: Column) -> Column:
            return F.substring(bindings["wide"], 4 * start + 1, 4 * (end - start))

        def decode_utf32(encoded: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any that is part of the text.
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), encoded), "UTF-32"
            )

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(bindings["reach"], index - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    decode_utf32(slice_utf32(prev_end, span["start"])), placeholder
                ),
            )

        suffix = decode_utf32(
            slice_utf32(F.array_max(bindings["reach"]), F.length(text))
        )
        return F.concat_ws("", F.transform(bindings["spans"], redact_segment), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest).alias("reach")
        return let(
            F.struct(
                sorted_spans.alias("spans"),
                max_ends,
                F.encode(text, "UTF-32").alias("wide"),
            ),
            build_redacted_text,
        )

    sorted_spans = F.array_sort(
        spans,
        lambda a, b: F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        let(sorted_spans, redact_sorted_spans)
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the ``pii`` column with the spans in ``text`` that score at least ``min_score``.

    Each span has a ``kind``, a ``score``, and ``start`` and ``end`` offsets in code points (end exclusive). Spans are
    ordered by recognizer, then start. Spans of one kind are the leftmost non-overlapping matches, and a match that
    fails validation is not rescanned. Spans of different kinds may overlap. Null and empty texts have no spans. Rows
    are processed independently, so duplicates and empty input need no special handling.
    """
    return docs.withColumn(
        "pii",
        let(text_of("text"), lambda text: _find_spans(text, recognizers, min_score)),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest in case of a tie).
    Null text stays null, and all rows and other columns are preserved.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_spans(text, recognizers, min_score),
            lambda spans: _redact_spans(text, spans),
        )

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), let(text_of("text"), redact))
    )
