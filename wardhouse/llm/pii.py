"""Detect and redact PII using built-in Spark functions, without a shuffle.

For each PII type, a regex finds non-overlapping candidate spans from left to right. A validator
accepts or rejects each candidate, using a checksum where the type has one. Nearby context words
then raise or lower its score. Emails, IP addresses, full card numbers, international phone numbers
and IBANs meet the default threshold in any context; shorter numbers need a context word nearby.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from wardhouse.llm.expressions import split_into_blocks, let, prefix_scan

THRESHOLD = 0.5

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_RAISE, _LOWER = 0.3, 0.25
_NEGATIVE_CONTEXT_WORDS = (
    "build|example|invoice|isbn|order|sample|serial|sku|test|tracking|version"
)
_CARD_CONTEXT_WORDS = (
    "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa"
)
_PHONE_CONTEXT_WORDS = (
    "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    Every match of ``pattern`` must contain an ``@`` or a digit; texts with neither are skipped, as
    are texts without ``marker``. ``score`` is the base score of a valid match, before adjusting for
    nearby ``context`` words.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    marker: str = ""


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""

    def compute_checksum(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            value = substr(digits, -position, lit(1)).cast("int") * (2 - position % 2)
            return acc + when(value > 9, value - 9).otherwise(value)

        return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)

    return let(_extract_digits(number), compute_checksum) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN passes the ISO 7064 MOD 97-10 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("[^ ]"), 0), lit(0), update_remainder)
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(address, r"\."), lambda octet: octet.rlike(octet_pattern))


def _digit_sequence_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for a complete digit run, allowing single spaces or hyphens as separators."""
    return rf"[0-9](?<![0-9][ -]?.)(?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}+(?![ -]?[0-9])"


# Lookbehinds and possessive quantifiers keep matching time linear in the length of the text.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "contact|correo|courriel|e-?mail|mailto|write",
        marker="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        0.8,
        "address|client|host|ip|server",
    ),
    Recogniser(
        "card", _digit_sequence_pattern(16, 19), passes_luhn, 0.85, _CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(8, 15),
        0.8,
        _PHONE_CONTEXT_WORDS,
        marker="+",
    ),
    Recogniser(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod97,
        0.9,
        "account|bank|compte|cuenta|iban|konto",
    ),
    Recogniser(
        "short_card",
        _digit_sequence_pattern(13, 15),
        passes_luhn,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![0-9A-Za-z+(].)(?<![0-9][ .-].)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9A-Za-z-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        0.35,
        "social security|ssn",
        marker="-",
    ),
)


def detect_pii(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` scoring at least ``threshold`` in each full ``text``.

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind`` and
    ``score``. Spans are ordered by recogniser, then by start, and different kinds may overlap. Null
    and empty texts have no spans. Rows are scanned independently, including duplicates and null
    ids. Other columns are ignored, and empty input produces no rows.
    """
    return documents.select(
        "doc_id", _detect_spans(threshold, recognisers).alias("spans")
    )


def redact_pii(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``<EMAIL>``.

    All rows and columns are kept. Overlapping spans are merged and take the first span's label.
    Null texts and texts without spans are unchanged.
    """

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(col("text"), spans)).otherwise(
            col("text")
        )

    sorted_spans = sort_array(_detect_spans(threshold, recognisers))
    return documents.withColumn("text", let(sorted_spans, redact))


def _detect_spans(threshold: float, recognisers: Sequence[Recogniser]) -> Column:
    text = col("text")
    candidates = concat(*(_match_spans(recogniser, text) for recogniser in recognisers))
    spans = F.filter(candidates, lambda span: span["score"] >= threshold)
    return when(text.rlike("[0-9@]"), spans).otherwise(array().cast(_SPANS_TYPE))


def _match_spans(recogniser: Recogniser, text: Column) -> Column:
    """Return a span for every regex match, with a null score if it fails validation."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(ends: Column, match: Column, index: Column) -> Column:
            score = _score_match(recogniser, gaps[index], gaps[index + 1])
            return struct(
                (ends[index + 1] - length(match)).alias("start"),
                ends[index + 1].alias("end"),
                lit(recogniser.kind).alias("kind"),
                when(recogniser.valid(match), score).alias("score"),
            )

        strides = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return let(
            prefix_scan(strides, lambda acc, stride: acc + stride),
            lambda ends: transform(
                matches, lambda match, index: to_span(ends, match, index)
            ),
        )

    def build_spans_or_null(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    candidates = let(
        regexp_extract_all(text, lit(recogniser.pattern), 0), build_spans_or_null
    )
    return coalesce(
        when(text.contains(recogniser.marker), candidates), array().cast(_SPANS_TYPE)
    )


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    """Score a valid match from its context, which stops at adjacent matches of the same kind."""
    context = concat_ws(
        " ", right(before, lit(_CHARACTERS_BEFORE)), left(after, lit(_CHARACTERS_AFTER))
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = _RAISE * has_keyword(recogniser.context) - _LOWER * has_keyword(
        _NEGATIVE_CONTEXT_WORDS
    )
    return F.round(least(recogniser.score + adjustment, lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in the text with their labels. The spans must be sorted by start."""

    def build_segments(running_max_ends: Column) -> Column:
        """Return the unredacted ranges before each merged span and after the last one."""

        def to_segment(start: Column, index: Column) -> Column:
            span = get(spans, index)
            return struct(
                start.alias("start"),
                coalesce(span["start"], length(text)).alias("end"),
                concat(lit("<"), upper(span["kind"]), lit(">")).alias("label"),
            )

        return F.filter(
            transform(running_max_ends, to_segment),
            lambda segment: segment["start"] <= segment["end"],
        )

    def render_block(block: Column) -> Column:
        # Code point indexing scans from the start of the string, so slice out each block's text first.
        block_start = block[0]["start"]
        block_end = element_at(block, -1)["end"]

        def render_segment(block_text: Column, segment: Column) -> Column:
            unredacted = substr(
                block_text,
                segment["start"] - block_start + 1,
                segment["end"] - segment["start"],
            )
            return concat_ws("", unredacted, segment["label"])

        return let(
            substr(text, block_start + 1, block_end - block_start),
            lambda block_text: array_join(
                transform(block, lambda segment: render_segment(block_text, segment)),
                "",
            ),
        )

    blocks = split_into_blocks(let(prefix_scan(spans["end"], greatest), build_segments))
    return array_join(transform(blocks, render_block), "")
