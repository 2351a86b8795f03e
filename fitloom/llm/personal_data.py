"""Detect and redact personal data (PII) using only built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower the score.
The patterns use possessive quantifiers and match only from the start of a run, which avoids quadratic
backtracking and stack overflows on very long texts.
"""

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
    decode,
    element_at,
    encode,
    explode,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from fitloom.functions.names import col_by_name
from fitloom.llm.text import temp_column_name

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double, recognizer: string>>"
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_CONTEXT_SCORE_STEP = 0.25
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII. ``cue`` is a cheap prefilter that every text with a match must pass."""

    name: str
    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...] = ()
    validator: Callable[[Column], Column] = lambda match: lit(True)
    cue: Callable[[Column], Column] = lambda text: lit(True)


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in ``number`` pass the Luhn (mod 10) checksum."""
    doubled = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0)).cast("array<int>")
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether the IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = regexp_extract_all(
        concat(substr(iban, lit(5)), left(iban, lit(4))), lit("[0-9A-Z]"), 0
    )
    values = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return remainder == 1


def _has_digit_count(match: Column, min_digits: int, max_digits: int) -> Column:
    return regexp_count(match, lit("[0-9]")).between(min_digits, max_digits)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: when(
        _has_digit_count(match, min_digits, max_digits), passes_luhn(match)
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6_address(match: Column) -> Column:
    """Return whether the match has a digit and either eight groups, or three to seven groups and one ``::``."""
    n_groups, n_gaps = (
        regexp_count(match, lit(pattern)) for pattern in ("[^:]+", ":(?=:)")
    )
    is_well_formed = when(n_gaps == 0, n_groups == 8).otherwise(
        (n_gaps == 1) & n_groups.between(3, 7)
    )
    return is_well_formed & match.rlike("[0-9]")


_IP_CONTEXT_WORDS = ("address", "host", "ip", "server")
_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)
# Shared subpatterns: a 4x4-digit card number after its first digit, and a ten-digit phone number.
_CARD_TAIL_PATTERN = r"[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
_TEN_DIGIT_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"

# Distinctive formats that meet the default score threshold regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.875,
        ("contact", "correo", "courriel", "email", "mail"),
        cue=lambda text: text.contains("@"),
    ),
    Recognizer(
        "ipv4",
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _IP_CONTEXT_WORDS,
        _is_ipv4_address,
    ),
    Recognizer(
        "long_card",
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.75,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "international_phone",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        lambda match: _has_digit_count(match, 8, 15),
        lambda text: text.contains("+"),
    ),
)

# Formats shared with non-PII numbers, so context determines whether a match is reported.
AMBIGUOUS_RECOGNIZERS = (
    Recognizer(
        "short_card",
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.375,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "national_phone",
        "phone",
        rf"(?=[(0-9])(?<![\w+])(?<![0-9][ .-]){_TEN_DIGIT_PHONE_PATTERN}(?![0-9])",
        0.375,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        0.625,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        passes_mod_97,
    ),
    Recognizer(
        "social_security",
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.375,
        ("social security", "ssn", "taxpayer"),
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "ipv6",
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}+){2,7}(?<![^:]:)(?![\w:])",
        0.5,
        _IP_CONTEXT_WORDS,
        _is_ipv6_address,
        lambda text: text.contains(":"),
    ),
)

# Known formats adjacent to another number, such as a card number and its expiry date. The standard patterns match
# both as a single number, which then fails validation.
ADJACENT_NUMBER_RECOGNIZERS = (
    Recognizer(
        "card_before_number",
        "card",
        rf"[3-6](?<![0-9].)(?<![0-9][ -].){_CARD_TAIL_PATTERN}(?=[ -][0-9])",
        0.5,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "card_after_number",
        "card",
        rf"[3-6](?<=[0-9][ -].){_CARD_TAIL_PATTERN}(?![ -]?[0-9])",
        0.5,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "phone_before_number",
        "phone",
        rf"\+[0-9]{{1,3}}[ .-]?{_TEN_DIGIT_PHONE_PATTERN}(?=[ ().-]++[0-9])",
        0.625,
        _PHONE_CONTEXT_WORDS,
        cue=lambda text: text.contains("+"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    + AMBIGUOUS_RECOGNIZERS
    + ADJACENT_NUMBER_RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
    cue: str = "[0-9@]",
) -> DataFrame:
    """Add a ``spans`` column of detected personal data and a ``redacted`` column with those spans masked.

    Each recognizer finds its leftmost non-overlapping matches and drops those that fail validation. A context word
    within 40 characters before or 20 after a match adds 0.25 to the score, and a negative context word such as
    "invoice" subtracts 0.25. The context window stops at the same recognizer's adjacent matches. Spans scoring at
    least ``min_score`` are kept. They have ``kind``, ``start``, ``end`` (code points, exclusive), ``score`` and
    ``recognizer``, and are sorted by kind in recognizer order, then by start. In ``redacted``, each span is replaced
    with a tag such as ``[EMAIL]``. Texts that do not match the ``cue`` prefilter regex are skipped, so it must also
    cover any custom recognizers. Existing columns with the same names are overwritten; all others are preserved.

    Null and empty texts have no spans and are returned unchanged. Long texts are not truncated. Overlapping spans
    are listed individually but masked together with the first span's tag. Duplicate rows get identical results,
    and empty input returns no rows.
    """
    text = col_by_name(text_col).cast("string")
    spans_col = temp_column_name()
    spans_by_kind = []
    for kind in dict.fromkeys(recognizer.kind for recognizer in recognizers):
        kind_spans = (
            _find_spans(text, recognizer, min_score)
            for recognizer in recognizers
            if recognizer.kind == kind
        )
        spans_by_kind.append(sort_array(concat(*kind_spans)))
    spans = when(text.rlike(cue), concat(_empty_spans(), *spans_by_kind)).otherwise(
        _empty_spans()
    )
    # Explode a single-element array so Spark evaluates the expression once instead of at every reference.
    spans_df = docs.withColumn(spans_col, explode(array(spans)))
    return spans_df.withColumns(
        {"spans": col(spans_col), "redacted": _redact(text, col(spans_col))}
    ).drop(spans_col)


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the recognizer's valid spans that score at least ``min_score``.

    Spark has no function that returns all match offsets, so they are computed from match and gap lengths.
    """

    def build_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_CHARACTERS_BEFORE))
            after = left(gaps[i + 1], lit(_CHARACTERS_AFTER))
            score = _evaluate_once(
                concat_ws(" ", before, after),
                lambda context: _score_with_context(context, recognizer),
            )
            score_if_valid = when(recognizer.validator(matches[i]), score)
            return struct(
                lit(recognizer.kind),
                end - length(matches[i]),
                end,
                score_if_valid,
                lit(recognizer.name),
            )

        end_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        spans = transform(_evaluate_once(end_deltas, _prefix_sums), build_span).cast(
            _SPANS_TYPE
        )
        return F.filter(spans, lambda span: span["score"] >= min_score)

    def locate_matches(matches: Column) -> Column:
        segments = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )
        return when(size(matches) > 0, _evaluate_once(segments, build_spans))

    matched_spans = when(
        recognizer.cue(text),
        _evaluate_once(
            regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches
        ),
    )
    return coalesce(matched_spans, _empty_spans())


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b({'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    evidence = contains_any(recognizer.context_words) - contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    return least(recognizer.score + _CONTEXT_SCORE_STEP * evidence, lit(1.0))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending each sum would copy the array every time."""

    def add_shifted(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, add_shifted
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with their tags, merging spans that overlap.

    Starts and ends are sorted independently, and text is kept wherever a start is at or after the previous end.
    """

    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. An extra leading character stops the decoder
            # from consuming a byte order mark.
            encoded_slice = substring(
                parts["wide"], 4 * start + 1, 4 * (end - start + 1)
            )
            return substr(decode(encoded_slice, "UTF-32"), lit(2))

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(parts["ends"], i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                prev_end <= span["start"],
                concat(slice_text(prev_end, span["start"]), tag),
            )

        trailing_text = slice_text(element_at(parts["ends"], -1), length(text))
        return concat(
            array_join(transform(parts["starts"], build_segment), ""), trailing_text
        )

    starts = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["kind"].alias("kind")),
    )
    parts = struct(
        encode(concat(lit(" "), make_valid_utf8(text)), "UTF-32").alias("wide"),
        sort_array(starts).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return when(size(spans) > 0, _evaluate_once(parts, build_redacted_text)).otherwise(
        text
    )
