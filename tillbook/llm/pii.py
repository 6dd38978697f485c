"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
adjust their scores. Everything is a row-level column expression, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import bind, alias_columns, text_or_empty

_CONTEXT_CHARS = 40
_CUE_GAIN = 0.35
_COUNTER_CUE_PENALTY = 0.2


@dataclass(frozen=True)
class Detector:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: A Java regular expression that never matches the empty string. Its leftmost,
            non-overlapping matches are the candidates.
        confirm: Validates a candidate. Invalid ones are dropped without retrying their substrings.
        score: The base confidence, from 0 to 1, for a valid candidate with no context keywords.
        cues: Context keywords that raise the score when they appear nearby.
        counter_cues: Context keywords that lower the score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: Sequence[str] = ()
    counter_cues: Sequence[str] = ()


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def passes_mod_97(code: Column) -> Column:
    """Check an alphanumeric code, with check digits in positions 3-4, against ISO 7064 mod 97-10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    return bind(
        _digits(value), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d))
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    code = F.replace(value, F.lit(" "))
    return F.when(F.length(code).between(15, 34), passes_mod_97(code))


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _has_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


# The patterns match only from the start of a character run and never backtrack into a group.
# This keeps matching linear and avoids a stack overflow when the text is one long run.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CUES = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "teléfono",
)
_REFERENCE_CUES = ("order", "invoice", "tracking", "isbn", "serial", "sku")

EMAIL = Detector(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda _: F.lit(True),
    score=0.85,
    cues=("email", "e-mail", "mailto", "contact", "courriel", "correo"),
)
IP_ADDRESS = Detector(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    _is_ip_address,
    score=0.7,
    cues=("ip", "host", "server", "client", "address"),
    counter_cues=("version", "release", "build", "section"),
)
CARD = Detector(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    _is_card_number,
    score=0.75,
    cues=(
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
    counter_cues=_REFERENCE_CUES,
)
PHONE = Detector(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    _is_phone_number,
    score=0.7,
    cues=_PHONE_CUES,
)
IBAN = Detector(
    "iban",
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    _is_iban,
    score=0.8,
    cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
)
# The next three also match non-PII numbers and codes, so they require a nearby context keyword.
SOCIAL_SECURITY_NUMBER = Detector(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    _is_issued_ssn,
    score=0.3,
    cues=("ssn", "social security", "taxpayer"),
    counter_cues=_REFERENCE_CUES,
)
NATIONAL_PHONE = Detector(
    "national_phone",
    r"[(0-9](?<![\w+(].)(?<![0-9)][\x20.-].)[\x20().0-9/-]{7,18}[0-9]\b",
    _is_phone_number,
    score=0.25,
    cues=_PHONE_CUES,
    counter_cues=_REFERENCE_CUES,
)
CREDENTIAL = Detector(
    "credential",
    r"(?<![\w-])[\w-]{20,}+",
    _has_letters_and_digits,
    score=0.25,
    cues=("token", "password", "secret", "key", "apikey", "bearer"),
    counter_cues=("commit", "checksum", "digest"),
)

# Identifiable by format alone: context never lowers their score below the default threshold.
HIGH_CONFIDENCE_DETECTORS = (EMAIL, IP_ADDRESS, CARD, PHONE)
DETECTORS = (
    *HIGH_CONFIDENCE_DETECTORS,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    NATIONAL_PHONE,
    CREDENTIAL,
)


def _running_totals(values: Column) -> Column:
    """Return the prefix sums of a non-empty array, avoiding the O(n^2) cost of repeated appends."""

    def add_shifted(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - stride))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, add_shifted
    )


def _contains_cue(context: Column, cues: Sequence[str]) -> Column:
    if not cues:
        return F.lit(0)
    cue_pattern = "|".join(rf"\Q{cue}\E" for cue in cues)
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?!\p{{L}})").cast("int")


def _score(detector: Detector, before: Column, after: Column) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )
    gain = _CUE_GAIN * _contains_cue(context, detector.cues)
    penalty = _COUNTER_CUE_PENALTY * _contains_cue(context, detector.counter_cues)
    return F.round(F.least(detector.score + gain - penalty, F.lit(1.0)), 2)


def _confirmed_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return one detector's validated spans, with offsets derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            fields = alias_columns(
                start=end - F.length(match),
                rank=F.lit(rank),
                end=end,
                kind=F.lit(detector.kind),
                score=_score(detector, F.get(gaps, i), F.get(gaps, i + 1)),
            )
            return F.when(detector.confirm(match), F.struct(*fields))

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.array_compact(F.transform(_running_totals(lengths), build_span))

    def to_spans(matches: Column) -> Column:
        spans = bind(
            F.split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(detector.pattern), 0), to_spans)


def find_personal_data(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Only matches scoring at least ``threshold`` are kept. The context is the 40 characters on each
    side, stopping at the adjacent candidate of the same kind. Offsets are zero-based code points
    and ends are exclusive. Spans are sorted by start, then in ``detectors`` order, and spans of
    different kinds may overlap.

    Null or empty text has no spans. Rows are processed independently, including duplicates. An
    existing ``spans`` column is replaced; other columns pass through. Empty input gives empty output.
    """
    text_col = text_or_empty(text)
    by_kind = (
        _confirmed_spans(text_col, detector, rank)
        for rank, detector in enumerate(detectors)
    )
    spans = F.sort_array(
        F.filter(F.concat(*by_kind), lambda span: span["score"] >= threshold)
    )

    def drop_rank(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return docs.withColumn("spans", F.transform(spans, drop_rank))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span from :func:`find_personal_data` with a tag such as ``[EMAIL]``.

    Overlapping spans are replaced by a single tag. Null text stays null.
    """

    def to_boundaries(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        start_fields = alias_columns(at=span["start"], step=F.lit(1), tag=tag)
        end_fields = alias_columns(at=span["end"], step=F.lit(-1), tag=F.lit(""))
        return F.array(F.struct(*start_fields), F.struct(*end_fields))

    def build_masked_text(characters: Column, boundaries: Column) -> Column:
        def slice_to_boundary(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(boundaries, i)["at"], F.size(characters))
            segment = F.transform(
                F.sequence(start, end - 1), lambda pos: F.get(characters, pos)
            )
            return F.when(start < end, F.array_join(segment, ""))

        def render_segment(open_spans: Column, i: Column) -> Column:
            boundary = F.get(boundaries, i)
            unmasked = slice_to_boundary(boundary["at"], i + 1)
            return F.when(open_spans == 0, unmasked).when(
                open_spans == 1, boundary["tag"]
            )

        segments = F.transform(_running_totals(boundaries["step"]), render_segment)
        return F.concat_ws("", slice_to_boundary(F.lit(0), F.lit(0)), segments)

    def mask(boundaries: Column) -> Column:
        masked = bind(
            F.split(text, ""),
            lambda characters: build_masked_text(characters, boundaries),
        )
        return F.when(F.size(boundaries) > 0, masked).otherwise(text)

    return bind(F.sort_array(F.flatten(F.transform(spans, to_boundaries))), mask)
