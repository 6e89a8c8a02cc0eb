"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum verifies them, and context words raise or
lower their score. Each document is scanned independently in linear time, with no shuffle.
"""

import ipaddress
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import sliced_udf, document_text

# Number of characters on each side of a span to search for context words.
CONTEXT_WINDOW_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    {
        "build",
        "invoice",
        "isbn",
        "order",
        "release",
        "serial",
        "sku",
        "tracking",
        "version",
    }
)
WORD_PATTERN = regex.compile(r"\p{L}+")
DIGIT_PATTERN = regex.compile(r"[0-9]")


def passes_luhn(number: str) -> bool:
    """Return whether a payment card number has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(DIGIT_PATTERN.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has 15 to 34 characters, ignoring spaces, and a valid mod-97 checksum."""
    normalized = account.replace(" ", "")
    number = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return 15 <= len(normalized) <= 34 and int(number) % 97 == 1


def is_ipv4(address: str) -> bool:
    """Return whether every octet is at most 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(address: str) -> bool:
    """Return whether an address is valid IPv6 with at least three explicit groups, to exclude code like ``a::b``."""
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return sum(map(bool, address.split(":"))) >= 3


def is_dialable(number: str) -> bool:
    """Return whether a number has the 9 to 15 digits expected of an international phone number."""
    return 9 <= len(DIGIT_PATTERN.findall(number)) <= 15


def is_issued_ssn(number: str) -> bool:
    """Return whether a US Social Security number is outside the ranges that are never issued."""
    area, group, serial = map(int, number.split("-"))
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. ``hint`` is a cheap prefilter regex; texts that do not match it are skipped.

    Validated spans from a ``base`` recognizer are always reported. Spans from other recognizers must meet the
    minimum score and must not be contained in a base span. An ``open_ended`` pattern may also capture trailing
    words, so its match is trimmed to the longest whole-word prefix that passes validation.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Callable[[str], bool] = bool
    hint: str = "[0-9]"
    base: bool = False
    open_ended: bool = False

    def spans(self, text: str) -> Iterator[dict]:
        """Yield the leftmost non-overlapping matches that pass validation, with their scores."""
        for start, end in self._confirmed(text):
            context_text = f"{text[max(0, start - CONTEXT_WINDOW_CHARS) : start]} {text[end : end + CONTEXT_WINDOW_CHARS]}"
            words = set(WORD_PATTERN.findall(context_text.lower()))
            context_signal = bool(words.intersection(self.context)) - bool(
                words & NEGATIVE_CONTEXT_WORDS
            )
            score = min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * context_signal))
            yield {"kind": self.kind, "start": start, "end": end, "score": score}

    def _confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        pattern, pos = regex.compile(self.pattern), 0
        while pos < len(text) and (match := pattern.search(text, pos)):
            start, end = match.span()
            trim_counts = range(match[0].count(" ") + 1) if self.open_ended else [0]
            if valid_prefix := next(
                filter(
                    self.validator, (match[0].rsplit(" ", n)[0] for n in trim_counts)
                ),
                None,
            ):
                end = start + len(valid_prefix)
                yield start, end
            pos = max(end, start + 1)


# Context words that raise the score for each kind of PII, in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = ("mail", "email", "contact", "kontakt", "courriel", "correo")
_IP_CONTEXT_WORDS = ("ip", "host", "client", "address", "adresse", "dirección")
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "visa",
    "mastercard",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_CONTEXT_WORDS = ("iban", "bank", "account", "konto", "compte", "cuenta")

# (*SKIP) skips the consumed characters on failure. No match could start within them, so it only affects performance.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        _EMAIL_CONTEXT_WORDS,
        hint="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        _IP_CONTEXT_WORDS,
        is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.65,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.65,
        _PHONE_CONTEXT_WORDS,
        is_dialable,
        base=True,
    ),
)
# These cover additional kinds of PII, plus values that the base patterns truncate or merge with the next number.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "intl_email",
        r"[\w.%+-]++(*SKIP)@[\w-]++(?:\.[\w-]++)++",
        0.85,
        _EMAIL_CONTEXT_WORDS,
        hint="@",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        0.6,
        _IP_CONTEXT_WORDS,
        is_ipv6,
        ":",
    ),
    Recognizer(
        "card_number",
        r"(?<!\w)(?:[0-9]{15,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        0.55,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "area_phone",
        r"(?:\+1\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.55,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])[0-9]{3,5}[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        0.85,
        _BANK_CONTEXT_WORDS,
        passes_mod_97,
        open_ended=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("ssn", "social"),
        is_issued_ssn,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start``, ``end`` and ``score`` (0 to 1) of each detected span.

    Spans are sorted by start offset, then recognizer order. Offsets are in code points and ``end`` is exclusive.
    Texts are not truncated; null or empty text has no spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
        spans_per_text = [
            spans_in(text, recognizers, min_score) for text in texts.to_pylist()
        ]
        return pa.array(spans_per_text, pa.list_(pa.struct(fields)))

    scan_udf = sliced_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return documents.withColumn("pii", scan_udf(document_text()))


def redact_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. For redacted rows, ``length_column`` is set to
    the new text length if that column exists. Rows without spans, including those with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = (
            (text, spans_in(text, recognizers, min_score)) for text in texts.to_pylist()
        )
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    updates = {"text": F.col("redacted"), length_column: F.length("redacted")}
    columns = (
        F.coalesce(updates.get(name, F.lit(None)), F.col("row")[name]).alias(name)
        for name in documents.columns
    )
    redacted = sliced_udf(redact_batch, "string")(document_text())
    return documents.select(
        F.struct("*").alias("row"), redacted.alias("redacted")
    ).select(*columns)


def spans_in(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[dict]:
    """Return the PII spans detected in a single text."""
    matched_hints = {
        hint for hint in {r.hint for r in recognizers} if regex.search(hint, text)
    }
    candidates = [
        (span, r.base)
        for r in recognizers
        if r.hint in matched_hints
        for span in r.spans(text)
    ]
    candidates.sort(key=lambda pair: pair[0]["start"])
    base_starts = [span["start"] for span, is_base in candidates if is_base]
    max_base_ends = [
        0,
        *accumulate((span["end"] for span, is_base in candidates if is_base), max),
    ]

    def should_report(span: dict) -> bool:
        return (
            span["score"] >= min_score
            and span["end"] > max_base_ends[bisect_right(base_starts, span["start"])]
        )

    return [span for span, is_base in candidates if is_base or should_report(span)]


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
