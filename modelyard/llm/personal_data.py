"""Detect and redact personally identifiable information (PII) in text, including obfuscated forms.

Identifiers are first matched in the raw text. A chain of transducers then normalizes homoglyphs, invisible and
escaped characters, spelled-out digits, and "at" and "dot" used in place of symbols, regardless of spacing. Each
transducer records its edits, so matches in the normalized text can be mapped back to character offsets in the
source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelyard.llm.frames import map_texts

PII_TYPES = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, value: string, disguised: boolean>>"

# Identifier patterns. Email matching starts at the "@", which keeps the search linear in the text length.
EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = range(16, 20)
PHONE_DIGITS = range(8, 16)

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Common top-level domains, and stop words that follow "at" in ordinary prose and do not start a domain.
TOP_LEVEL_DOMAINS = "com org net edu gov mil info biz io co ai dev app eu uk de fr es it nl pl ru ch ca au br jp cn"
FUNCTION_WORDS = "a an the this that these those my your his her its our their each every any some no another"
# Cyrillic, Greek and punctuation homoglyphs, mapped to the ASCII characters they resemble.
CONFUSABLES = {
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ": "aeijopcsyxABEIJKMHOPCSTX",
    "αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aivopuABEZHIKMNOPTYX",
    "。·−": "..-",
}
# The first two Unicode planes contain all digits and all styled variants of ASCII.
HOMOGLYPH_SCAN_RANGE = range(0x80, 0x20000)

Span = tuple[str, int, int, str, bool]
# Offsets of one replacement: (output start, output end, input start, input end).
Edit = tuple[int, int, int, int]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for part in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    """Validate the digit count and the Luhn checksum."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return len(digits) in CARD_DIGITS and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return len(_extract_digits(text)) in PHONE_DIGITS


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each PII type's leftmost non-overlapping matches that pass validation."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1
    for kind, pattern, is_valid in (
        ("ip", IP_ADDRESS_PATTERN, _is_ip_address),
        ("card", CARD_NUMBER_PATTERN, _is_card_number),
        ("phone", PHONE_NUMBER_PATTERN, _is_phone_number),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of a pattern and records the offsets of each edit."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits, ordered by position."""
        edits = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
            edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


def _map_to_source_span(position: int, edits: Sequence[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    num_preceding = bisect_right(edits, position, key=itemgetter(0))
    _, end, source_start, source_end = (
        edits[num_preceding - 1] if num_preceding else (0, 0, 0, 0)
    )
    if position < end:
        return source_start, source_end
    return source_end + position - end, source_end + position - end + 1


def _build_homoglyph_table() -> dict[int, str]:
    """Build a translation table to ASCII from NFKC forms, decimal digit values, spaces, dashes and confusables."""
    table = {}
    for character in map(chr, HOMOGLYPH_SCAN_RANGE):
        normalized = {"Zs": " ", "Pd": "-"}.get(unicodedata.category(character))
        normalized = normalized or str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table | {
        ord(glyph): char
        for pair in CONFUSABLES.items()
        for glyph, char in zip(*pair, strict=True)
    }


def _build_transducers(digit_words: Sequence[str]) -> list[Transducer]:
    digit_word = "|".join(map(re.escape, digit_words))
    digit_groups = "|".join(f"({re.escape(word)})" for word in digit_words)
    bracketed_dot = r"[\[({<] ?(?:dot|\.) ?[\])}>]"
    symbol = r"[@\[({<\])}>]"
    tlds = TOP_LEVEL_DOMAINS.replace(" ", "|")
    stop_words = FUNCTION_WORDS.replace(" ", "|")
    irregular_whitespace = r"(?=[^\S ]| \s)(?<!\s)"
    adjacent_to_separator = (
        rf"(?:(?<=\bat)|(?<=\bdot)|(?<={symbol}))\s++|\s++(?=at\b|dot\b|{symbol})"
    )
    spelled_domain = rf"(?!(?:{stop_words}) )(?:[a-z0-9.-]++ dot ){{1,8}}(?:[a-z0-9-]++\.)?(?:{tlds})\b"
    obfuscated_domain = rf"[a-z0-9.-]++ ?{bracketed_dot}|{spelled_domain}"
    rules = {
        # Strip soft hyphens, zero-width characters and directional marks.
        r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+": lambda match: "",
        # Decode HTML numeric character references and the URL-encoded "@".
        r"&#(?:x([0-9a-f]{2})|([0-9]{2,3}));": lambda match: chr(
            int(match[1], 16) if match[1] else int(match[2])
        ),
        r"%40(?=[a-z][a-z0-9-]*+\.[a-z])": lambda match: "@",
        rf"\b(?:{digit_groups})\b(?:(?:,?\s++|-)(?=(?:{digit_word})\b))?": lambda match: str(
            match.lastindex - 1
        ),
        r"_(?:(at)_(?=[a-z0-9.-]++_dot_)|dot_)": lambda match: "@" if match[1] else ".",
        # Collapse whitespace only next to separators; otherwise numbers on consecutive lines would be merged.
        rf"{irregular_whitespace}(?:{adjacent_to_separator})": lambda match: " ",
        # A bare "at" is common in prose. Treat it as "@" only before a likely domain whose dot is also obfuscated,
        # or when an uppercase "AT" precedes a lowercase domain.
        rf" (?:at (?={obfuscated_domain})|(?-i:AT (?=[a-z0-9-]++\.[a-z])))": lambda match: "@",
        r"[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>]": lambda match: (
            " @ " if match[1] else " . "
        ),
        r" (?: ?([@.])  ?|dot )(?=[a-z0-9])": lambda match: match[1] or ".",
        r"\bplus ?(?=[0-9])": lambda match: "+",
    }
    return [
        Transducer(re.compile(pattern, re.IGNORECASE), rewrite)
        for pattern, rewrite in rules.items()
    ]


@dataclass(frozen=True)
class Detector:
    """Detects PII in a single text."""

    homoglyphs: Mapping[int, str]
    transducers: Sequence[Transducer]

    @classmethod
    def build(cls, digit_words: Sequence[str] = DIGIT_WORDS) -> "Detector":
        """Build a detector that recognizes ``digit_words`` as the digits 0 to 9."""
        return cls(_build_homoglyph_table(), _build_transducers(digit_words))

    def _unmasked(self, text: str) -> Iterator[Span]:
        # Homoglyphs are replaced one-to-one, so this step preserves offsets.
        normalized = text if text.isascii() else text.translate(self.homoglyphs)
        edit_history = []
        for transducer in self.transducers:
            normalized, edits = transducer.apply(normalized)
            edit_history.append(edits)
        if normalized == text:
            return
        for kind, start, end in _find_identifiers(normalized):
            value = normalized[start:end]
            for edits in reversed(edit_history):
                start = _map_to_source_span(start, edits)[0]
                end = _map_to_source_span(end - 1, edits)[1]
            yield kind, start, end, value, True

    def spans(self, text: str) -> list[Span]:
        """Return all plain matches, plus obfuscated matches not covered by a plain match of the same kind."""
        candidates = [
            (kind, start, end, text[start:end], False)
            for kind, start, end in _find_identifiers(text)
        ]
        candidates += self._unmasked(text)
        candidates.sort(key=lambda span: (PII_TYPES.index(span[0]), span[1], span[4]))
        deduplicated, plain_end_by_kind = [], {}
        for span in candidates:
            kind, _, end, _, is_obfuscated = span
            if not is_obfuscated:
                plain_end_by_kind[kind] = end
            if not is_obfuscated or end > plain_end_by_kind.get(kind, 0):
                deduplicated.append(span)
        return deduplicated

    def redact(self, text: str) -> str:
        """Replace each identifier with a ``<kind>`` placeholder. Overlapping spans share the first placeholder."""
        spans = sorted(self.spans(text), key=itemgetter(1))
        max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
        parts = [
            f"{text[cursor:start]}<{kind}>"
            for (kind, start, *_), cursor in zip(spans, max_ends)
            if start >= cursor
        ]
        return "".join(parts) + text[max_ends[-1] :]


def find_personal_data(
    docs: DataFrame, text: str = "text", digit_words: Sequence[str] = DIGIT_WORDS
) -> DataFrame:
    """Add ``spans``: every email address, IP address, card number and phone number, sorted by kind and then start.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points of the source text, the normalized
    ``value``, and a ``disguised`` flag for obfuscated matches. Spans of different kinds may overlap. Null and empty
    texts have no spans. Texts are scanned in full, in linear time and without a shuffle. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    detector = Detector.build(digit_words)
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(detector.spans, texts.to_pylist()), arrow_type)

    return docs.withColumn("spans", map_texts(find_spans, text, SPANS_TYPE))


def redact_personal_data(
    docs: DataFrame, text: str = "text", digit_words: Sequence[str] = DIGIT_WORDS
) -> DataFrame:
    """Replace the PII detected by :func:`find_personal_data` with placeholders such as ``<email>``.

    Null text becomes an empty string. All other columns are unchanged, regardless of their names. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    detector = Detector.build(digit_words)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(map(detector.redact, texts.to_pylist()), pa.string())

    return docs.withColumn(text, map_texts(redact, text, "string"))
