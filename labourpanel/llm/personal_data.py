"""Detection and redaction of personal data (PII) in text, using anchor expansion.

A single Aho-Corasick pass finds the few candidate locations, or anchors: at-signs, URL schemes, keywords such as
``IBAN``, and adjacent digits. A small parser for each kind of PII then expands from the anchor to the span
boundaries and validates the match. Text without anchors never reaches the Python parsers.

This is a single narrow transformation with no shuffle, linear in the length of the text.
"""

import re
import string
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base kinds are detected by format alone; contextual kinds need a keyword or marker. Spans with the same start
# offset are sorted in this order.
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL_KINDS = (
    "masked_email",
    "handle",
    "private_url",
    "local_phone",
    "iban",
    "account",
    "secret",
)
KINDS = BASE_KINDS + CONTEXTUAL_KINDS

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

# Anchor keywords, in lower case.
MASKED_AT_SIGNS = ("[at]", "(at)", "{at}")
SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "mysql",
    "postgres",
    "postgresql",
    "mongodb",
    "redis",
)
PHONE_KEYWORDS = (
    "tel",
    "phone",
    "telephone",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "customer id",
    "passport",
    "ssn",
    "konto",
    "kontonummer",
    "compte",
    "cuenta",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
    "secret_key",
)

_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# These patterns are only applied at positions located by an anchor.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MASKED_DOMAIN = re.compile(r" ?[a-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]+)+")
_HANDLE = re.compile(r"[a-z_][a-z0-9_]{2,29}(?![\w(@-]|\.\w)")
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)\]]")
_URL_USER_IDENTIFIER = re.compile(
    r"^[^/?#@]+@|/(?:~|@|users?/|profiles?/)\w|[?&](?:e?mail|user(?:name|_?id)?|token|password)=[^&]"
)
_LABEL = r"(?: (?:number|no|nr|id))?[ .:#=]{1,4}"
_LOCAL_NUMBER = re.compile(_LABEL + r"(\(?[0-9][ ()./0-9-]+[0-9])")
_ACCOUNT_NUMBER = re.compile(_LABEL + r"([a-z]{0,3}[0-9]+(?:-[0-9]+)*)(?!\w)")
_IBAN = re.compile(_LABEL + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_ASSIGNED_VALUE = re.compile(r"[\"']? ?[:=] ?[\"']?([^\s\"',;]{8,})")


class ParseResult(NamedTuple):
    """The span parsed from an anchor. Its text is consumed even if validation fails."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]
"""Takes the text, the anchor's start and end offsets, and ``floor``: the end of the previous match of the same kind."""


def _scan_left(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    """Match the pattern immediately after a keyword, unless the keyword is the suffix of a longer word."""
    return None if start and text[start - 1].isalnum() else pattern.match(text, end)


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    local_start = _scan_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end())
        if local_start < start and domain
        else None
    )


def _parse_masked_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _scan_left(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _MASKED_DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end())
        if local_start < local_end and domain
        else None
    )


def _parse_handle(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = (
        _HANDLE.match(text, end) if start == 0 or text[start - 1].isspace() else None
    )
    return match and ParseResult(start, match.end())


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _DOTTED_QUAD.match(text, _scan_left(text, start, floor, _DIGITS))
    if not match:
        return None
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return ParseResult(
        *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return ParseResult(*match.span(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and ParseResult(
        *match.span(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_private_url(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _match_after_keyword(_URL_REST, text, start, end)
    return match and ParseResult(
        start, match.end(), bool(_URL_USER_IDENTIFIER.search(match[0]))
    )


def _parse_local_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _match_after_keyword(_LOCAL_NUMBER, text, start, end)
    return match and ParseResult(
        *match.span(1), 7 <= len(_extract_digits(match[1])) <= 15
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Match the longest run of whole groups that passes the mod-97 check, since a trailing word can look like a group."""
    match = _match_after_keyword(_IBAN, text, start, end)
    groups = match[1].split(" ") if match else []
    while len(iban := "".join(groups)) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return ParseResult(match.start(1), match.start(1) + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _match_after_keyword(_ACCOUNT_NUMBER, text, start, end)
    return match and ParseResult(
        *match.span(1), 6 <= len(_extract_digits(match[1])) <= 20
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _match_after_keyword(_ASSIGNED_VALUE, text, start, end)
    return match and ParseResult(*match.span(1), not _DIGITS.isdisjoint(match[1]))


def _expand_combinations(*choices: str | tuple[str, ...]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


_PARSERS: dict[str, tuple[Parser, list[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ip, _expand_combinations(string.digits, ".", string.digits)),
    "card": (
        _parse_card,
        _expand_combinations(string.digits, ("", " ", "-"), string.digits),
    ),
    "phone": (_parse_phone, _expand_combinations("+", string.digits)),
    "masked_email": (_parse_masked_email, _expand_combinations(MASKED_AT_SIGNS)),
    "handle": (_parse_handle, ["@"]),
    "private_url": (_parse_private_url, _expand_combinations(SCHEMES, ("://",))),
    "local_phone": (_parse_local_phone, _expand_combinations(PHONE_KEYWORDS, " .:")),
    "iban": (_parse_iban, ["iban"]),
    "account": (_parse_account, _expand_combinations(ACCOUNT_KEYWORDS)),
    "secret": (_parse_secret, _expand_combinations(SECRET_KEYWORDS)),
}


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (parser, anchors) in _PARSERS.items():
        for anchor in anchors:
            automaton.add_word(
                anchor,
                [*automaton.get(anchor, []), (KINDS.index(kind), parser, len(anchor))],
            )
    automaton.make_automaton()
    return automaton


def _spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    consumed_offsets = [0] * len(KINDS)
    spans = []
    for last_index, parsers in automaton.iter(text):
        for kind_index, parser, anchor_length in parsers:
            start, floor = last_index + 1 - anchor_length, consumed_offsets[kind_index]
            if start >= floor and (
                result := parser(text, start, last_index + 1, floor)
            ):
                consumed_offsets[kind_index] = result.end
                if result.is_valid:
                    spans.append((result.start, kind_index, result.end))
    return [(KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)]


def _find_spans_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = _build_automaton()
    spans_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    )
    for texts in batches:
        # Lowercasing bytes only affects A-Z, so character offsets are preserved.
        lowercased = (
            (text.as_py() or b"").lower().decode(errors="replace")
            for text in texts.cast(pa.large_binary())
        )
        yield pa.array([_spans(text, automaton) for text in lowercased], spans_type)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans share the first one."""

    def redact_span(acc: Column, span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        appended = F.concat(
            acc["text"],
            F.substr(text, acc["end"] + 1, span["start"] - acc["end"]),
            placeholder,
        )
        redacted = F.when(span["start"] >= acc["end"], appended).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Detect personal data in ``text`` and add the ``spans`` and ``redacted`` columns.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans of the same kind are leftmost,
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans of different kinds
    may overlap.

    All rows are returned, including duplicates, and texts are never truncated. Null or empty text has no spans and is
    left unchanged. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    with_spans = documents.withColumn(
        "spans", F.arrow_udf(_find_spans_in_batches, SPANS_SCHEMA)("text")
    )
    return with_spans.withColumn("redacted", redact(F.col("text"), F.col("spans")))
