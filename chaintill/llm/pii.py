"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords
that precede an identifier. From each anchor, a small parser scans to the boundaries of the value
and validates it. Text without anchors is never rescanned and no parser backtracks, so the running
time is linear even for adversarial input.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "ipv6",
    "tel",
    "login",
    "iban",
    "account",
    "ssn",
    "secret",
)

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_DIGITS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_CARD_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_DIGITS = re.compile(r"[0-9](?:[ ().-]*+[0-9])*+")
_COLON_HEX = re.compile(r"[0-9A-Fa-f:]*+")
_USER_INFO = re.compile(r"[^\s/@:]++:[^\s/@]++(?=@)")
# Text allowed between a keyword and its value, as in `account no. 123` and `token = "abc"`.
_KEYWORD_SEPARATOR = re.compile(
    r"""(?:[ _]?(?:number|num|no|nr|id)\b\.?)?["']? {0,3}(?P<assigns>[:=#]?) {0,3}["']?""",
    re.I,
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_SECRET = re.compile(r"""[^\s"',;<>]{6,}+""")


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and the end of its previous candidate
# (`floor`). It returns (start, end, is_valid) for the new candidate, or None if there is none.
_ParseResult = tuple[int, int, bool] | None
_Parser = Callable[[str, int, int, int], _ParseResult]


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _scan_left(text: str, pos: int, floor: int, allowed: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult:
    left = _scan_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (left, domain.end(), True) if domain and left < start else None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _DOTTED_DIGITS.match(text, start)
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return start, match.end(), is_valid


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _CARD_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return start, match.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _PHONE_DIGITS.match(text, end)
    return match and (start, match.end(), 8 <= len(_extract_digits(match[0])) <= 15)


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult:
    left = _scan_left(text, start, floor, _IPV6_CHARS)
    right = _COLON_HEX.match(text, end).end()
    value = text[left:right]
    adjacent = text[max(left - 1, 0) : left] + text[right : right + 1]
    # Short forms such as `::1` and `a::b` are not identifying and are common in source code.
    if sum(map(bool, value.split(":"))) < 3 or any(map(str.isalnum, adjacent)):
        return left, right, False
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return left, right, False
    return left, right, True


def _parse_login(text: str, start: int, end: int, floor: int) -> _ParseResult:
    user_info = _USER_INFO.match(text, end)
    return user_info and (end, user_info.end(), True)


def _make_keyword_parser(
    pattern: re.Pattern,
    valid_length: Callable[[str], int],
    require_assignment: bool = False,
) -> _Parser:
    """Build a parser for a value after a keyword. `valid_length` returns 0 for invalid values."""

    def parse(text: str, start: int, end: int, floor: int) -> _ParseResult:
        sep = _KEYWORD_SEPARATOR.match(text, end)
        if (start and text[start - 1].isalpha()) or (
            require_assignment and not sep["assigns"]
        ):
            return None
        match = pattern.match(text, sep.end())
        length = valid_length(match[0]) if match else 0
        return (match.start(), match.start() + length, True) if length else None

    return parse


def _make_digit_count_validator(min_count: int, max_count: int) -> Callable[[str], int]:
    return lambda value: (
        len(value) if min_count <= len(_extract_digits(value)) <= max_count else 0
    )


def _valid_iban_length(value: str) -> int:
    """Return the length of the valid IBAN at the start of `value`, or 0 if there is none.

    The match may include trailing uppercase words, so drop them until the checksum passes.
    """
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


# Maps each PII kind to its lowercase anchors and its parser.
_RULES: dict[str, tuple[tuple[str, ...], _Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(string.digits), _parse_ipv4),
    "card": (tuple(string.digits), _parse_card),
    "phone": (("+",), _parse_phone),
    "ipv6": ((":",), _parse_ipv6),
    "tel": (
        ("tel", "telephone", "phone", "fax"),
        _make_keyword_parser(_PHONE_DIGITS, _make_digit_count_validator(7, 15)),
    ),
    "login": (("://",), _parse_login),
    "iban": (("iban", "account"), _make_keyword_parser(_IBAN, _valid_iban_length)),
    "account": (
        ("account", "acct", "routing"),
        _make_keyword_parser(_CARD_DIGITS, _make_digit_count_validator(6, 20)),
    ),
    "ssn": (("ssn", "social security"), _make_keyword_parser(_SSN, len)),
    "secret": (
        (
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "private_key",
        ),
        _make_keyword_parser(
            _SECRET,
            lambda value: 0 if value.rstrip(".").isalpha() else len(value),
            True,
        ),
    ),
}


class PiiScanner:
    """Reusable scanner that detects and redacts PII in text."""

    def __init__(self):
        rules_by_anchor = defaultdict(list)
        for kind, (anchors, parser) in _RULES.items():
            for anchor in anchors:
                rules_by_anchor[anchor].append((kind, parser))
        self._anchors = ahocorasick.Automaton()
        for anchor, rules in rules_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), rules))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans, sorted by kind (in `KINDS` order) and then by start offset."""
        # Unlike `str.lower`, this preserves code point offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        matches = []
        parsed_until = dict.fromkeys(KINDS, 0)
        for last_idx, (length, rules) in self._anchors.iter(lowercased):
            start = last_idx + 1 - length
            for kind, parse in rules:
                floor = parsed_until[kind]
                if start >= floor and (
                    candidate := parse(text, start, last_idx + 1, floor)
                ):
                    span_start, parsed_until[kind], is_valid = candidate
                    if is_valid:
                        matches.append(Span(kind, span_start, parsed_until[kind]))
        return sorted(matches, key=lambda span: (KINDS.index(span.kind), span.start))

    def redact(self, text: str) -> str:
        """Replace each span with a placeholder such as `<EMAIL>`, merging overlapping spans."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `spans` column of PII matches (`kind`, `start`, `end`), ordered by `KINDS` and start.

    Candidates of the same kind are parsed left to right and never overlap. A candidate that fails
    validation is not retried in a shorter form. Spans of different kinds may overlap. Null or empty
    text has no spans. Each row is scanned in full and independently. Other columns are preserved,
    except that an existing `spans` column is replaced.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], spans_type
            )

    return docs.withColumn("spans", find_spans(text_column))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder for its kind, preserving nulls and all rows."""

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            values = (text.as_py() for text in texts)
            yield pa.array(
                [text and scanner.redact(text).encode() for text in values], pa.string()
            )

    return docs.withColumn(text_column, redact_texts(text_column))
