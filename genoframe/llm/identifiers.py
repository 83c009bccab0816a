"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


# Maps each identifier kind to (prefilter regex, full pattern, match validator).
# Lookbehinds keep the search linear by skipping only starts that would fail like the previous one.
_IDENTIFIER_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9]++)+", _is_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_PATTERNS)


def find_identifiers(texts: pa.Array) -> Iterator[tuple[int, str, "regex.Match"]]:
    """Yield (row, kind, match) for every identifier, ordered by row, kind and position.

    Each kind is searched independently for leftmost, non-overlapping matches. A match that fails
    validation is discarded, and its span is not searched again.
    """
    any_prefilter = "|".join(
        prefilter for prefilter, _, _ in _IDENTIFIER_PATTERNS.values()
    )
    rows = np.flatnonzero(pc.match_substring_regex(texts, any_prefilter))
    candidates = texts.take(rows)
    masks = [
        pc.match_substring_regex(candidates, spec[0]).to_pylist()
        for spec in _IDENTIFIER_PATTERNS.values()
    ]
    for row, text, *prefilter_hits in zip(
        rows.tolist(), candidates.to_pylist(), *masks
    ):
        for (kind, (_, pattern, is_valid)), is_hit in zip(
            _IDENTIFIER_PATTERNS.items(), prefilter_hits
        ):
            matches = regex.finditer(pattern, text) if is_hit else ()
            yield from ((row, kind, match) for match in matches if is_valid(match[0]))
