"""Detect potential credentials: strings in known secret formats, and opaque tokens anywhere."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class _SecretPattern(NamedTuple):
    """A prefilter regex (`hint`), the full pattern, and the captured value's minimum length."""

    hint: str
    pattern: str
    min_length: int


_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_SECRET_PATTERNS = {
    "assign": _SecretPattern(
        _SECRET_NAME_PATTERN,
        _SECRET_NAME_PATTERN + r"""["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": _SecretPattern("AKIA", "(AKIA[A-Z0-9]+)", 18),
    "hex": _SecretPattern("[0-9a-f]{16}", "([0-9a-f]{16,})", 16),
    "opaque": _SecretPattern(
        "[0-9][A-Za-z]|[A-Za-z][0-9]", "([A-Za-z0-9+/_-]{12,}=*)", 12
    ),
}
SECRET_KINDS = tuple(_SECRET_PATTERNS)

# FORMAL_KINDS are reported on format alone; DECLARING_KINDS are explicitly marked as credentials.
FORMAL_KINDS = SECRET_KINDS[:3]
DECLARING_KINDS = SECRET_KINDS[:2]

# Substrings that mark a value as a documentation placeholder.
PLACEHOLDERS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)

# Values below this entropy, in bits per character, are treated as filler (e.g. 0000 or abab).
MIN_ENTROPY = 2.5

# A token looks generated if it has at least MIN_GENERATED_LENGTH characters, and at most
# MAX_MEAN_RUN characters per run on average. A run is a sequence of digits or capitals, or a word.
MIN_GENERATED_LENGTH = 20
MAX_MEAN_RUN = 3

_CHAR_RUN_PATTERN = "[0-9]+|[A-Z]?[a-z]+|[A-Z]+"


class Candidate(NamedTuple):
    """A match span in code points, and the potential secret `value` within it."""

    kind: str
    start: int
    end: int
    value: str

    @property
    def is_filler(self) -> bool:
        """Whether the value has too little entropy for a credential or contains a placeholder."""
        frequencies = [n / len(self.value) for n in Counter(self.value).values()]
        entropy = -sum(p * math.log2(p) for p in frequencies)
        return entropy < MIN_ENTROPY or any(
            map(self.value.lower().__contains__, PLACEHOLDERS)
        )

    @property
    def looks_generated(self) -> bool:
        """Whether the value is long and switches character class more often than names or words."""
        if len(self.value) < MIN_GENERATED_LENGTH:
            return False
        return len(self.value) <= MAX_MEAN_RUN * sum(
            1 for _ in re.finditer(_CHAR_RUN_PATTERN, self.value)
        )


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    """Yield (row index, candidates sorted by kind and position) for rows passing the prefilter.

    Each kind is searched independently, left to right and without overlaps. A match whose value is
    too short is dropped and not rescanned. An opaque token must contain a digit next to a letter,
    and must not be fully covered by matches of the other kinds.
    """
    prefilter = "|".join(spec.hint for spec in _SECRET_PATTERNS.values())
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, prefilter))
    matched_texts = texts.take(row_indices)
    hint_masks = [
        pc.match_substring_regex(matched_texts, spec.hint).to_pylist()
        for spec in _SECRET_PATTERNS.values()
    ]
    for row_index, text, *has_hints in zip(
        row_indices.tolist(), matched_texts.to_pylist(), *hint_masks
    ):
        yield row_index, list(
            _iter_text_candidates(
                text,
                [kind for kind, has_hint in zip(SECRET_KINDS, has_hints) if has_hint],
            )
        )


def _iter_text_candidates(text: str, kinds: list[str]) -> Iterator[Candidate]:
    covered = np.zeros(len(text), bool)
    for kind in kinds:
        spec = _SECRET_PATTERNS[kind]
        for match in re.finditer(spec.pattern, text, re.ASCII):
            value = match[1]
            span_covered = covered[match.start() : match.end()]
            is_eligible = kind in FORMAL_KINDS or (
                re.search(spec.hint, value) and not span_covered.all()
            )
            if len(value) >= spec.min_length and is_eligible:
                span_covered[:] = True
                # A trailing period is sentence punctuation, not part of the value.
                yield Candidate(kind, *match.span(), value.rstrip("."))
