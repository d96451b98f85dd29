"""Regex matching for secrets: *base* findings are always reported, while *candidates* must be scored by a model."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("assign", "access", "hex")
CANDIDATE_KINDS = ("value", "token")
KINDS = BASE_KINDS + CANDIDATE_KINDS

# Maps each kind to a pattern and the minimum length of the secret, which is captured by group 1.
_BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_MIN_VALUE_LENGTH = 6

# The value of any assignment: quoted, terminated by whitespace, or delimited by list separators.
# A run with no trailing separator is also consumed, capturing an empty value, so that no character is scanned twice.
_ASSIGNMENT_OPERATOR = r"(?::(?!//)=?|=>?)[^\S\n]*+"
_QUOTED_VALUE = re.compile(
    _ASSIGNMENT_OPERATOR + r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')"""
)
_WHOLE_VALUE = re.compile(r"(?::=(?=\s)|=>(?=\s)|:(?!//)|=)[^\S\n]*+(\S++)")
_DELIMITED_VALUE = re.compile(
    _ASSIGNMENT_OPERATOR + r"""(?:([^\s"'`,;]++)(?=[,;])|[^\s"'`,;]++())"""
)
_SUBSEQUENT_VALUE = re.compile(r"""[,;&]\w++=([^\s"'`,;]++)""")
# A quoted value that may contain nested quotes, followed by up to three punctuation characters.
_IN_QUOTES = re.compile(r"""(["'`])(.*)\1[^\w"'`]{0,3}""")
# The password in a URL of the form scheme://user:password@host.
_URL_CREDENTIALS = re.compile(r"://[^\s/:@]*+:((?:(?!://)\S)+)@")
# Any long run of characters used in access keys, excluding plain words and runs with no letters.
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{16,}={0,2}")
_WORD_OR_NON_ALPHA = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)\.?|[^A-Za-z]+")


class Span(NamedTuple):
    """A text range in zero-based code point offsets. `end` is exclusive.

    The full regex match begins `lead` code points before `start`. For an assignment, it begins at the name.
    """

    kind: str
    start: int
    end: int
    probability: float = 1.0
    lead: int = 0


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_pattern_spans(
    text: str, patterns: dict[str, tuple[str, int]]
) -> Iterator[Span]:
    for kind, (pattern, min_length) in patterns.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(1), lead=match.start(1) - match.start())


def base_findings(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind. Matches of different kinds may overlap."""
    return sort_spans(_find_pattern_spans(text, _BASE_PATTERNS))


def _find_value_spans(text: str) -> set[tuple[int, int]]:
    patterns = _QUOTED_VALUE, _DELIMITED_VALUE, _SUBSEQUENT_VALUE
    spans = {
        match.span(match.lastindex)
        for pattern in patterns
        for match in pattern.finditer(text)
    }
    end_by_start = dict(sorted(spans))
    url_password_spans = dict(
        match.span(1) for match in _URL_CREDENTIALS.finditer(text)
    )
    for match in _WHOLE_VALUE.finditer(text):
        (start, end), quoted_match = match.span(1), _IN_QUOTES.fullmatch(
            text, *match.span(1)
        )
        if quoted_match:
            spans.add(quoted_match.span(2))
        elif end_by_start.get(start + 1, 0) < end and start not in url_password_spans:
            spans.add((start, end))
    return spans | url_password_spans.items()


def candidates(text: str) -> list[Span]:
    """Return all candidate value and token spans. Values can contain any character, and spans may overlap."""
    spans = _find_value_spans(text) if ":" in text or "=" in text else ()
    values = [
        Span("value", start, end)
        for start, end in sorted(spans)
        if end - start >= _MIN_VALUE_LENGTH
    ]
    tokens = [
        Span("token", *match.span())
        for match in _TOKEN.finditer(text)
        if not _WORD_OR_NON_ALPHA.fullmatch(match[0])
    ]
    return sort_spans(values + tokens)


def add_uncontained_spans(
    base_spans: Iterable[Span], candidate_spans: Iterable[Span]
) -> list[Span]:
    """Return all `base_spans` plus the `candidate_spans` that are not contained in another span."""
    result, max_end = [], 0
    for span in sorted(
        [*base_spans, *candidate_spans],
        key=lambda span: (span.start, -span.end, KINDS.index(span.kind)),
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return sort_spans(result)
