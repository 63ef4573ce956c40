"""Secrets in texts: patterns that stand alone, and credentials found by their other parts.

A short password, a user name or the address of a service says little by itself.  Such weak
candidates are reported only where complementary parts meet: the parts of a text are joined
with the scopes (stretches of neighbouring lines that no blank line breaks) that contain
them, and a scope has to hold an access identifier and a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tessera.llm.support import text_function

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("base", pa.bool_())]))
NEAR = 400  # characters between the parts of one credential, at most

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Weak candidates are values behind a name; how the name ends says which part they are.
NAMED = re.compile(r"""(?<![A-Za-z0-9_.-])([A-Za-z][A-Za-z0-9_.-]{1,40}+)["']? {0,3}[:=] {0,3}["']?([^\s"',;]{3,128})""")
URL = re.compile(r"[a-z][a-z0-9+]{1,11}://[A-Za-z0-9.-]+(?::[0-9]{2,5})?")
HOST = re.compile(r"(?:[a-z][a-z0-9+]{1,11}://)?(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|localhost)(?::[0-9]{2,5})?(?:/|$)")
KEY_NAMES = ("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "apikey", "authkey",
             "privatekey", "secretkey", "secretaccesskey")
IDENTIFIER_NAMES = ("user", "username", "userid", "login", "account", "accountid", "clientid", "accesskey",
                    "accesskeyid", "keyid")
ENDPOINT_NAMES = ("host", "hostname", "server", "endpoint", "url", "dsn")
JOINED = str.maketrans("", "", "_.-")
BREAK = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int
    base: bool


def pattern_spans(text: str) -> list[Span]:
    """Matches that are reported wherever they stand, leftmost and apart within each kind."""
    assigned = ASSIGNED.finditer(text) if ":" in text or "=" in text else ()
    found = [Span(m.start(), 0, m.end(), True) for m in assigned if len(m[2]) >= 8]
    found += [Span(m.start(), 1, m.end(), True) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end(), True) for m in HEX.finditer(text)]
    return sorted(found)


def named_values(text: str) -> Iterator[Span]:
    """Values whose names call them an access identifier, a secret or an endpoint."""
    for match in NAMED.finditer(text) if ":" in text or "=" in text else ():
        name = match[1].translate(JOINED).lower()
        if name.endswith(KEY_NAMES):
            yield Span(match.start(2), 4, match.end(2), False)
        elif name.endswith(IDENTIFIER_NAMES):
            yield Span(match.start(2), 3, match.end(2), False)
        elif name.endswith(ENDPOINT_NAMES) and HOST.match(match[2]):
            yield Span(match.start(2), 5, match.end(2), False)


def touching(span: Span, others: list[Span]) -> bool:
    """Does ``span`` overlap one of ``others``, which are sorted and apart from each other?"""
    at = bisect_left(others, (span.end,))
    return at > 0 and others[at - 1].end > span.start


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak candidates that complete a credential with other parts in their scope.

    An identifier needs a secret, a secret an identifier, and an endpoint both.  Pattern
    matches are parts, too: assigned values are secrets and access ids are identifiers.  A
    bare hexadecimal string is as often a checksum and supports nothing.  Candidates that
    overlap a pattern match are left to it."""
    by_kind = [[span for span in base if span.kind == kind] for kind in range(3)]

    def free(spans: Iterable[Span]) -> list[Span]:
        return [span for span in spans if not any(touching(span, others) for others in by_kind)]

    weak = free(named_values(text))
    identifiers = sorted(by_kind[1] + [span for span in weak if span.kind == 3])
    keys = sorted(by_kind[0] + [span for span in weak if span.kind == 4])
    if not identifiers or not keys:
        return []
    named = [span for span in weak if span.kind == 5]
    urls = free(Span(match.start(), 5, match.end(), False) for match in URL.finditer(text))
    weak += [span for span in urls if not touching(span, named)]
    breaks = [match.start() for match in BREAK.finditer(text)]

    def meets(span: Span, others: list[Span]) -> bool:
        """Does one of ``others`` start in the scope around ``span``?"""
        at = bisect_left(breaks, span.start)
        low = max(breaks[at - 1] if at else 0, span.start - NEAR)
        high = min(breaks[at] if at < len(breaks) else len(text), span.end + NEAR)
        first = bisect_left(others, (low,))
        return first < len(others) and others[first].start < high

    needed = {3: (keys,), 4: (identifiers,), 5: (identifiers, keys)}
    return [span for span in weak if all(meets(span, others) for others in needed[span.kind])]


def secret_spans(text: str) -> list[Span]:
    """Pattern matches and linked candidates, by start and then by kind."""
    base = pattern_spans(text)
    return sorted(base + linked_spans(text, base))


def find_secrets(text: str | Column = "text") -> Column:
    """Array of spans (kind, start, end, base) of each whole text, in code points.

    ``base`` marks matches that stand alone: assign, access and hex.  The others (identifier,
    key, endpoint) were linked to complementary parts near them.  A null or empty text has no
    spans; repeated credentials are separate spans."""
    def make():
        return lambda t: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "base": s.base}
                          for s in secret_spans(t)]
    return text_function(make, SPANS, SPANS_ARROW)(text)
