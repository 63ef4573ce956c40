"""Allow and block rules for web addresses, matched in a trie.

The trie's upper part branches on host labels from the right, its lower part on path
segments.  Rules come from the caller as a list, so the trie that goes to every task is
as small as that list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PATHS, ENDS = object(), object()  # keys that no label or segment can equal
RESULT = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    path = rest[end:]
    stop = min((at for at in map(path.find, "?#") if at >= 0), default=len(path))
    return rest[:end].translate(UPPER), path[:stop]


class UrlRules:
    """Rules such as ``("block", "example.com/private/")``: a host and a path prefix.

    A rule fits its host and every subdomain if the path starts with the rule's; a rule
    without a slash fits every path.  The longest fitting rule wins, the more exact host
    before the longer path; of equal rules the last one counts."""

    def __init__(self, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW):
        self.otherwise, self.root = otherwise, {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(UPPER).split(".")):
                node = node.setdefault(label, {})
            *whole, last = (slash + path).split("/")
            node = node.setdefault(PATHS, {})
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault(ENDS, {})[last] = (rule, verdict)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The winning rule, if any, and the verdict."""
        node, best = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get(PATHS)
            for segment in segments:
                if below is None:
                    break
                fitting = [start for start in below.get(ENDS, ()) if segment.startswith(start)]
                if fitting:
                    best = below[ENDS][max(fitting, key=len)]
                below = below.get(segment)
        return best or (None, self.otherwise)


def judge_urls(rules: Iterable[tuple[str, str]], url: str | Column = "url", otherwise: str = ALLOW) -> Column:
    """Struct (host, path, rule, verdict) of each address; ``otherwise`` where no rule fits.

    Null addresses and those without ``://`` have an empty host and path."""
    rules = list(rules)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = UrlRules(rules, otherwise)
        for batch in batches:
            rows = []
            for address in batch:
                host, path = split_url(address.as_py())
                rule, verdict = trie.judge(host, path)
                rows.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
            yield pa.array(rows, RESULT)

    return judge(url)
