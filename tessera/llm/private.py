"""Personal data in texts: patterns, and a skip-chain conditional random field over them.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  The field
labels every word that holds a digit or an at sign.  Neighbouring words share a potential,
and so do distant words that repeat or resemble each other; loopy message passing carries
the certain labels of pattern matches along both, so a number that is a phone number in one
place is found where it is written without its prefix, too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.support import text_function

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of words that are none of these
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("base", pa.bool_())]))
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind and the possessive repeats keep long runs of digits linear.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")  # a word with a digit or an at sign
PLAIN_NUMBER = re.compile(r"[^\w+(]*[0-9]+(?:[.,'][0-9]+)*[^\w)]*")  # written like a count, a price or a year
EDGE = re.compile(r"^[^\w+(]+|[^\w)]+$")
COUNT = "number"  # the shape of all plain numbers; it never tells personal data from a count
ROUNDS = 10


class Span(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int
    base: bool


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, at sign and dotted domain, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and non-overlapping within each kind."""
    found = [Span(start, 0, end, True) for start, end in _emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            found.append(Span(match.start(), 1, match.end(), True))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(match.start(), 2, match.end(), True))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(Span(match.start(), 3, match.end(), True))
    return sorted(found)


class Words(NamedTuple):
    """The field's variables and edges for one text."""

    places: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray  # index of the pattern match's kind, or OTHER
    chain: list[tuple[int, int]]  # neighbours
    skip: list[tuple[int, int]]  # words that repeat or resemble an earlier one, and the matches next to each


def _words(text: str, spans: list[Span]) -> Words:
    places, shapes, labels, chain, skip, last = [], [], [], [], [], {}
    matched: dict[str, int] = {}  # the last word within a match
    waiting: dict[str, list[int]] = {}  # words outside matches since then
    at = 0
    for i, match in enumerate(MARKED.finditer(text)):
        word, (start, end) = match[0], match.span()
        digits = NOT_DIGIT.sub("", word)
        while at < len(spans) and spans[at].end <= start:
            at += 1
        over = next((s for s in spans[at:at + 4] if s.start < end and s.end > start), None)
        labels.append(over.kind if over else OTHER)
        card = 14 <= len(digits) <= 19 and passes_luhn(digits)
        shapes.append(COUNT if PLAIN_NUMBER.fullmatch(word) and not card else
                      f"{'@' in word}{min(word.count('.'), 4)}{min(len(digits), 20)}{word[0] == '+'}{card}"
                      f"{min(word.count('-'), 3)}")
        if places and start - places[-1][1] <= 1:
            chain.append((i - 1, i))
        places.append((start, end))
        # A word resembles another with the same digits, or the same last seven of them.
        keys = {word.lower()} | ({digits, digits[-7:]} if len(digits) >= 7 else set())
        similar = {last[key] for key in keys if key in last}
        for key in keys:
            if over:
                similar.update(waiting.pop(key, ()))
                matched[key] = i
            else:
                similar.update([matched[key]] if key in matched else ())
                waiting.setdefault(key, []).append(i)
        skip += [(earlier, i) for earlier in sorted(similar)]
        last.update(dict.fromkeys(keys, i))
    return Words(places, shapes, np.array(labels, int), chain, skip)


class PrivateDataModel(NamedTuple):
    shapes: dict[str, np.ndarray]  # log potential of each label for a word's shape
    unknown: np.ndarray  # for shapes not seen in training
    chain: np.ndarray  # label x label potentials of neighbours
    skip: np.ndarray  # and of words that repeat or resemble each other


def fit_private_data_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           most: int = 5000) -> PrivateDataModel:
    """Potentials from the pattern matches of at most ``most`` texts that hold a digit or @.

    Training is piecewise: each potential is the smoothed frequency of its labels.  Words
    outside the patterns that resemble a match teach nothing, as the field is to label them.
    Executors count; the driver gets one row for each shape and pair of labels."""
    def factors():
        def of(content: str) -> list[str]:
            words = _words(content, pattern_spans(content))
            matched = words.labels != OTHER
            open_words = {k for edge in words.skip if matched[edge[0]] != matched[edge[1]] for k in edge if not matched[k]}
            named = [f"w {shape} {label}" for k, (shape, label) in enumerate(zip(words.shapes, words.labels))
                     if k not in open_words]
            for name, edges in (("c", words.chain), ("s", words.skip)):
                named += [f"{name} {words.labels[i]} {words.labels[j]}" for i, j in edges
                          if not open_words & {i, j}]
            return named
        return of

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    ids = texts.where(F.col("text").rlike("[0-9@]")).select("id").orderBy(F.xxhash64("id"), "id").limit(most).distinct()
    sample = texts.join(F.broadcast(ids), "id", "left_semi")
    counted = (sample.select(F.explode(text_function(factors, "array<string>", pa.list_(pa.string()))("text"))
                             .alias("factor")).groupBy("factor").count().collect())
    shapes: dict[str, np.ndarray] = {}
    pairs = {"c": np.ones((OTHER + 1, OTHER + 1)), "s": 0.1 + 10 * np.eye(OTHER + 1)}
    totals = np.full(OTHER + 1, 0.1)
    for factor, count in Counter({row.factor: row["count"] for row in counted}).items():
        name, first, second = factor.split(" ")
        if name == "w":
            shapes.setdefault(first, np.full(OTHER + 1, 0.1))[int(second)] += count
            totals[int(second)] += count
        else:
            pairs[name][int(first), int(second)] += count
            pairs[name][int(second), int(first)] += count
    # A pair potential is how much likelier two labels meet than by chance.
    ratio = {name: p / np.outer(p.sum(0), p.sum(0)) * p.sum() for name, p in pairs.items()}
    return PrivateDataModel({shape: np.log(c / c.sum()) for shape, c in shapes.items()},
                            np.log(totals / totals.sum()), ratio["c"], ratio["s"])


def label_words(model: PrivateDataModel, words: Words) -> np.ndarray:
    """Marginal label probabilities of each word after loopy message passing.

    Words within pattern matches keep their labels; every other word starts from the
    potentials of its shape.  A plain number is most likely a count, so only a link to a match
    makes it personal data."""
    count = np.log(np.append(np.full(OTHER, 0.02), 1 - 0.02 * OTHER))
    nodes = np.stack([count if shape == COUNT else model.shapes.get(shape, model.unknown) for shape in words.shapes])
    certain = words.labels != OTHER
    nodes[certain] = -30.0
    nodes[certain, words.labels[certain]] = 0.0
    edges = np.array(words.chain + words.skip, int).reshape(-1, 2)
    if len(edges):
        potentials = np.concatenate([np.broadcast_to(model.chain, (len(words.chain), OTHER + 1, OTHER + 1)),
                                     np.broadcast_to(model.skip, (len(words.skip), OTHER + 1, OTHER + 1))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))  # the same edge the other way
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            beliefs = nodes.copy()
            np.add.at(beliefs, target, messages)
            # However many words ask a match to change its label, it keeps it.
            without = np.where(certain[source, None], nodes[source], beliefs[source] - messages[back])
            without -= without.max(1, keepdims=True)
            sent = np.log(np.einsum("ei,eij->ej", np.exp(without), potentials) + 1e-12)
            sent -= sent.max(1, keepdims=True)
            change, messages = np.abs(sent - messages).max(), (sent + messages) / 2
            if change < 1e-3:
                break
        nodes = nodes.copy()
        np.add.at(nodes, target, messages)
    scores = np.exp(nodes - nodes.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def private_spans(model: PrivateDataModel, text: str) -> list[Span]:
    """Pattern matches and the words that the field labels, by start and then by kind."""
    base = pattern_spans(text)
    words = _words(text, base)
    added = []
    if (words.labels == OTHER).any():
        marginals = label_words(model, words)
        for (start, end), label, row in zip(words.places, words.labels, marginals):
            kind = int(row.argmax())
            if label == OTHER and kind != OTHER and row[kind] > 0.5:
                edges = [m.span() for m in EDGE.finditer(text[start:end])]
                left = next((b for a, b in edges if a == 0), 0)
                right = next((a for a, b in edges if b == end - start and a > 0), end - start)
                if added and added[-1].kind == kind and start - added[-1].end <= 1:
                    added[-1] = added[-1]._replace(end=start + right)
                else:
                    added.append(Span(start + left, kind, start + right, False))
    return sorted(base + added)


def find_private_data(model: PrivateDataModel, text: str | Column = "text") -> Column:
    """Array of spans (kind, start, end, base) of each whole text, in code points.

    ``base`` marks pattern matches; the others come from the field.  A null or empty text
    has no spans."""
    def make():
        return lambda t: [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "base": s.base}
                          for s in private_spans(model, t)]
    return text_function(make, SPANS, SPANS_ARROW)(text)


def redact_private_data(model: PrivateDataModel, text: str | Column = "text") -> Column:
    """Each text with its spans replaced by their kind in brackets; overlapping spans by the
    first one's.  Null stays null."""
    def redact(content: str) -> str:
        parts, done = [], 0
        for span in private_spans(model, content):
            if span.start >= done:
                parts += [content[done:span.start], f"[{KINDS[span.kind].upper()}]"]
            done = max(done, span.end)
        return "".join(parts) + content[done:] if parts else content

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), text_function(lambda: redact, "string", pa.string())(column))
