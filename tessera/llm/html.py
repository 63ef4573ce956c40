"""Main text of web pages, chosen block by block by a bidirectional LSTM.

A page becomes the sequence of its text blocks.  Each block is described by the elements
around it, its words and its share of link text; the network reads the whole sequence in
both directions and keeps or drops every block.  It learns from the pages' own mark-up:
blocks whose elements say what they are teach it, under changed names and under none, to judge
by the words and neighbours of the others as well.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of elements, classes and ids that mark what surrounds an article, and the article.
AROUND = frozenset("""nav header footer aside form menu menubar navbar ad ads advert advertisement banner sponsor
sponsored promo promotion sidebar comment comments reply replies discussion cookie cookies notice consent gdpr
newsletter subscribe signup login related recommended share sharing social breadcrumb breadcrumbs popup modal
dialog overlay widget button select fieldset toolbar pagination pager copyright disclaimer masthead alert""".split())
INSIDE = frozenset("article main content post story entry".split())
UNREAD = "script|style|template|noscript|title|svg|iframe|object|math|textarea"
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr img br input""".split())
WHOLE = frozenset(["html", "body"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "p"}, "option": {"option"}}
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<({UNREAD})\b(?:"[^"]*"|'[^']*'|[^>"'])*+>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*+>|[^<]++|<""",
                    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")
PATH_SIZE, WORD_SIZE = 24, 16
INPUT, HIDDEN = PATH_SIZE + WORD_SIZE + 6, 12
BATCH = 64  # pages read by the network together
MOST_BLOCKS = 1 << 15  # blocks, with padding, that the network reads at a time, unless one page has more


class Block(NamedTuple):
    text: str
    path: tuple[tuple[str, ...], ...]  # element name and the words of its class, id and role, outermost first
    linked: int  # characters of link text


def page_blocks(html: str) -> list[Block]:
    """Text blocks in page order: character references decoded, white space made single.

    Mark-up need not be well-formed: an end tag closes what it names and everything in it,
    or nothing; scripts, styles, titles and comments are not text.  Elements around the whole
    page say nothing about a block: html and body have no classes here, and a form that holds
    most of the text is left out."""
    blocks, parts, open_elements, linked, in_link = [], [], [], 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(names for _, names in open_elements), linked))
        parts.clear()
        linked = 0

    for match in MARKUP.finditer(html):
        name = match[3]
        if name is None:
            content = match[0]
            if content[0] != "<" or content == "<":
                content = unescape(content)
                parts.append(content)
                linked += len(content) * (in_link > 0)
            continue
        name, closing = name.lower(), match[2] == "/"
        if name in INLINE:
            if name == "a":
                in_link = 0 if closing else 1
            elif name == "br":
                parts.append(" ")
            continue
        if closing:
            at = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == name), None)
            if at is not None:
                end_block()
                del open_elements[at:]
                in_link = 0
            continue
        end_block()
        if name not in VOID:
            if open_elements and open_elements[-1][0] in CLOSES.get(name, ()):
                open_elements.pop()
            said = " ".join(a or b or c for a, b, c in NAMES.findall(match[4])).lower() if match[4] and name not in WHOLE else ""
            open_elements.append((name, (name, *NAME_WORD.findall(said))))
    end_block()
    return without_page_form(blocks)


def without_page_form(blocks: list[Block]) -> list[Block]:
    """The blocks with no form in their paths that holds more than half of all text."""
    held = Counter()
    for block in blocks:
        for depth, names in enumerate(block.path):
            if names[0] == "form":
                held[block.path[:depth + 1]] += len(block.text)
    half = sum(len(block.text) for block in blocks) / 2
    wide = {path for path, length in held.items() if length > half}
    return [block._replace(path=tuple(names for depth, names in enumerate(block.path)
                                      if block.path[:depth + 1] not in wide)) for block in blocks] if wide else blocks


def marked_as(path: tuple[tuple[str, ...], ...]) -> int:
    """What the innermost telling element says: 1 article, -1 something around it, 0 nothing.

    A header within an article belongs to it."""
    for depth in range(len(path) - 1, -1, -1):
        names = path[depth]
        if any(name in AROUND for name in names):
            if names[0] == "header" and any("article" in outer for outer in path[:depth]):
                continue
            return -1
        if any(name in INSIDE for name in names):
            return 1
    return 0


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of INPUT numbers for each block."""
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for i, (block, row) in enumerate(zip(blocks, rows)):
        for names in block.path:
            for name in names:
                code = zlib.crc32(name.encode())
                row[code % PATH_SIZE] += 0.5 - (code >> 16 & 1)
        words = block.text.lower().split()
        for word in words:
            code = zlib.crc32(word.encode("utf-8", "surrogatepass"))
            row[PATH_SIZE + code % WORD_SIZE] += 0.5 - (code >> 16 & 1)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] /= np.sqrt(len(words))
        row[-6:] = (min(len(words), 100) / 50, block.linked / len(block.text), i / len(blocks),
                    len(block.path) / 8, block.text[-1] in ".!?", 1)
    return np.clip(rows, -3, 3)


class Network:
    """A bidirectional LSTM with one output for each step, in numpy."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = [random.standard_normal((INPUT + HIDDEN, 4 * HIDDEN)).astype(np.float32) * 0.15
                        for _ in range(2)]
        self.out = random.standard_normal(2 * HIDDEN + 1).astype(np.float32) * 0.1

    def read(self, steps: np.ndarray, real: np.ndarray, weights: np.ndarray,
             train: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of (step, page, input) in the order given; where ``real`` is 0 the
        state is empty.  With ``train``, also returns what the backward pass needs."""
        state = np.zeros((steps.shape[1], HIDDEN), np.float32)
        cell, states, kept = state, [], []
        for inputs, mask in zip(steps, real[:, :, None]):
            joined = np.concatenate([inputs, state], 1)
            gates = joined @ weights
            write, keep, show = (1 / (1 + np.exp(-gates[:, i * HIDDEN:(i + 1) * HIDDEN])) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, (keep * cell + write * new) * mask
            shown = np.tanh(cell)
            state = show * shown * mask
            states.append(state)
            if train:
                kept.append((joined, write, keep, show, new, before, shown, mask))
        return np.stack(states), kept

    @staticmethod
    def gradient(kept: list, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Back-propagation through time: ``wanted`` is the loss gradient of each state."""
        total = np.zeros_like(weights)
        state = np.zeros_like(wanted[0])
        cell = np.zeros_like(state)
        for (joined, write, keep, show, new, before, shown, mask), own in zip(reversed(kept), wanted[::-1]):
            state = (state + own) * mask
            cell = (cell + state * show * (1 - shown ** 2)) * mask
            gates = np.concatenate([cell * new * write * (1 - write), cell * before * keep * (1 - keep),
                                    state * shown * show * (1 - show), cell * write * (1 - new ** 2)], 1)
            total += joined.T @ gates
            state = (gates @ weights.T)[:, INPUT:]
            cell = cell * keep
        return total

    def both(self, steps: np.ndarray, real: np.ndarray, train: bool = False) -> tuple[np.ndarray, list, list]:
        forth, kept_forth = self.read(steps, real, self.weights[0], train)
        back, kept_back = self.read(steps[::-1], real[::-1], self.weights[1], train)
        ones = np.ones((*real.shape, 1), np.float32)
        return np.concatenate([forth, back[::-1], ones], 2), kept_forth, kept_back

    def margins(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Positive for blocks of the main text; pages of similar length are read together.

        Pages read together are padded to the longest, so there are fewer of them the longer they are."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: -len(pages[i]))
        while order:
            together = max(1, min(BATCH, MOST_BLOCKS // len(pages[order[0]])))
            some, order = order[:together], order[together:]
            steps, real = padded([pages[i] for i in some])
            scores = self.both(steps, real)[0] @ self.out
            for column, i in enumerate(some):
                result[i] = scores[:len(pages[i]), column]
        return result

    def train(self, pages: list[np.ndarray], targets: list[np.ndarray], rounds: int = 300) -> None:
        """Adam on the logistic loss of the blocks whose target is 1 or -1."""
        random = np.random.default_rng(1)
        values = [*self.weights, self.out]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rounds + 1):
            some = random.choice(len(pages), min(32, len(pages)), replace=False)
            steps, real = padded([pages[i] for i in some])
            wanted = padded([targets[i][:, None] for i in some])[0][:, :, 0]
            states, forth, back = self.both(steps, real, train=True)
            error = -wanted / (1 + np.exp(np.clip(wanted * (states @ self.out), -30, 30))) / max(1, np.abs(wanted).sum())
            through = error[:, :, None] * self.out
            gradients = [self.gradient(forth, through[:, :, :HIDDEN], self.weights[0]),
                         self.gradient(back, through[::-1, :, HIDDEN:2 * HIDDEN], self.weights[1]),
                         np.einsum("tn,tnh->h", error, states)]
            for value, gradient, m, v in zip(values, gradients, first, second):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient ** 2 - v)
                value -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(step, page, value) with zeros behind shorter pages, and which steps are real."""
    steps = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(steps.shape[:2], np.float32)
    for i, page in enumerate(pages):
        steps[:len(page), i], real[:len(page), i] = page, 1
    return steps, real


def _renamed(blocks: list[Block], random: np.random.Generator) -> list[Block]:
    """The same blocks under other names of the same meaning."""
    kinds = [sorted(AROUND - {"header"}), sorted(INSIDE)]
    new: dict[str, str] = {}

    def name(old: str) -> str:
        for kind in kinds:
            if old in kind and old not in new:
                new[old] = kind[random.integers(len(kind))]
        return new.get(old, old)

    return [block._replace(path=tuple(tuple(map(name, names)) for names in block.path)) for block in blocks]


def _unnamed(blocks: list[Block]) -> list[Block]:
    """The same blocks in elements that do not say what they are."""
    telling = AROUND | INSIDE

    def plain(names: tuple[str, ...]) -> tuple[str, ...]:
        return ("div" if names[0] in telling else names[0], *(name for name in names[1:] if name not in telling))

    return [block._replace(path=tuple(map(plain, block.path))) for block in blocks]


def fit_block_labeller(pages: DataFrame, page_id: str = "page_id", html: str = "html", most: int = 400,
                       longest: int = 50_000) -> Network:
    """Learn from at most ``most`` pages of up to ``longest`` characters.

    A third of the copies have no telling names, so words, links and neighbours count where a
    page says nothing.  Without pages that mark their article, the network
    learns from a page of one paragraph between a menu and a footer."""
    narrow = pages.where(F.length(html).between(1, longest)).select(F.col(page_id).alias("id"), F.xxhash64(page_id).alias("hash"))
    drawn = narrow.orderBy("hash", "id").limit(most).select("id").distinct()
    contents = pages.where(F.length(html).between(1, longest)).select(F.col(page_id).alias("key"), F.col(html).alias("html"))
    sample = contents.join(F.broadcast(drawn), F.col("key").eqNullSafe(F.col("id")), "left_semi")
    found = [row[0] for row in sample.select("html").limit(most).collect()]
    plain = "<nav><a href=/>Home</a></nav><article><p>One sentence of an article.</p></article><footer>Terms</footer>"
    random = np.random.default_rng(2)
    described, targets = [], []
    for content in [*sorted(found), plain, plain]:
        blocks = page_blocks(content)
        says = np.array([marked_as(block.path) for block in blocks], np.float32)
        if says.any():
            for copy in (blocks, _renamed(blocks, random), _unnamed(blocks)):
                described.append(describe(copy))
                targets.append(says)
    network = Network()
    network.train(described, targets)
    return network


def main_texts(network: Network, pages: list[list[Block]]) -> list[str]:
    """The blocks of each page that the network keeps, joined by an empty line."""
    margins = network.margins([describe(blocks) for blocks in pages])
    return ["\n\n".join(block.text for block, margin in zip(blocks, row) if margin > 0)
            for blocks, row in zip(pages, margins)]


def extract_main_text(network: Network, html: str | Column = "html") -> Column:
    """Main text of each whole page: its blocks in page order, joined by an empty line.

    Empty for null and empty pages and for pages without a main block.  A page without any
    mark-up is one block, judged like the others."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, pages = [], []
            for page in batch:
                pages.append(page_blocks(page.as_py() or ""))
                if len(pages) == 4 * BATCH or sum(map(len, pages)) > MOST_BLOCKS:
                    texts += main_texts(network, pages)
                    pages = []
            yield pa.array(texts + main_texts(network, pages), pa.string())

    return extract(html)
