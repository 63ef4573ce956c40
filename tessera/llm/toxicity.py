"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary texts and one on the short pieces of words that
toxic texts hold more often; pieces, since insults are inflected, and since some scripts put no
blanks between words.  Every window of a whole text is compressed with the ordinary dictionary
and with both together.  The bytes that the toxic one saves in a passage, against its length, are
the passage's distance; the highest of a text decides, so harmless text around an insult doesn't
hide it.
"""

from __future__ import annotations

import heapq
import math
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.support import Threshold, labelled_texts, share_of_ones, text_function

WINDOW = 24  # bytes
PIECE = 6  # bytes of a piece of a word, blanks around the word included: the shortest match looked for
NEAR = 12  # bytes within which only the strongest piece of a word is taken
GAP = b"\0"  # stands between pieces, so that nothing else in the toxic dictionary matches text
PASSAGE = 100  # windows of a passage; a shorter text is one
STEADY = 300  # bytes added to a passage's length, so that one word in a short text counts less


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    threshold: Threshold


class Letters(dict):
    """Code points to what stands for them, in characters of one byte each.

    A letter of an alphabet is one byte, so a piece holds as many letters in each of them; an
    ideogram or syllable is three, so two of them are a piece.  All else is a blank."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if unicodedata.category(letter)[0] not in "LMN":
            letter = " "
        elif code >= 0x2E80:
            letter = letter.encode().decode("latin-1")
        elif code >= 0x80:
            letter = chr(code & 0x7F | 0x80)
        self[code] = letter
        return letter


LETTERS = Letters()
LATIN = "".join(map(LETTERS.__getitem__, range(256))).encode("latin-1")


def words_of(text: str) -> list[bytes]:
    """All words of a text, whole and in lower case."""
    text = text.lower()
    try:
        return text.encode("latin-1").translate(LATIN).split(b" ")
    except UnicodeEncodeError:
        return text.translate(LETTERS).encode("latin-1").split(b" ")


def written(text: str) -> bytes:
    """A whole text as its words, each after a blank."""
    return b"".join(b" " + word for word in words_of(text) if word)


def windows(data: bytes, size: int) -> Iterator[bytes]:
    """All of ``data`` in windows of at most ``size`` bytes that end at blanks where they can.

    Where they cannot, the next window begins early enough to hold every piece that the end
    cuts, but none that was whole."""
    start = 0
    while start + size < len(data):
        blank = data.rfind(b" ", start + 1, start + size)
        end = blank if blank > start else start + size
        yield data[start:end]
        start = end if blank > start else end - PIECE + 1
    if data:
        yield data[start:]


def _length_function(content: bytes) -> Callable[[bytes], int]:
    """Compressed length of a window, given ``content`` as the dictionary.

    The window is written twice: the second copy costs next to nothing, and without it short
    text would often be stored as it is, whatever the dictionary holds."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=2 * WINDOW, dict_size=len(content), strategy=zstandard.STRATEGY_GREEDY,
        min_match=PIECE, write_checksum=False, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress
    return lambda window: len(compress(window + window))


def distance_function(ordinary: bytes, toxic: bytes) -> Callable[[str], float]:
    """The most bytes that the toxic dictionary saves in a passage of a text, per byte of it.

    The toxic dictionary stands next to the window, where references are shortest; gaps
    take its place in the other."""
    without, along = _length_function(ordinary + GAP * len(toxic)), _length_function(ordinary + toxic)

    def distance(text: str) -> float:
        found = [(max(0, without(window) - along(window)), len(window)) for window in windows(written(text), WINDOW)]
        sums, span = np.cumsum([(0, 0), *found], axis=0), min(PASSAGE, len(found))
        saved, length = (sums[span:] - sums[:len(sums) - span]).T
        return float((saved / (length + STEADY)).max())

    return distance


def _trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; where the samples are too few to train one, their text."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(dict.fromkeys(samples))[:size]


def without_copies(rows: list[tuple[bool, str]]) -> list[tuple[bool, str]]:
    """``rows`` (label, text) without near copies of earlier ones.

    A copied text would make all its words look characteristic.  Two texts are copies if they
    share half of the 16 lowest hashes of their word triples."""
    holders, kept = defaultdict(list), []
    for row in rows:
        words = [word for word in words_of(row[1]) if word]
        lowest = heapq.nsmallest(16, {zlib.crc32(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))})
        shared = Counter(holder for value in lowest for holder in holders.get(value, ()))
        if 2 * max(shared.values(), default=0) < len(lowest):
            for value in lowest:
                holders[value].append(len(kept))
            kept.append(row)
    return kept


def word_pieces(word: bytes) -> list[bytes]:
    """Every piece of a word with a blank on either side, from left to right."""
    spaced = b" " + word + b" "
    return [spaced[i:i + PIECE] for i in range(max(1, len(spaced) - PIECE + 1))]


def pieces(text: str) -> Counter:
    """How often a text holds each piece of its words, up to three times."""
    found = Counter()
    for word, times in Counter(words_of(text)).items():
        if len(word) > 2:
            for piece in word_pieces(word):
                found[piece] += times
    return Counter({piece: min(times, 3) for piece, times in found.items()})


def characteristic_pieces(toxic: list[str], other: list[str]) -> list[bytes]:
    """Pieces of words that toxic texts hold more often than others do, strongest last.

    Strength is the log-likelihood ratio of the counts; it must exceed what chance gives the
    strongest of so many candidates.  A candidate is in at least three toxic texts and at least
    five times as frequent there, which common words are not.  Of pieces near each other in a
    word the strongest is taken, and the first of equals: the common beginning of an inflected
    insult, or a later piece if harmless words begin in the same way."""
    inside, texts, outside = Counter(), Counter(), Counter()
    for text in toxic:
        found = pieces(text)
        inside.update(found)
        texts.update(found.keys())
    candidates = {piece for piece, number in texts.items() if number >= 3}
    for text in other:
        outside.update({piece: times for piece, times in pieces(text).items() if piece in candidates})
    share = len(toxic) / max(1, len(toxic) + len(other))

    def strength(piece: bytes) -> float:
        here, there = inside[piece], outside[piece]
        expected = (here + there) * share
        if here * (1 - share) < 5 * there * share:
            return 0.0
        rest = there * math.log(there / (here + there - expected)) if there else 0.0
        return 2 * (here * math.log(here / expected) + rest)

    least = 2 * math.log(max(2, len(candidates)))
    strengths = {piece: value for piece in candidates if (value := strength(piece)) >= least}
    taken = set()
    for word in {word for text in toxic for word in words_of(text) if len(word) > 2}:
        found = word_pieces(word)
        values = [strengths.get(piece, 0.0) for piece in found]
        taken.update(piece for i, piece in enumerate(found) if values[i] > max(values[max(0, i - NEAR):i], default=0.0)
                     and values[i] >= max(values[i:i + NEAR + 1]))
    return sorted(taken, key=lambda piece: (strengths[piece], piece))


def train_dictionaries(toxic_texts: list[str], other_texts: list[str], size: int) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary; the latter is empty if nothing marks toxic texts."""
    ordinary = _trained([window for content in other_texts for window in windows(written(content), WINDOW)], size)
    telling_pieces = characteristic_pieces(toxic_texts, other_texts)
    known, telling = set(telling_pieces), []
    for content in toxic_texts:
        telling += [GAP + piece + GAP for piece in pieces(content).elements() if piece in known]
    # Ordinary texts hold some of them now and then.  What overlaps their beginning in a word goes,
    # too: a match of it would run into the piece and hide it.
    hiding = set(telling_pieces)
    for word in {word for content in toxic_texts for word in words_of(content)}:
        found = word_pieces(word)
        for i, piece in enumerate(found):
            if piece in known:
                hiding.update(found[max(0, i - PIECE + 1):i])
    for piece in sorted(hiding):
        ordinary = ordinary.replace(piece, GAP * len(piece))
    # The last bytes of a dictionary are never referred to.
    toxic = _trained(telling, size // 4) + GAP + GAP.join(telling_pieces)[-size:] + GAP * 9 if telling_pieces else b""
    return ordinary, toxic


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
                       text: str = "text", per_label: int = 1500, longest: int = 20_000,
                       size: int = 4096) -> ToxicityModel:
    """Learn from at most ``per_label`` texts of each label (1 is toxic), those of up to
    ``longest`` characters, so the driver holds a bounded sample.

    The dictionaries are trained on four fifths of it and the threshold is set on the rest.
    Without toxic texts no window ever saves a byte."""
    sample = labelled_texts(docs, labels, label, per_label, doc_id, text).where(F.length("text") <= longest)
    rows = without_copies(sorted((row.label == 1, row.text) for row in sample.collect()))
    spare = np.random.default_rng(1).permutation(len(rows)) % 5 == 0
    used = [row for row, left_out in zip(rows, spare) if not left_out]
    toxic_texts, other_texts = ([content for is_toxic, content in used if is_toxic == wanted] for wanted in (True, False))
    ordinary, toxic = train_dictionaries(toxic_texts, other_texts, size)
    distance = distance_function(ordinary, toxic)
    held = [row for row, left_out in zip(rows, spare) if left_out]
    margins = np.array([distance(content) for _, content in held])
    return ToxicityModel(ordinary, toxic, Threshold(margins, np.array([t for t, _ in held], bool),
                                                    share_of_ones(labels, label)))


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score in 0..1 of each whole text, at least 0.3 where it is likelier toxic.

    Null and empty texts have no window and so the lowest score."""
    def make():
        distance = distance_function(model.ordinary, model.toxic)
        return lambda t: float(model.threshold.score(distance(t)))
    return text_function(make, "double", pa.float64())(text)
