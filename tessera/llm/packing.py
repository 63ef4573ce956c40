"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

For every sequence a subset-sum table over the lengths still to place, one bit per sum,
finds the lengths that come closest to the capacity, and a walk back through the table
gives how many of each to take.  Tasks pack the documents of their own partition, so no
row is shuffled and nothing is gathered.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WINDOW_TOKENS = 1 << 21  # tokens held by a task while it packs
WORDS_BYTES, PIECES_BYTES = 36 << 20, 9 << 20  # what the words and pieces whose ids a task remembers may take
ENTRY_BYTES = 170  # of a remembered word, besides its characters and ids
SLICE = 1 << 20  # characters split at a time
LATIN_END = 0x250  # up to here letters are composed and have one lower case
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
PIECES_TYPE = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
               "sequence_id bigint, offset bigint")


class Remembered(dict):
    """The results of a function for the first arguments seen, up to a number of bytes.

    Frequent words come early, so nothing needs to make room for later ones."""

    def __init__(self, function: Callable[[str], bytes], room: int):
        super().__init__()
        self.function, self.room = function, room

    def __missing__(self, word: str) -> bytes:
        result = self.function(word)
        size = ENTRY_BYTES + len(word) + len(result)
        if size <= self.room:
            self[word] = result
            self.room -= size
        return result


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit integers, put together from their words.

    For tokenizers that normalise, split by one pattern that drops white space, and then
    merge the bytes of each piece: the ids of a text are those of its pieces in turn.  Added
    tokens, such as <|endoftext|>, are found in the text as it is and keep their own ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split, to_bytes = settings["pre_tokenizer"]["pretokenizers"]
        if (split["behavior"], split["invert"], to_bytes["type"]) != ("Removed", True, "ByteLevel"):
            raise ValueError(f"{path}: not a tokenizer that drops white space")
        self.whole = whole = Tokenizer.from_file(path)
        added = settings.get("added_tokens") or []
        # Whether these stand in a text depends on more than their characters.
        self.all_by_library = any(token["normalized"] or token["single_word"] for token in added)
        self.added = {token["content"]: array("I", [token["id"]]).tobytes() for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)").finditer
        self.normalize = whole.normalizer.normalize_str
        self.pieces_of = regex.compile(split["pattern"]["Regex"]).findall
        self.to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.merge = whole.model.tokenize
        self.byte_letters = {}
        for letter in map(chr, range(0x80, LATIN_END)):
            self.byte_letters.update(zip(letter.encode(), self.to_bytes(letter)[0][0]))
        self.whole_words = self.pieces_of("ab\u00e9.,") == ["ab\u00e9", ".,"]
        self.pieces = Remembered(self.piece_ids, PIECES_BYTES).__getitem__
        self.words = Remembered(self.word_ids, WORDS_BYTES).__getitem__

    def piece_ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece  # printable ASCII stands for its own bytes
        elif max(piece) < chr(LATIN_END) and piece.isalpha():
            letters = piece.encode().decode("latin-1").translate(self.byte_letters)
        else:
            letters = self.to_bytes(piece)[0][0]
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def word_ids(self, word: str) -> bytes:
        # Latin letters, perhaps with stops behind them, need no normalising but lower case.
        letters = word.rstrip(".,!")
        lower = letters.lower()
        if self.whole_words and lower.isalpha() and max(letters) < chr(LATIN_END):
            if lower == word:
                return self.piece_ids(word)  # remembered once, as a word
            return self.words(lower) + (self.pieces(word[len(letters):]) if len(letters) < len(word) else b"")
        return b"".join(map(self.pieces, self.pieces_of(self.normalize(word))))

    def encode(self, text: str) -> bytes:
        if self.all_by_library:
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        parts, start = [], 0
        for match in self.find_added(text):
            parts += [self.encode_plain(text[start:match.start()]), self.added[match[0]]]
            start = match.end()
        return b"".join([*parts, self.encode_plain(text[start:])]) if parts else self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        parts, start = [], 0
        while start < len(text):
            end = start + SLICE
            if end < len(text):
                blank = text.find(" ", end)
                end = blank if blank >= 0 else len(text)
            parts.append(b"".join(map(self.words, text[start:end].replace("\n", " ").split(" "))))
            start = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def closest_fill(lengths: list[int], count: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is closest to ``capacity`` from below.

    ``lengths`` is in rising order; bit s of a row of the table says that sum s can be made
    from the lengths looked at so far.  The search ends once the capacity can be made."""
    within = (1 << (capacity + 1)) - 1
    rows, used = [1], []
    for length in reversed(lengths[:bisect_left(lengths, capacity + 1)]):
        sums = shifted = rows[-1]
        for _ in range(min(count[length], capacity // length)):
            shifted = shifted << length & within
            if not shifted:
                break
            sums |= shifted
        used.append(length)
        rows.append(sums)
        if sums >> capacity & 1:
            break
    left, taken = rows[-1].bit_length() - 1, {}
    for length, before in zip(reversed(used), reversed(rows[:-1])):
        times = 0
        while not before >> left & 1:
            left -= length
            times += 1
        if times:
            taken[length] = times
    return taken


class Piece(NamedTuple):
    doc_id: int | None
    ids: bytes  # of the whole document
    start: int
    length: int


class Packer:
    """Fills sequences from a pool of pieces; every sequence but the last few is full."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        if piece.length not in self.pool:
            insort(self.lengths, piece.length)
            self.pool[piece.length] = []
        self.pool[piece.length].append(piece)
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
            del self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        return piece

    def cut(self, room: int) -> Piece:
        """The first ``room`` tokens of the longest piece; the rest returns to the pool."""
        piece = self.take(self.lengths[-1])
        self.add(piece._replace(start=piece.start + room, length=piece.length - room))
        return piece._replace(length=room)

    def sequence_of(self, size: int) -> list[tuple]:
        """A sequence of exactly ``size`` tokens: the longest piece and what fits best beside
        it; a gap that no piece fits is filled by cutting one."""
        first = self.take(self.lengths[-1]) if self.lengths[-1] <= size else self.cut(size)
        chosen, room = [first], size - first.length
        if room:
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            for length, times in closest_fill(self.lengths, counts, room).items():
                chosen += [self.take(length) for _ in range(times)]
                room -= length * times
        if room:
            chosen.append(self.cut(room))
        rows, offset = [], 0
        for piece in chosen:
            ids = piece.ids[4 * piece.start:4 * (piece.start + piece.length)]
            rows.append((piece.doc_id, piece.start, piece.length, ids, len(piece.ids) // 4, self.sequence, offset))
            offset += piece.length
        self.sequence += 1
        return rows

    def drain(self, keep: int) -> Iterator[list[tuple]]:
        while self.tokens >= max(keep, self.capacity):
            yield self.sequence_of(self.capacity)

    def finish(self) -> Iterator[list[tuple]]:
        """Full sequences, then one for each power of two in what is left."""
        yield from self.drain(0)
        while self.tokens:
            yield self.sequence_of(1 << (self.tokens.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of ``capacity`` tokens.

    A document is its text's token ids and ``end_id``, so a null or empty text is that id
    alone.  Columns: doc_id, start (ids of the document before the piece), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset (place in the sequence).
    ``tokenizer`` is the path of a tokenizer file on every machine, by default
    word_bpe_49k.json in the folder TOKENIZER_DIR; it must drop white space.

    Sequences hold no padding: where whole pieces do not fill one, a document is cut, and a
    partition's last tokens go to sequences whose lengths are powers of two.  Repeated rows
    are separate documents; no rows give no pieces."""
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        words = load_tokenizer(path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)

        def batches_of(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            rows = []
            for sequence in sequences:
                rows += sequence
                if len(rows) >= 2000:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)],
                                   schema=PIECES)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                ids = words.encode(content.as_py() or "") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    packer.add(Piece(name.as_py(), ids, start, min(capacity, total - start)))
                    start += capacity
                if packer.tokens >= WINDOW_TOKENS:
                    yield from batches_of(packer.drain(WINDOW_TOKENS // 4))
        yield from batches_of(packer.finish())

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(pack, PIECES_TYPE))
