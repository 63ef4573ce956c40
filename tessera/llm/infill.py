"""Fill-in-the-middle examples: texts cut at line ends and reordered around their middle.

Where the k-th line of a text ends is read from a learned rank index.  Few straight segments
predict all line ends to within a fixed error, and the small error left over at each end is
stored in one byte, so a look-up is exact.  Only the places of the cuts leave the Python
function; Spark's own string functions build the examples and put texts back together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 20  # characters searched for line ends at a time
ERROR = 120  # characters by which a segment may miss a line end; with rounding it fits a byte
CUTS = "struct<n: bigint, prefix_end: bigint, middle_end: bigint>"
CUTS_ARROW = pa.struct([("n", pa.int64()), ("prefix_end", pa.int64()), ("middle_end", pa.int64())])


def line_ends(text: str) -> np.ndarray:
    """0 and the end of every line in code points; each line keeps its line feed."""
    ends = [np.zeros(1, np.int64)]
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        ends.append(np.flatnonzero(codes == 10) + start + 1)
    if text and text[-1] != "\n":
        ends.append(np.array([len(text)]))
    return np.concatenate(ends)


class RankIndex(NamedTuple):
    """Rising values by rank: segments that predict each value, and what they miss it by."""

    firsts: np.ndarray  # rank at which each segment starts
    bases: np.ndarray  # value there
    slopes: np.ndarray
    missed: np.ndarray  # one signed byte for each rank

    @classmethod
    def fit(cls, values: np.ndarray, error: int = ERROR) -> RankIndex:
        """The longest segments, from left to right, that miss no value by more than ``error``.

        Every further value narrows the slopes that stay within the error; a segment ends
        where none is left."""
        firsts, slopes, at, look = [], [], 0, 64
        while at < len(values):
            steps = np.arange(1, min(look, len(values) - at))
            rise = values[at + 1:at + 1 + len(steps)] - values[at]
            low = np.maximum.accumulate((rise - error) / steps)
            high = np.minimum.accumulate((rise + error) / steps)
            fitting = int(np.searchsorted(low > high, True))
            if fitting == len(steps) and at + look < len(values):
                look *= 2  # the segment may go on
                continue
            firsts.append(at)
            slopes.append((low[fitting - 1] + high[fitting - 1]) / 2 if fitting else 0.0)
            at, look = at + fitting + 1, 64
        index = cls(np.array(firsts), values[firsts], np.array(slopes), np.zeros(len(values), np.int8))
        return index._replace(missed=(values - index.predict(np.arange(len(values)))).astype(np.int8))

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The exact values at ``ranks``."""
        return self.predict(ranks) + self.missed[ranks]


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines n, and where the prefix and the middle end, in code points.

    The cuts follow the line numbers that ``first`` and ``second`` leave modulo n + 1, the
    smaller one first."""
    ends = line_ends(text)
    lines = len(ends) - 1
    ranks = np.sort(np.array([first, second]) % (lines + 1))
    prefix_end, middle_end = RankIndex.fit(ends).find(ranks)
    return lines, int(prefix_end), int(middle_end)


def _cut_function():
    @F.arrow_udf(CUTS)
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = [field.name for field in CUTS_ARROW]
        for batch in batches:
            yield pa.array([dict(zip(names, cut_places(text.as_py(), first.as_py(), second.as_py())))
                            for text, first, second in zip(*batch)], CUTS_ARROW)

    return cuts


def fill_in_middle(docs: DataFrame, seed: str = "7", percent: int = 100, suffix_first_percent: int = 50,
                   marks: tuple[str, str, str] = ("<P>", "<S>", "<M>"), doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    Each text of n lines is cut twice at line ends that the seed and its id choose.  With
    ``marks`` for prefix, suffix and middle, form psm is P prefix S suffix M middle, and form
    spm is S suffix P prefix M middle.  ``percent`` of the texts are cut, and of these
    ``suffix_first_percent`` take form spm.  The others stay as they are (form plain, lengths
    null), as do empty texts and texts that hold a mark.

    A null text counts as empty and a null id as empty text; repeated rows each get their
    row with equal cuts.  No rows give no rows."""
    if not all(marks) or any(mark[0] in other[1:] for mark in marks for other in marks):
        raise ValueError("a mark's first character may only stand at the beginning of marks")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)

    def number(group: int) -> Column:
        return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")

    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        *[number(group).alias(f"h{group + 1}") for group in range(4)])
    cut = whole.withColumn("cut", _cut_function()("text", "h1", "h2"))
    content, prefix_end, middle_end = F.col("text"), F.col("cut.prefix_end"), F.col("cut.middle_end")
    plain = (content == "") | (F.col("h3") % 100 >= percent)
    for mark in marks:
        plain |= F.contains(content, F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")

    def part(mark: str, start: Column, length: Column) -> Column:
        return F.concat(F.lit(mark), F.substring(content, (start + 1).cast("int"), length.cast("int")))

    prefix = part(marks[0], F.lit(0), prefix_end)
    suffix = part(marks[1], middle_end, F.length(content))
    middle = part(marks[2], prefix_end, middle_end - prefix_end)
    output = (F.when(F.col("form") == "plain", content)
              .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    reordered = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "text", F.col("cut.n").alias("n"), "form", F.when(reordered, prefix_end).alias("prefix_chars"),
        F.when(reordered, middle_end - prefix_end).alias("middle_chars"), output.alias("output"))


def restore_text(output: str | Column, form: str | Column,
                 marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that an example was made from, from the example and its form alone."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks), -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
