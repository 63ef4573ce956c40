"""Column expressions for message-log values: decoding, tracked tags and sentiment.

The lexicon score is computed inside each row with higher-order functions over the
token array and a map literal, so scoring needs no join, no grouping and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of, hashtags, strip_non_ascii

# Valence of sentiment words; a word right after the negation counts with opposite sign.
LEXICON = {"good": 2, "great": 3, "love": 3, "happy": 2, "excellent": 3, "nice": 2,
           "bad": -2, "awful": -3, "hate": -3, "sad": -2, "terrible": -3, "poor": -2}
NEGATION = "not"
# Normalisation constant: score = s / sqrt(s^2 + ALPHA), in (-1, 1).
ALPHA = 15

# How the words around a sentiment word change its valence.
NEGATIONS = ("not", "no", "never")
STRONGER, WEAKER = ("very", "really", "extremely"), ("slightly", "somewhat", "barely")
CAPITALS, DEGREE, NEGATED, EXCLAMATION = 0.733, 0.293, -0.74, 0.292

TRACKED_TAGS = ("#alpha", "#beta")


def value_text(value: Column | str) -> Column:
    """The raw bytes of a binary value as text (no validation)."""
    return col_of(value).cast("string")


def is_utf8(value: Column | str) -> Column:
    return F.is_valid_utf8(value_text(value))


def decode_lenient(value: Column | str) -> Column:
    """UTF-8 text of a value, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value_text(value))


def carries_tag(text: Column | str, tracked=TRACKED_TAGS) -> Column:
    """True when one of the text's hashtags (lower-cased) is tracked."""
    return F.arrays_overlap(hashtags(text), F.array(*[F.lit(t.lower()) for t in tracked]))


def sentiment_tokens(text: Column | str) -> Column:
    """Tokens for scoring: non-ASCII deleted, lower-cased, maximal runs of a-z."""
    return F.regexp_extract_all(F.lower(strip_non_ascii(text)), F.lit("([a-z]+)"), 1)


def lexicon_score(tokens: Column | str, lexicon=LEXICON, negation: str = NEGATION,
                  alpha: float = ALPHA) -> Column:
    """Lexicon score in (-1, 1) of a token array; 0 when no lexicon word occurs.

    Pass a materialised token column: the array is read once per token."""
    tokens = col_of(tokens)
    valence = F.create_map(*[F.lit(x) for kv in lexicon.items() for x in kv])

    def signed(token: Column, i: Column) -> Column:
        negated = (i > 0) & (F.get(tokens, i - 1) == F.lit(negation))
        value = F.coalesce(F.try_element_at(valence, token), F.lit(0))
        return F.when(negated, -value).otherwise(value)

    total = F.aggregate(F.transform(tokens, signed), F.lit(0), lambda acc, x: acc + x)
    return total / F.sqrt(total * total + F.lit(float(alpha)))


def sentiment_score(text: Column | str, lexicon=LEXICON, negation: str = NEGATION,
                    alpha: float = ALPHA) -> Column:
    """``lexicon_score`` of a text's tokens, as one expression (for small inputs; jobs
    materialise the tokens first with ``with_sentiment_score``)."""
    return lexicon_score(sentiment_tokens(text), lexicon, negation, alpha)


def context_score(words: Column | str, exclamations: Column, lexicon=LEXICON, alpha: float = ALPHA) -> Column:
    """Score in (-1, 1) of the words of a message, as written, with the words around them.

    A lexicon word counts more in capitals when others are not, more or less after a degree word, and the
    other way round after a negation, both up to three words before it; words before the
    first "but" count half, words behind it half as much again.  Exclamation marks, four at
    most, strengthen the sum.  Pass materialised columns: they are read once per word."""
    words = col_of(words)
    valence = F.create_map(*[F.lit(x) for kv in lexicon.items() for x in (kv[0], float(kv[1]))])
    capitals = F.exists(words, lambda w: w != F.upper(w))
    turn = F.array_position(F.transform(words, F.lower), "but").cast("int") - 1  # -1 without one

    def count(near: Column, terms: tuple[str, ...]) -> Column:
        return F.size(F.filter(near, lambda w: F.lower(w).isin(*terms)))

    def weighed(word: Column, i: Column) -> Column:
        value = F.try_element_at(valence, F.lower(word))
        near = F.slice(words, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3)))
        size = (F.abs(value) + F.when(capitals & (word == F.upper(word)), CAPITALS).otherwise(0.0)
                + DEGREE * (count(near, STRONGER) - count(near, WEAKER)))
        sign = F.signum(value) * F.when(count(near, NEGATIONS) > 0, NEGATED).otherwise(1.0)
        place = F.when((turn < 0) | (i == turn), 1.0).when(i < turn, 0.5).otherwise(1.5)
        return F.when(value.isNull(), 0.0).otherwise(size * sign * place)

    total = F.aggregate(F.transform(words, weighed), F.lit(0.0), lambda acc, x: acc + x)
    loud = F.transform(F.array(total), lambda s: F.when(F.abs(s) < 1e-6, 0.0).otherwise(
        s + F.signum(s) * EXCLAMATION * F.least(exclamations, F.lit(4))))
    return F.transform(loud, lambda s: s / F.sqrt(s * s + F.lit(float(alpha))))[0]


def sentiment_label(score: Column | str) -> Column:
    s = col_of(score)
    return F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")


def flag(score: Column | str, label: str) -> Column:
    """1 when the score's label is ``label``, else null (an unset flag)."""
    return F.when(sentiment_label(score) == label, F.lit(1).cast("bigint"))
