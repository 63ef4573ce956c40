"""Who attacked whom: a small phrase grammar for sentences, active or passive.

A phrase is a run of words beside a verb that no other verb, helper verb, preposition or
punctuation mark breaks.  Everything happens within a sentence's row, in array expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

ATTACK_VERBS = ("killed", "kills", "murdered", "beheaded")
ALWAYS_ACTIVE = ("kills",)
BE = ("is", "are", "was", "were", "been", "being")
HELPERS = (*BE, "has", "have", "had")
PHRASE_ENDS = ("in", "on", "at", "by", "near", "with", "from", "after", "to", "and", "said")
BREAK = "|"  # stands for anything but white space between two words


def sentence_words(sentence: Column | str) -> Column:
    """Runs of letters, digits, hyphens and apostrophes, with a BREAK where more than white
    space lies between two of them."""
    marked = F.regexp_replace(col_of(sentence), r"[^A-Za-z0-9'\-\s]+", f" {BREAK} ")
    return F.filter(F.split(marked, r"\s+", -1), lambda word: word != "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def leading(words: Column, test: Callable[[Column], Column]) -> Column:
    """How many of the first words pass ``test`` before one fails."""
    return bound(F.array_position(F.transform(words, test), F.lit(False)),
                 lambda first: F.when(first == 0, F.size(words)).otherwise(first - 1).cast("int"))


def attacks(words: Column, lower: Column, verbs: Sequence[str] = ATTACK_VERBS) -> Column:
    """Every attack verb of a sentence with its phrases: array of (pos, verb, attacker, victim),
    each phrase a struct (start, length) of places in ``words``; a missing one has length 0.

    After a form of "be", and where nothing follows the verb, the phrase before the verb is the
    victim and the one after the next "by" the attacker; otherwise it is the other way round."""
    ends = (*verbs, *HELPERS, *PHRASE_ENDS, BREAK)

    def free(word: Column) -> Column:
        return ~word.isin(*ends)

    def phrase(start: Column, length: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"))

    def before(place: Column) -> Column:
        return F.reverse(F.slice(lower, F.lit(1), place))

    def after(place: Column) -> Column:
        """The phrase from ``place`` on; a leading "at least" does not belong to it."""
        least = (F.get(lower, place) == "at") & (F.get(lower, place + 1) == "least")
        start = place + F.when(least, 2).otherwise(0)
        return bound(start, lambda s: phrase(s, leading(F.slice(lower, s + 1, F.size(lower)), free)))

    def attack(hit: Column) -> Column:
        pos, verb = hit["pos"], hit["lower"]
        helpers = leading(before(pos), lambda word: word.isin(*HELPERS))
        left = bound(pos - helpers, lambda end: bound(leading(before(end), free), lambda n: phrase(end - n, n)))
        by = F.array_position(F.slice(lower, pos + 2, F.size(lower)), "by").cast("int")
        agent = bound(by, lambda b: F.when(b > 0, after(pos + 1 + b)).otherwise(phrase(F.lit(0), F.lit(0))))
        be = F.coalesce((pos > 0) & F.get(lower, pos - 1).isin(*BE), F.lit(False))

        def roles(right: Column) -> Column:
            passive = (be | (right["length"] == 0)) & ~verb.isin(*ALWAYS_ACTIVE)
            return F.struct(pos.alias("pos"), hit["word"].alias("verb"),
                            F.when(passive, agent).otherwise(left).alias("attacker"),
                            F.when(passive, left).otherwise(right).alias("victim"))

        return bound(after(pos + 1), roles)

    hits = F.transform(words, lambda word, i: F.struct(i.alias("pos"), word.alias("word"), F.lower(word).alias("lower")))
    return F.transform(F.filter(hits, lambda hit: hit["lower"].isin(*verbs)), attack)


def phrase_text(words: Column | str, phrase: Column) -> Column:
    """The words of a phrase joined by blanks; null for a missing one."""
    text = F.array_join(F.slice(col_of(words), phrase["start"] + 1, phrase["length"]), " ")
    return F.when(phrase["length"] > 0, text)
