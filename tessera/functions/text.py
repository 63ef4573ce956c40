"""Column expressions for identifiers, lists, tokens and sentences.

All of these compile to JVM expressions inside whole-stage code generation; none
calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS_AND_TABS = " \t"
# Characters taken as white space when trimming list items and phrases.  Patterns
# end with \z, not $: in Java regexes $ also matches before a final newline.
WHITE_SPACE = r"\s"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_id(c: Column | str) -> Column:
    """Remove surrounding blanks and tabs from an identifier; case is kept."""
    return F.btrim(col_of(c), F.lit(BLANKS_AND_TABS))


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(col_of(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def list_literal_items(c: Column | str) -> Column:
    """Items of a ``List(a, b)`` text: strip ``List(`` and ``)``, split on commas, trim, drop empties.

    A null text gives null; ``List()`` gives an empty array.
    """
    body = F.regexp_replace(F.regexp_replace(col_of(c), r"^List\(", ""), r"\)\z", "")
    items = F.transform(F.split(body, ",", -1), lambda item: trim_space(item))
    return F.filter(items, lambda item: item != F.lit(""))


def is_list_literal(c: Column | str) -> Column:
    """True when the text starts with ``List(`` and ends with ``)``."""
    c = col_of(c)
    return c.startswith("List(") & c.endswith(")")


def tokenize(c: Column | str) -> Column:
    """Split on runs of white space; no empty tokens."""
    return F.filter(F.split(col_of(c), rf"{WHITE_SPACE}+", -1), lambda t: t != F.lit(""))


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every non-ASCII character, without transliteration."""
    return F.regexp_replace(col_of(c), r"[^\x00-\x7F]", "")


def split_sentences(c: Column | str) -> Column:
    """Split on the two characters period and space, which are removed.

    Every piece is kept in order, empty ones included.
    """
    return F.split(col_of(c), r"\. ", -1)


def hashtags(c: Column | str) -> Column:
    """Lower-cased maximal ``#`` + ASCII word matches, in order, repeats kept."""
    found = F.regexp_extract_all(col_of(c), F.lit(r"(#[A-Za-z0-9_]+)"), 1)
    return F.transform(found, lambda t: F.lower(t))


def md5_bucket(c: Column | str, num_buckets: int) -> Column:
    """Portable term hash: first 8 hex digits of MD5 of the UTF-8 bytes, as unsigned, mod n."""
    prefix = F.substring(F.md5(col_of(c)), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % F.lit(num_buckets)).cast("int")


def double_text(c: Column | str) -> Column:
    """Shortest plain decimal text that reads back as the same double, with at least
    one digit after the point: ``5.0``, ``4.333333333333333``, ``0.0005``.

    The digits are the fewest significant digits (1 to 17, tried in order with
    ``%.Ne``) that round-trip; they are then written without an exponent.  Each
    intermediate is bound once (a one-element ``transform``), so the expression
    stays small.  Meant for bounded report rows: it formats a value up to 17 times."""
    x = col_of(c)
    tries = [F.format_string(f"%.{p}e", x) for p in range(17)]
    sci = F.coalesce(*[F.when(t.cast("double") == x, t) for t in tries])
    pattern = r"^(-?)(\d)(?:\.(\d+))?e([+-]\d+)\z"

    def parts(s: Column) -> Column:
        digits = F.concat(F.regexp_extract(s, pattern, 2),
                          F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+\\z", ""))
        return F.struct(F.regexp_extract(s, pattern, 1).alias("sign"), digits.alias("digits"),
                        F.regexp_extract(s, pattern, 4).cast("int").alias("exp"))

    def plain(t: Column) -> Column:
        sign, digits, exp = t["sign"], t["digits"], t["exp"]
        small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        fraction = F.substring(digits, exp + 2, 400)
        large = F.concat(sign, F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0"), F.lit("."),
                         F.when(fraction == "", F.lit("0")).otherwise(fraction))
        return F.when(exp < 0, small).otherwise(large)

    bound = F.transform(F.transform(F.array(sci), parts), plain)[0]
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("string")).otherwise(bound)
