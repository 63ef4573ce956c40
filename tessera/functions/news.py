"""Column expressions for news feeds: dates, canonical links, article text and boilerplate.

Site-specific behaviour is data: the rule tables below name the sites each rule
applies to, so adding a site does not change code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_of

# Feed dates: RFC 822 with a zone name or numeric offset, or ISO 8601 in UTC.
RFC822 = r"^[A-Z][a-z]{2}, (\d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} (?:GMT|[+-]\d{4}))\z"
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def parse_feed_date(c: Column | str) -> Column:
    """Timestamp of a feed date text; null text or any other form gives null.

    The weekday is not checked.  A numeric offset is applied."""
    text = col_of(c)
    rfc = F.regexp_extract(text, RFC822, 1)
    by_name = F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss z"))
    by_offset = F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss Z"))
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return (F.when(text.rlike(RFC822), F.coalesce(by_offset, by_name))
             .when(text.rlike(ISO_UTC), iso))


# Link repair rules: sites whose links carry double quotes, and sites whose links
# carry junk after the host and are re-filed under a 'world_' path.
QUOTE_SITES = ("quote_post",)
SECTION_SITES = ("world_ledger",)
HOST_SUFFIX = ".example"


def percent_encode_non_ascii(c: Column | str) -> Column:
    """Percent-encode (as UTF-8) only the non-ASCII characters of a text."""
    text = col_of(c)
    chars = F.regexp_extract_all(text, F.lit(r"(?s)(.)"), 1)
    encoded = F.array_join(F.transform(
        chars, lambda ch: F.when(ch.rlike(r"^[\x00-\x7F]\z"), ch).otherwise(F.url_encode(ch))), "")
    return F.when(text.rlike(r"[^\x00-\x7F]"), encoded).otherwise(text)


def canonical_url(site: Column | str, url: Column | str, quote_sites=QUOTE_SITES,
                  section_sites=SECTION_SITES, host_suffix: str = HOST_SUFFIX) -> Column:
    """The canonical form of a feed link under its site's rule (case kept)."""
    site, url = col_of(site), col_of(url)
    unquoted = F.regexp_replace(url, '"', "")
    suffix = host_suffix.replace(".", r"\.")
    host_fixed = F.regexp_replace(url, rf"^(.*?{suffix})[^/]*", "$1")
    section = F.concat(F.regexp_extract(host_fixed, r"^([^:/]+://[^/]*)", 1), F.lit("/world_"),
                       F.substring_index(host_fixed, "/", -1))
    return (F.when(site.isin(*quote_sites), unquoted)
             .when(site.isin(*section_sites), section)
             .otherwise(percent_encode_non_ascii(url)))


# Entities decoded in article text; '&amp;' comes last so nothing is decoded twice.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"),
            ("&copy;", "\u00a9"), ("&amp;", "&")]


def decode_references(c: Column | str) -> Column:
    """Replace numeric character references and the named ones of ENTITIES, each once.

    What is no valid reference stays as it is written."""
    text = col_of(c)

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"^([0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});", 1)
        code = F.when(F.lower(digits).startswith("x"), F.conv(F.substring(digits, 2, 6), 16, 10)).otherwise(digits)
        code = F.when(digits != "", code.cast("int"))
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = (F.when(code == ord("&"), "&amp;")  # decoded with the named ones, so only once
                .when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))
        return F.coalesce(F.concat(char, F.regexp_replace(piece, "^[^;]*;", "")), F.concat(F.lit("&#"), piece))

    pieces = F.split(text, "&#", -1)
    plain = F.array_join(F.transform(pieces, lambda piece, i: F.when(i == 0, piece).otherwise(decoded(piece))), "")
    for entity, char in [("&apos;", "'"), *ENTITIES]:
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    return F.when(F.contains(text, F.lit("&")), plain).otherwise(text)


def article_text(html: Column | str) -> Column:
    """Main text of a page: the first ``<article>`` element up to its first closing tag
    (or the page end), without scripts, styles and tags, entities decoded, white space
    collapsed and trimmed.  A page without an article element gives empty text."""
    body = F.regexp_extract(col_of(html), r"(?is)<article(?:\s[^>]*)?>(.*?)(?:</article\s*>|\z)", 1)
    body = F.regexp_replace(body, r"(?is)<script(?:\s[^>]*)?>.*?(?:</script\s*>|\z)", "")
    body = F.regexp_replace(body, r"(?is)<style(?:\s[^>]*)?>.*?(?:</style\s*>|\z)", "")
    body = F.regexp_replace(body, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        body = F.replace(body, F.lit(entity), F.lit(char))
    body = F.regexp_replace(body, r"[\s\x{00A0}]+", " ")
    return F.btrim(body, F.lit(" "))


# Boilerplate rules, applied in order: (sites, 'literal' or 'regex', pattern).  A
# literal is deleted wherever it occurs; a regex deletes its first match.
CLEAN_RULES = [
    (("boiler_times",), "literal",
     "Subscribe to our newsletter for the latest headlines delivered every morning."),
    (("photo_daily",), "regex", r"(?s)^.*?\(photo by REUTERS.*?\)"),
    (("menafn_east", "menafn_gulf"), "regex", r"(?s)^\([^)]*MENAFN[^)]*\)"),
]


def clean_text(site: Column | str, text: Column | str, rules=CLEAN_RULES) -> Column:
    """Remove each site's boilerplate (its rules in order), then replace newlines with
    spaces.

    Sites sharing the same rules form one branch of a single CASE, so the input
    appears once per branch and exactly one branch runs per row."""
    site, text = col_of(site), col_of(text)
    per_site: dict[str, list[tuple[str, str]]] = {}
    for sites, kind, pattern in rules:
        for name in sites:
            per_site.setdefault(name, []).append((kind, pattern))
    groups: dict[tuple, list[str]] = {}
    for name, site_rules in per_site.items():
        groups.setdefault(tuple(site_rules), []).append(name)
    cleaned = None
    for site_rules, names in groups.items():
        fixed = text
        for kind, pattern in site_rules:
            if kind == "literal":
                fixed = F.replace(fixed, F.lit(pattern), F.lit(""))
            else:
                fixed = F.regexp_replace(fixed, pattern, "")
        condition = site.isin(*names)
        cleaned = F.when(condition, fixed) if cleaned is None else cleaned.when(condition, fixed)
    cleaned = text if cleaned is None else cleaned.otherwise(text)
    return F.regexp_replace(cleaned, "\n", " ")


# Extraction profile per feed language; other languages are not supported.
LANGUAGE_PROFILES = {"english": "en", "arabic": "ar"}


def language_profile(lang: Column | str, profiles=LANGUAGE_PROFILES) -> Column:
    """Profile of a feed language, null when the language is unsupported."""
    mapping = F.create_map(*[F.lit(x) for kv in profiles.items() for x in kv])
    return F.try_element_at(mapping, col_of(lang))
