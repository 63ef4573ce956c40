"""Stored news stories: parsing, sentences, keyword screening and frame roles.

Story files are parsed with Spark's variant JSON type, so compact, pretty-printed
and ASCII-escaped documents parse alike and each file's problem is known per row.
Frame annotations are walked with higher-order functions inside each row; the
role tagger likewise works per sentence, so none of these steps shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.phrases import ATTACK_VERBS, attacks, sentence_words
from tessera.functions.text import split_sentences, strip_non_ascii, tokenize, trim_space
from tessera.operators.relational import computed
from tessera.sources.tables import read_table

# Keyword screen for violent events: a story passes with at least one include token
# and no exclude token.  Two-word entries can only match with phrases=True.
VIOLENCE_TERMS = ["killed", "kills", "massacre", "bomb", "bombing", "bomber", "beheaded",
                  "mass grave", "murder", "assassinate"]
DISASTER_TERMS = ["earthquake", "earthquakes", "accident", "floods", "hurricanes", "tornadoes",
                  "tsunamis", "volcanic eruptions"]

EVENT_ROLES = ("Victim", "Weapon")

# Rules of the sentence role tagger: trigger word -> (frame, [(role, offset, length)]).
# A role's span is ``length`` words starting ``offset`` words after the trigger.
ROLE_RULES: dict[str, tuple[str, list[tuple[str, int, int]]]] = {
    "bomb": ("Weapon", [("Weapon", 0, 1)]),
    "bombs": ("Weapon", [("Weapon", 0, 1)]),
    "bombing": ("Attack", [("Weapon", 0, 1)]),
    "bomber": ("Attack", [("Weapon", 0, 1)]),
    "rifle": ("Weapon", [("Weapon", 0, 1)]),
    "rifles": ("Weapon", [("Weapon", 0, 1)]),
    "gun": ("Weapon", [("Weapon", 0, 1)]),
    "guns": ("Weapon", [("Weapon", 0, 1)]),
    "knife": ("Weapon", [("Weapon", 0, 1)]),
    "grenade": ("Weapon", [("Weapon", 0, 1)]),
    "explosives": ("Weapon", [("Weapon", 0, 1)]),
    "missile": ("Weapon", [("Weapon", 0, 1)]),
}
# Verbs whose subject and object are attacker and victim, or the other way round in the passive.
KILLING_VERBS = ("killed", "kills", "murdered", "massacred", "beheaded", "assassinated", "shot")

# Words that name weapons, attacks and persons in event coding.
WEAPON_WORDS = ["bomb", "rifle", "grenade", "knife"]
ATTACK_WORDS = ["killed", "kills", "massacre", "bomb", "bombing", "bomber", "beheaded", "murder", "assassinate"]
PERSON_WORDS = ["people", "residents", "villagers", "civilians", "police", "officials", "forces"]


# Strict JSON with strings and numbers of any length.
STORY_JSON = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1),
              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NOT_TEXT = ["double", "boolean", "array<string>", "map<string,string>"]


def parse_story_files(story_files: DataFrame) -> DataFrame:
    """One row per file with the story fields and ``reason``: null when usable,
    'invalid_json' when the content is not one JSON object, 'no_story' when it has
    no string STORY.  The last of repeated keys counts.

    The document is parsed once, as the first of two array elements: text behind the
    object makes the array invalid, and a second object makes it longer."""
    fields = "array<struct<STORY string, URL string, TITLE string, SITE string, LANG string, DATE string, last boolean>>"
    parsed = computed(story_files, "_d", F.from_json(
        F.concat(F.lit("["), "content", F.lit(',{"last":true}]')), fields, STORY_JSON))
    document, last = F.get("_d", 0), F.get("_d", 1)
    story = document["STORY"]
    # Numbers, truth values, lists and objects are read as their JSON text, so a story
    # that looks like one is read again as each of these types.
    other_type = F.lit(False)
    for kind in NOT_TEXT:
        other_type |= F.from_json("content", f"STORY {kind}", STORY_JSON)["STORY"].isNotNull()
    invalid = document.isNull() | (F.size("_d") != 2) | ~F.coalesce(last["last"], F.lit(False))
    reason = (F.when(invalid, "invalid_json")
               .when(story.isNull(), "no_story")
               .when(story.rlike(r"\A(?:[-0-9\[{]|true\z|false\z)") & other_type, "no_story"))

    def field(name: str) -> Column:
        return F.when(~invalid, document[name])

    return parsed.select(
        F.regexp_replace("file_name", r"\.txt\z", "").alias("doc_id"),
        "file_name",
        field("STORY").alias("story"), field("URL").alias("url"), field("TITLE").alias("title"),
        field("SITE").alias("site"), field("LANG").alias("lang"), field("DATE").alias("date"),
        reason.alias("reason"))


def usable_stories(story_files: DataFrame) -> DataFrame:
    return (parse_story_files(story_files).where(F.col("reason").isNull())
            .select("doc_id", "story", "url", "title", "site", "lang"))


def quarantined_stories(story_files: DataFrame) -> DataFrame:
    return parse_story_files(story_files).where(F.col("reason").isNotNull()).select(
        "file_name", "reason")


def story_sentences(stories: DataFrame) -> DataFrame:
    """Numbered sentences (from 1) of each story: split on '. ', then strip non-ASCII."""
    return stories.select("doc_id", F.posexplode(split_sentences("story")).alias("pos", "piece")) \
        .select("doc_id", (F.col("pos") + 1).cast("int").alias("sent_no"),
                strip_non_ascii("piece").alias("sentence"))


def screen_tokens(tokens: Column | str, include: Sequence[str] = VIOLENCE_TERMS,
                  exclude: Sequence[str] = DISASTER_TERMS, phrases: bool = False) -> Column:
    """True when some token equals an include term and none equals an exclude term.

    Matching is exact (case and punctuation count).  With ``phrases``, multi-word
    terms match runs of tokens as well."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens

    def hit(terms: Sequence[str]) -> Column:
        found = F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms]))
        if phrases:
            joined = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
            for term in terms:
                if " " in term:
                    found = found | joined.contains(f" {term} ")
        return found

    return hit(include) & ~hit(exclude)


def passes_screen(text: Column | str, include: Sequence[str] = VIOLENCE_TERMS,
                  exclude: Sequence[str] = DISASTER_TERMS, phrases: bool = False) -> Column:
    """``screen_tokens`` of the white-space tokens of a text."""
    return screen_tokens(tokenize(text), include, exclude, phrases)


def screened(df: DataFrame, text: str, include: Sequence[str] = VIOLENCE_TERMS,
             exclude: Sequence[str] = DISASTER_TERMS, phrases: bool = False) -> DataFrame:
    """Rows whose ``text`` passes the screen; the text is tokenised once per row."""
    tokens = computed(df, "_tokens", tokenize(text))
    return tokens.where(screen_tokens("_tokens", include, exclude, phrases)).drop("_tokens")


def violence_screened_stories(stories: DataFrame) -> DataFrame:
    return screened(stories, "story").select("doc_id")


def role_spans(frames: str = "frames", roles: Sequence[str] = EVENT_ROLES) -> Column:
    """(role, text) of every span of an element named in ``roles``, walking frames,
    annotation sets, elements and spans in list order and skipping null entries.
    Null lists are filtered at every level, so ``flatten`` never meets a null."""
    role_list = ", ".join(f"'{r}'" for r in roles)
    expr = f"""
    flatten(transform(filter({frames}, f -> f IS NOT NULL AND f.annotationSets IS NOT NULL),
      f -> flatten(transform(filter(f.annotationSets, a -> a IS NOT NULL AND a.frameElements IS NOT NULL),
        a -> flatten(transform(
          filter(a.frameElements, e -> e IS NOT NULL AND e.spans IS NOT NULL AND e.name IN ({role_list})),
          e -> transform(filter(e.spans, s -> s IS NOT NULL),
                         s -> named_struct('role', e.name, 'text', s.text))))))))
    """
    return F.expr(expr)


def extract_role_spans(frame_parses: DataFrame, roles: Sequence[str] = EVENT_ROLES) -> DataFrame:
    """Per parsed sentence with at least one, the victim and weapon spans in order."""
    rows = frame_parses.distinct().select("file_name", "line_no", "frames")
    spans = computed(rows, "spans", role_spans("frames", roles)).drop("frames")
    return spans.where(F.size("spans") > 0)


def role_span_counts(frame_parses: DataFrame) -> DataFrame:
    """Mentions and distinct sentences per (role, lower-cased trimmed phrase).

    Two aggregation levels replace a distinct count over (file, line)."""
    spans = extract_role_spans(frame_parses).select(
        "file_name", "line_no", F.explode("spans").alias("s"))
    phrases = spans.where(F.col("s.text").isNotNull()).select(
        "file_name", "line_no", F.col("s.role").alias("role"),
        F.lower(trim_space("s.text")).alias("phrase"))
    per_line = phrases.groupBy("role", "phrase", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("role", "phrase").agg(F.sum("n").alias("n_spans"),
                                                  F.count(F.lit(1)).alias("n_lines"))


def victim_weapon_mentions(stories: DataFrame, frame_parses: DataFrame) -> DataFrame:
    """One row per victim or weapon span of each stored sentence, with the sentence."""
    sentences = story_sentences(stories).withColumn(
        "file_name", F.concat("doc_id", F.lit(".txt")))
    spans = extract_role_spans(frame_parses).withColumnRenamed("line_no", "sent_no")
    joined = sentences.join(spans, ["file_name", "sent_no"], "inner")
    return joined.select("doc_id", "sent_no", "sentence",
                         F.posexplode("spans").alias("pos", "span")) \
        .select("doc_id", "sent_no", (F.col("pos") + 1).cast("int").alias("span_no"),
                F.col("span.role").alias("role"), F.col("span.text").alias("text"), "sentence")


def _rule_map(rules: dict[str, tuple[str, list[tuple[str, int, int]]]]) -> Column:
    entries = []
    for trigger, (frame, elements) in rules.items():
        elems = F.array(*[F.struct(F.lit(role).alias("name"), F.lit(offset).alias("offset"),
                                   F.lit(length).alias("length"))
                          for role, offset, length in elements])
        entries += [F.lit(trigger), F.struct(F.lit(frame).alias("frame"), elems.alias("elements"))]
    return F.create_map(*entries)


def with_attacks(sentences: DataFrame, verbs: Sequence[str] = ATTACK_VERBS, text_col: str = "sentence") -> DataFrame:
    """Add ``_words`` and ``_attacks``, each computed once a row."""
    words = computed(sentences, "_words", sentence_words(text_col))
    lower = computed(words, "_lower", F.transform("_words", F.lower))
    return computed(lower, "_attacks", attacks(F.col("_words"), F.col("_lower"), verbs)).drop("_lower")


def tag_roles(sentences: DataFrame, rules=None, text_col: str = "sentence",
              verbs: Sequence[str] = KILLING_VERBS) -> DataFrame:
    """Annotate each sentence with frames in the frame-parser schema, in reading order.

    Every one of ``verbs`` opens a Killing frame with its Victim and Agent, active or passive;
    every word that is a rule trigger (case-insensitive) opens a frame whose elements span the
    words the rule points at.  Spans count words from 0, and punctuation between words as one.
    The rules are a map literal inside the expression, so tagging is a narrow per-row step.
    """
    rule_map = _rule_map(ROLE_RULES if rules is None else rules)
    words = with_attacks(sentences, verbs, text_col)

    def element(name: Column, start: Column, length: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        end = F.least(start + length, F.size("_words"))
        text = F.array_join(F.slice("_words", first + 1, F.greatest(end - first, F.lit(0))), " ")
        span = F.struct(first.cast("int").alias("start"), end.cast("int").alias("end"), text.alias("text"))
        return F.struct(name.alias("name"), F.filter(F.array(span), lambda s: s["end"] > s["start"]).alias("spans"))

    def frame(pos: Column, name: Column, elements: Column) -> Column:
        annotation = F.struct(F.lit(0).alias("rank"), F.lit(1.0).alias("score"), elements.alias("frameElements"))
        return F.struct(pos.cast("int").alias("pos"), F.struct(name.alias("name")).alias("target"),
                        F.array(annotation).alias("annotationSets"))

    def killing(attack: Column) -> Column:
        elements = [element(F.lit(role), attack[part]["start"], attack[part]["length"])
                    for role, part in (("Victim", "victim"), ("Agent", "attacker"))]
        return frame(attack["pos"], F.lit("Killing"), F.array(*elements))

    def triggered(hit: Column) -> Column:
        rule = F.element_at(rule_map, F.lower(hit["word"]))
        return frame(hit["pos"], rule["frame"], F.transform(
            rule["elements"], lambda e: element(e["name"], hit["pos"] + e["offset"], e["length"])))

    indexed = F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("pos")))
    hits = F.filter(indexed, lambda t: F.map_contains_key(rule_map, F.lower(t["word"])))
    frames = F.array_sort(F.concat(F.transform("_attacks", killing), F.transform(hits, triggered)))
    return (words.withColumn("frames", F.transform(frames, lambda f: F.struct(f["target"], f["annotationSets"])))
            .drop("_words", "_attacks"))


def tag_story_roles(stories: DataFrame, rules=None) -> DataFrame:
    """Frame annotations of every stored sentence, keyed like frame-parser output."""
    tagged = tag_roles(story_sentences(stories), rules)
    return tagged.select(F.concat("doc_id", F.lit(".txt")).alias("file_name"),
                         F.col("sent_no").alias("line_no"), "sentence", "frames")


def tag_events(sentences: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Annotate each sentence with its weapon words and, in a sentence that tells of an
    attack, its person words: one frame per word, in reading order and in the frame-parser
    schema.  Words are runs of ASCII letters, compared in lower case."""
    words = computed(sentences, "_words", F.regexp_extract_all(F.col(text_col), F.lit("([A-Za-z]+)"), 1))
    attack = F.exists("_words", lambda w: F.lower(w).isin(ATTACK_WORDS))

    def role(word: Column) -> Column:
        return (F.when(F.lower(word).isin(WEAPON_WORDS), "Weapon")
                 .when(attack & F.lower(word).isin(PERSON_WORDS), "Victim"))

    def frame(hit: Column) -> Column:
        span = F.struct(hit["pos"].alias("start"), (hit["pos"] + 1).alias("end"), hit["word"].alias("text"))
        element = F.struct(hit["role"].alias("name"), F.array(span).alias("spans"))
        annotation = F.struct(F.lit(0).alias("rank"), F.lit(1.0).alias("score"),
                              F.array(element).alias("frameElements"))
        return F.struct(F.struct(hit["role"].alias("name")).alias("target"),
                        F.array(annotation).alias("annotationSets"))

    named = F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("pos"), role(w).alias("role")))
    hits = F.filter(named, lambda hit: hit["role"].isNotNull())
    return words.withColumn("frames", F.transform(hits, frame)).drop("_words")


def sentence_mentions(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every victim and weapon mention of ``sentences``, numbered within its sentence."""
    mention = F.posexplode("frames").alias("pos", "frame")
    element = F.col("frame.annotationSets")[0]["frameElements"][0]
    return (tag_events(sentences).select(*keys, mention)
            .select(*keys, (F.col("pos") + 1).cast("int").alias("span_no"),
                    element["name"].alias("role"), element["spans"][0]["text"].alias("text")))


def event_mentions(stories: DataFrame) -> DataFrame:
    """Every victim and weapon mention of stored stories."""
    return sentence_mentions(story_sentences(stories), ["doc_id", "sent_no"])


def _stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_stories(read_table(spark, data_dir, "story_files"))


def run_parse_story_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable stored stories with their fields."""
    return _stories(spark, data_dir)


def run_story_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story files that cannot be used: reason 'invalid_json' or 'no_story'."""
    return quarantined_stories(read_table(spark, data_dir, "story_files"))


def run_story_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered ASCII sentences of every stored story."""
    return story_sentences(_stories(spark, data_dir))


def run_violence_screened_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stories passing the violence keyword screen."""
    return violence_screened_stories(_stories(spark, data_dir))


def run_extract_role_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim and weapon spans per parsed sentence."""
    return extract_role_spans(read_table(spark, data_dir, "frame_parses"))


def run_role_span_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and sentences per victim or weapon phrase."""
    return role_span_counts(read_table(spark, data_dir, "frame_parses"))


def run_victim_weapon_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per victim or weapon mention with its sentence."""
    return victim_weapon_mentions(_stories(spark, data_dir),
                                  read_table(spark, data_dir, "frame_parses"))


def run_tag_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based role frames of every stored sentence."""
    return tag_story_roles(_stories(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables.
# Whether a file is a JSON object, and whether it has a string STORY.  CASE keeps
# DuckDB from applying json_type to text that is not valid JSON.
_IS_OBJECT = ("CASE WHEN json_valid(content) THEN coalesce(json_type(content) = 'OBJECT', false) "
              "ELSE false END")
_HAS_STORY = (f"CASE WHEN {_IS_OBJECT} THEN coalesce(json_type(content, '$.STORY') = 'VARCHAR', "
              "false) ELSE false END")

PARSE_STORY_FILES_SQL = f"""
SELECT regexp_replace(file_name, '\\.txt$', '') AS doc_id,
       json_extract_string(content, '$.STORY') AS story,
       json_extract_string(content, '$.URL') AS url,
       json_extract_string(content, '$.TITLE') AS title,
       json_extract_string(content, '$.SITE') AS site,
       json_extract_string(content, '$.LANG') AS lang
FROM (SELECT * FROM story_files WHERE {_HAS_STORY})
"""

STORY_FILE_QUARANTINE_SQL = f"""
SELECT file_name, CASE WHEN {_IS_OBJECT} THEN 'no_story' ELSE 'invalid_json' END AS reason
FROM story_files WHERE NOT ({_HAS_STORY})
"""

STORY_SENTENCES_SQL = f"""
SELECT doc_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS sent_no,
       regexp_replace(unnest(pieces), '[^\\x00-\\x7F]', '', 'g') AS sentence
FROM (SELECT doc_id, string_split(story, '. ') AS pieces FROM ({PARSE_STORY_FILES_SQL}))
"""

VIOLENCE_SCREENED_STORIES_SQL = f"""
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(story, '\\s+'), lambda x: x <> '') AS tokens
           FROM ({PARSE_STORY_FILES_SQL}))
SELECT doc_id FROM t
WHERE list_has_any(tokens, ['killed', 'kills', 'massacre', 'bomb', 'bombing', 'bomber',
                            'beheaded', 'mass grave', 'murder', 'assassinate'])
  AND NOT list_has_any(tokens, ['earthquake', 'earthquakes', 'accident', 'floods', 'hurricanes',
                                'tornadoes', 'tsunamis', 'volcanic eruptions'])
"""

_SPANS_SQL = """
flatten(list_transform(list_filter(frames, lambda f: f IS NOT NULL AND f.annotationSets IS NOT NULL),
  lambda f: flatten(list_transform(list_filter(f.annotationSets, lambda a: a IS NOT NULL AND a.frameElements IS NOT NULL),
    lambda a: flatten(list_transform(
      list_filter(a.frameElements, lambda e: e IS NOT NULL AND e.spans IS NOT NULL AND e.name IN ('Victim', 'Weapon')),
      lambda e: list_transform(list_filter(e.spans, lambda s: s IS NOT NULL),
                          lambda s: {'role': e.name, 'text': s.text})))))))
"""

EXTRACT_ROLE_SPANS_SQL = f"""
SELECT file_name, line_no, spans FROM (
  SELECT file_name, line_no, {_SPANS_SQL} AS spans
  FROM (SELECT DISTINCT * FROM frame_parses))
WHERE len(spans) > 0
"""

ROLE_SPAN_COUNTS_SQL = f"""
WITH s AS (SELECT file_name, line_no, unnest(spans) AS sp FROM ({EXTRACT_ROLE_SPANS_SQL}))
SELECT sp.role AS role, lower(regexp_replace(sp.text, '^\\s+|\\s+$', '', 'g')) AS phrase,
       count(*) AS n_spans, count(DISTINCT (file_name, line_no)) AS n_lines
FROM s WHERE sp.text IS NOT NULL GROUP BY 1, 2
"""

VICTIM_WEAPON_MENTIONS_SQL = f"""
WITH sent AS ({STORY_SENTENCES_SQL}),
sp AS (SELECT file_name, line_no, unnest(spans) AS span,
              generate_subscripts(spans, 1) AS span_no
       FROM ({EXTRACT_ROLE_SPANS_SQL}))
SELECT s.doc_id, s.sent_no, CAST(sp.span_no AS INTEGER) AS span_no, sp.span.role AS role,
       sp.span.text AS text, s.sentence
FROM sent s JOIN sp ON s.doc_id || '.txt' = sp.file_name AND s.sent_no = sp.line_no
"""


def run_event_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim and weapon mentions of every usable stored story."""
    return event_mentions(_stories(spark, data_dir))
