import pytest
from pyspark.sql import functions as F

from tessera.plans import stories as S
from tessera.sources.tables import FRAMES_TYPE, read_table
from tests.conftest import assert_same_rows, data_dir, duck

SQL_CHECKED = [
    ("parse_story_files", S.run_parse_story_files, S.PARSE_STORY_FILES_SQL),
    ("story_sentences", S.run_story_sentences, S.STORY_SENTENCES_SQL),
    ("violence_screened_stories", S.run_violence_screened_stories, S.VIOLENCE_SCREENED_STORIES_SQL),
    ("extract_role_spans", S.run_extract_role_spans, S.EXTRACT_ROLE_SPANS_SQL),
    ("role_span_counts", S.run_role_span_counts, S.ROLE_SPAN_COUNTS_SQL),
    ("victim_weapon_mentions", S.run_victim_weapon_mentions, S.VICTIM_WEAPON_MENTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_story_jobs_match_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, content string")


def test_parse_quarantines_bad_files(spark):
    # made-up story files: compact, pretty-printed, escaped, truncated, without STORY
    files = _files(spark, [
        ("a.txt", '{"STORY": "x", "URL": "u"}'),
        ("b.txt", '{\n  "STORY": "caf\\u00e9"\n}'),
        ("c.txt", '{"STORY": "trunc'),
        ("d.txt", '{"URL": "u"}'),
        ("e.txt", '{"STORY": null}'),
        ("f.txt", '[1, 2]'),
    ])
    parsed = {r.file_name: (r.story, r.reason) for r in S.parse_story_files(files).collect()}
    assert parsed["a.txt"] == ("x", None)
    assert parsed["b.txt"] == ("café", None)
    assert parsed["c.txt"][1] == "invalid_json"
    assert parsed["d.txt"][1] == "no_story"
    assert parsed["e.txt"][1] == "no_story"
    assert parsed["f.txt"][1] == "invalid_json"


def test_story_documents_of_any_length_and_shape(spark):
    # Made-up documents, some of them broken on purpose.
    documents = {
        "long": ('{"STORY":"' + "word " * 8_000_000 + '"}', None),
        "trailing": ('{"STORY":"a"} xyz', "invalid_json"),
        "two": ('{"STORY":"a"}{"STORY":"b"}', "invalid_json"),
        "listed": ('{"STORY":"a"},{"STORY":"b"}', "invalid_json"),
        "closed": ('{"STORY":"a"}] [', "invalid_json"),
        "repeated": ('{"STORY":"a","STORY":"b"}', None),
        "array": ('[{"STORY":"a"}]', "invalid_json"),
        "text": ('"STORY"', "invalid_json"), "null": ("null", "invalid_json"),
        "empty": ("", "invalid_json"), "missing": (None, "invalid_json"),
        "number": ('{"STORY":12}', "no_story"), "truth": ('{"STORY":true}', "no_story"),
        "list": ('{"STORY":["a"]}', "no_story"), "object": ('{"STORY":{"a":1}}', "no_story"),
        "digits": ('{"STORY":"12 people"}', None), "bracket": ('{"STORY":"[AP] News"}', None),
        "no_story": ('{"URL":"a"}', "no_story"), "spaced": (' \n{"STORY":"a"}\n', None),
    }
    files = spark.createDataFrame([(name, content) for name, (content, _) in documents.items()],
                                  "file_name string, content string")
    parsed = {r.file_name: r for r in S.parse_story_files(files).select(
        "file_name", "reason", F.length("story").alias("n"), F.left("story", F.lit(9)).alias("start")).collect()}
    assert {name: row.reason for name, row in parsed.items()} == {n: reason for n, (_, reason) in documents.items()}
    assert parsed["long"].n == 40_000_000
    assert parsed["repeated"].start == "b"


def test_sentence_split_example(spark):
    stories = spark.createDataFrame([("d", "Dr. Lee left. It rained. café")], "doc_id string, story string")
    got = [(r.sent_no, r.sentence) for r in S.story_sentences(stories).orderBy("sent_no").collect()]
    assert got == [(1, "Dr"), (2, "Lee left"), (3, "It rained"), (4, "caf")]


@pytest.mark.parametrize("text,kept", [
    ("two killed today", True), ("two killed.", False), ("Killed two", False),
    ("killed in earthquake", False), ("killed in earthquake.", True), ("a mass grave here", False),
])
def test_keyword_screen(spark, text, kept):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(S.passes_screen("t").alias("p")).collect()[0].p is kept


def test_keyword_screen_phrases(spark):
    df = spark.createDataFrame([("a mass grave here",)], "t string")
    assert df.select(S.passes_screen("t", phrases=True).alias("p")).collect()[0].p is True


def test_role_spans_keep_order_and_skip_nulls(spark):
    frames = [{"target": {"name": "Killing"}, "annotationSets": [
        {"rank": 0, "score": 1.0, "frameElements": [
            {"name": "Victim", "spans": [{"start": 0, "end": 1, "text": "x"}]},
            {"name": "Place", "spans": [{"start": 1, "end": 2, "text": "y"}]},
            {"name": "Weapon", "spans": None},
            {"name": "Weapon", "spans": [None, {"start": 2, "end": 3, "text": "z"}]}]},
        None, {"rank": 1, "score": 0.5, "frameElements": None}]}, None]
    df = spark.createDataFrame([("f.txt", 1, frames), ("f.txt", 1, frames), ("f.txt", 2, [])],
                               f"file_name string, line_no int, frames {FRAMES_TYPE}")
    rows = S.extract_role_spans(df).collect()
    assert len(rows) == 1
    assert [(s.role, s.text) for s in rows[0].spans] == [("Victim", "x"), ("Weapon", "z")]


def test_tagger_output_feeds_span_extraction(spark):
    sentences = spark.createDataFrame([("d", 1, "Gunmen killed two villagers with a rifle"),
                                       ("d", 2, "Nothing happened")],
                                      "doc_id string, sent_no int, sentence string")
    tagged = S.tag_roles(sentences).select(
        F.concat("doc_id", F.lit(".txt")).alias("file_name"), F.col("sent_no").alias("line_no"),
        F.col("frames").cast(FRAMES_TYPE).alias("frames"))
    spans = S.extract_role_spans(tagged).collect()
    assert len(spans) == 1
    assert [(s.role, s.text) for s in spans[0].spans] == [("Victim", "two villagers"),
                                                           ("Weapon", "rifle")]


def test_tag_roles_job_runs_on_stories(spark, mid_dir):
    out = S.run_tag_roles(spark, mid_dir)
    assert out.count() == S.run_story_sentences(spark, mid_dir).count()
    assert out.where(F.size("frames") > 0).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_story_quarantine_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(S.run_story_file_quarantine(spark, folder), duck(folder),
                     S.STORY_FILE_QUARANTINE_SQL)


def _tag_in_python(sentence, rules):
    import re
    words = re.sub(r"[^A-Za-z0-9'\-\s]+", " | ", sentence, flags=re.ASCII).split()
    frames = []
    for pos, word in enumerate(words):
        rule = rules.get(word.lower())
        if rule is None:
            continue
        frame, elements = rule
        elems = []
        for role, offset, length in elements:
            start = max(pos + offset, 0)
            end = min(pos + offset + length, len(words))
            spans = [(start, end, " ".join(words[start:end]))] if end > start else []
            elems.append((role, spans))
        frames.append((frame, elems))
    return frames


def _frames(row):
    return [(f.target.name, [(e.name, [(s.start, s.end, s.text) for s in e.spans])
                             for e in f.annotationSets[0].frameElements]) for f in row.frames]


def test_tagger_equals_python_rule(spark, mid_dir):
    sentences = S.story_sentences(S.usable_stories(read_table(spark, mid_dir, "story_files")))
    killing = {verb: ("Killing", [("Victim", 1, 2), ("Agent", -1, 1)]) for verb in (*S.KILLING_VERBS, "murder", "massacre")}
    for rules in (S.ROLE_RULES, S.ROLE_RULES | killing):
        tagged = S.tag_roles(sentences, rules, verbs=()).collect()
        assert any(row.frames for row in tagged)
        for row in tagged:
            assert _frames(row) == _tag_in_python(row.sentence, rules)


def test_tagger_knows_active_and_passive(spark):
    # Invented sentences.  A remark between commas hides the victims of the fifth.
    labelled = {
        "Three villagers were killed by police": (["Three villagers"], ["police"]),
        "Gunmen killed at least 12 civilians": (["12 civilians"], ["Gunmen"]),
        "A bomb kills two officials in the capital": (["two officials"], ["A bomb"]),
        "Residents said the mayor had been shot": (["the mayor"], []),
        "Two men, both unarmed, were shot by soldiers": ([], ["soldiers"]),
        "Forces massacred residents and murdered a doctor": (["residents", "a doctor"], ["Forces"]),
        "Nobody was hurt": ([], [])}
    rows = spark.createDataFrame([(s,) for s in labelled], "sentence string")
    for row in S.tag_roles(rows).collect():
        spans = {role: [s[2] for frame, elements in _frames(row) if frame == "Killing"
                        for name, found in elements if name == role for s in found] for role in ("Victim", "Agent")}
        assert (spans["Victim"], spans["Agent"]) == labelled[row.sentence], row.sentence


def test_event_mentions_in_reading_order(spark):
    # An invented story.
    story = "Bomb killed two people near police. Officials saw a knife. The KILLED people, people."
    stories = spark.createDataFrame([("a", story), ("b", "Nothing happened.")], "doc_id string, story string")
    rows = [tuple(r) for r in S.event_mentions(stories).orderBy("doc_id", "sent_no", "span_no").collect()]
    assert rows == [("a", 1, 1, "Weapon", "Bomb"), ("a", 1, 2, "Victim", "people"), ("a", 1, 3, "Victim", "police"),
                    ("a", 2, 1, "Weapon", "knife"), ("a", 3, 1, "Victim", "people"), ("a", 3, 2, "Victim", "people")]
