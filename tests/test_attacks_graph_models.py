"""Attack events, contextual sentiment, vertex importance, the stored classifier and model choice."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.messages import LEXICON
from tessera.ml import recommend, texts
from tessera.plans import attacks, graph, messages, stories
from tessera.plans.movies import latest_ratings
from tessera.sources.tables import read_table

VERBS = {"killed", "kills", "murdered", "beheaded"}
BE = {"is", "are", "was", "were", "been", "being"}
HELPERS = BE | {"has", "have", "had"}
ENDS = VERBS | HELPERS | {"in", "on", "at", "by", "near", "with", "from", "after", "to", "and", "said"}


def events_of(sentence):
    """Attack events by walking over the tokens of a sentence."""
    tokens = [(m[0], m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9'-]+", sentence)]
    lower = [t[0].lower() for t in tokens]

    def joined(i, j):
        return 0 <= i < j < len(tokens) and re.fullmatch(r"[ \t\n\x0b\f\r]+", sentence[tokens[i][2]:tokens[j][1]])

    def back(i):
        first = i
        while joined(first - 1, first) and lower[first - 1] not in ENDS:
            first -= 1
        return " ".join(t[0] for t in tokens[first:i]) or None

    def on(i):
        if joined(i, i + 1) and joined(i + 1, i + 2) and lower[i + 1:i + 3] == ["at", "least"]:
            i += 2
        last = i
        while joined(last, last + 1) and lower[last + 1] not in ENDS:
            last += 1
        return " ".join(t[0] for t in tokens[i + 1:last + 1]) or None

    found = []
    for i, word in enumerate(lower):
        if word in VERBS:
            first = i
            while joined(first - 1, first) and lower[first - 1] in HELPERS:
                first -= 1
            left, right = back(first), on(i)
            if word != "kills" and (right is None or first < i and lower[i - 1] in BE):
                by = lower.index("by", i) if "by" in lower[i:] else None
                found.append((len(found) + 1, tokens[i][0], by and on(by), left))
            else:
                found.append((len(found) + 1, tokens[i][0], left, right))
    return found


def test_attack_events_match_a_walk_over_tokens(spark, mid_dir):
    generator = random.Random(2)
    pool = [*VERBS, *BE, "has", "by", "by", "at least", "in", "police", "Two men", "it's", "half-built", ",", "- ", "(", "|", "\n", "KILLED"]
    made_up = [(str(i), 1, " ".join(generator.choices(pool, k=generator.randint(1, 14)))) for i in range(1500)]
    frame = spark.createDataFrame(made_up, "doc_id string, sent_no int, sentence string")
    stored = stories.story_sentences(stories.usable_stories(read_table(spark, mid_dir, "story_files")))
    for sentences in (frame, stored):
        want = Counter((r.doc_id, r.sent_no, *event) for r in sentences.collect() for event in events_of(r.sentence))
        assert Counter(map(tuple, attacks.attack_events(sentences).collect())) == want != {}


@pytest.mark.parametrize("sentence, attacker, victim", [
    ("Three villagers were killed by police", "police", "Three villagers"),
    ("Gunmen killed at least 12 civilians near the border", "Gunmen", "12 civilians"),
    ("The mayor, beheaded on Monday, was popular", None, None),
    ("Police said forces have killed two men", "forces", "two men")])
def test_active_and_passive_sentences(spark, sentence, attacker, victim):
    frame = spark.createDataFrame([("a", 1, sentence)], "doc_id string, sent_no int, sentence string")
    assert [(r.attacker, r.victim) for r in attacks.attack_events(frame).collect()] == [(attacker, victim)]


def context_score(text):
    words = re.findall("[A-Za-z]+", "".join(c for c in text if ord(c) < 128))
    lower, total = [w.lower() for w in words], 0.0
    but = lower.index("but") if "but" in lower else None
    for i, word in enumerate(lower):
        if word in LEXICON:
            value, near = abs(LEXICON[word]), lower[max(0, i - 3):i]
            if words[i].isupper() and any(not w.isupper() for w in words):
                value += 0.733
            value += 0.293 * sum((w in ("very", "really", "extremely")) - (w in ("slightly", "somewhat", "barely")) for w in near)
            value *= math.copysign(1, LEXICON[word]) * (-0.74 if {"not", "no", "never"} & set(near) else 1)
            total += value * (1 if but is None else 0.5 if i < but else 1.5)
    if abs(total) < 1e-6:
        return 0.0
    total += math.copysign(0.292 * min(4, text.count("!")), total)
    return total / math.sqrt(total * total + 15)


def test_sentiment_in_context(spark, mid_dir):
    rules = ["Not very GOOD!", "good", "very good", "barely good", "GOOD day", "GOOD", "never really so good", "good but bad", "but", "",
             "good!!!!!!", "good bad", "no no good", "Very very very VERY good", "a b c not x good", "é good"]
    assert round(context_score(rules[0]), 4) == -0.5471
    frame = spark.createDataFrame([("tweets", 0, i, None, text) for i, text in enumerate(rules)],
                                  "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, text string")
    decoded = messages.decode_messages(read_table(spark, mid_dir, "stream_messages"))
    for table in (frame, decoded):
        want = {(r.kafka_partition, r.kafka_offset): context_score(r.text) for r in table.where("topic = 'tweets'").collect()}
        got = {(r[0], r[1]): r.score for r in messages.sentiment_in_context(table).collect()}
        assert got.keys() == want.keys() and all(abs(got[key] - want[key]) < 1e-9 for key in want)


def solved(edges):
    names = sorted({v.strip(" \t") for s, d, w in edges if w and w > 0 for v in (s, d)})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    matrix = np.zeros((n, n))
    for src, dst, weight in edges:
        if weight and weight > 0:
            matrix[place[dst.strip(" \t")], place[src.strip(" \t")] ] += weight
    out = matrix.sum(0)
    matrix = np.where(out > 0, matrix / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))))


def test_pagerank_matches_the_direct_solution(spark, mid_dir):
    generator = random.Random(4)
    some = [(f"v{generator.randrange(40)} ", f"v{min(generator.randrange(40), generator.randrange(60))}", generator.choice([1, 5, 900, 0, None, -3]))
            for _ in range(150)]
    ring = [(str(i), str((i + 1) % 4), 1) for i in range(4)] + [("4", "1", 1)]
    table = read_table(spark, mid_dir, "graph_edges")
    for edges in ([("a", "b", 3)], [("a", "a", 1)], some, ring, [tuple(r) for r in table.collect()]):
        frame = spark.createDataFrame(edges, "src string, dst string, weight bigint")
        got, want = {r.vertex: r.pagerank for r in graph.weighted_pagerank(frame).collect()}, solved(edges)
        assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
        assert max(abs(got[v] / want[v] - 1) for v in want) < 1e-3
    assert graph.weighted_pagerank(table.limit(0)).count() == 0


def test_stories_are_labelled_from_the_stored_model(spark, mid_dir, scratch, monkeypatch):
    labelled = read_table(spark, mid_dir, "training_texts")
    texts.stored_text_model(labelled, scratch)
    monkeypatch.setattr(texts, "text_pipeline", None)  # fitting again would fail
    model = texts.stored_text_model(labelled, scratch)
    known = {r[0] for r in labelled.select("label").distinct().collect()}
    stored = stories.usable_stories(read_table(spark, mid_dir, "story_files"))
    labels = {r.doc_id: r.label for r in texts.classify_stories(model, stored).collect()}
    assert len(labels) == stored.count() and set(labels.values()) <= known
    turned = stored.limit(40).withColumn("story", F.array_join(F.reverse(F.split("story", r"\s+")), " "))
    assert all(labels[r.doc_id] == r.label for r in texts.classify_stories(model, turned).collect())
    hit = [r.label == r.prediction for r in model.transform(texts.split_rows(labelled)).select("label", "prediction").collect()]
    assert sum(hit) / len(hit) > 0.6
    odd = spark.createDataFrame([("a", None), ("b", ""), ("c", " ")], "doc_id string, story string")
    assert len({r.label for r in texts.classify_stories(model, odd).collect()} & known) == 1


def test_recommender_selection(spark, mid_dir):
    latest = latest_ratings(read_table(spark, mid_dir, "movie_ratings")).select("user_id", "item_id", "rating")
    rows = recommend.recommender_selection(latest).collect()
    pairs = [tuple(r) for r in latest.collect()]
    train = [p for p in pairs if (p[0] + p[1]) % 5]
    test = [p for p in pairs if (p[0] + p[1]) % 5 == 0]
    users, items = {p[0] for p in train}, {p[1] for p in train}
    warm = [p[2] for p in test if p[0] in users and p[1] in items]
    mean = sum(p[2] for p in train) / len(train)
    baseline = math.sqrt(sum((x - mean) ** 2 for x in warm) / len(warm))
    assert [(r.rank, r.regularisation) for r in rows] == [(5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)]
    for r in rows:
        assert (r.n_train, r.n_test, r.n_cold) == (len(train), len(test), len(test) - len(warm))
        assert abs(r.baseline_rmse - baseline) < 1e-9
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows) < baseline
