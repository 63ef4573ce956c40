"""Language, near copies, quality, toxicity, personal data and packing on small invented rows."""

import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tessera.llm.html import INPUT, Network, extract_main_text, fit_block_labeller
from tessera.llm.language import drop_unidentified, fit_language_model, identify_language
from tessera.llm.packing import Remembered, WordTokenizer, closest_fill, pack_documents
from tessera.llm.private import (PrivateDataModel, Words, find_private_data, fit_private_data_model, label_words,
                                 pattern_spans, private_spans, redact_private_data)
from tessera.llm.quality import fit_quality_model, quality_score
from tessera.llm.simhash import drop_near_duplicates, fingerprint_links, simhash_groups, text_fingerprint
from tessera.llm.support import labelled_texts
from tessera.llm.toxicity import (characteristic_pieces, distance_function, fit_toxicity_model, toxicity_score,
                                  train_dictionaries, without_copies)

DOCS = "doc_id bigint, text string, lang string, label int"
ENGLISH = "the house and the garden with this that have been there which would their".split()
FRENCH = "le jardin et la maison avec cette dans être était leurs quelque toujours".split()


def words(pool, n, seed):
    return " ".join(random.Random(seed).choices(pool, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, words(ENGLISH, 40, i), "en", 1) for i in range(60)]
    rows += [(100 + i, words(FRENCH, 40, i), "fr", 0) for i in range(60)]
    rows += [(200, None, "en", 1), (201, "", None, None), (202, "123 %%", "fr", 0), (None, words(ENGLISH, 9, 5), None, 1),
             (0, words(ENGLISH, 40, 0), "en", 1), (203, words(FRENCH, 60_000, 1), None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_language_of_every_row(spark, docs):
    model = fit_language_model(docs)
    rows = docs.select("doc_id", "text", identify_language(model).alias("found")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if not row.text or row.doc_id == 202:
            assert tuple(row.found) == ("und", 0.0)
        else:
            assert row.found.lang_pred == ("fr" if (row.doc_id or 0) in range(100, 204) else "en")
            assert 0 <= row.found.score <= 1
    kept = {row.doc_id for row in drop_unidentified(docs, model).collect()}
    assert not kept & {200, 201, 202} and {0, 100, 203, None} <= kept


def test_sample_holds_every_label(spark):
    rows = [(i, f"text {i}", f"label {i % 70}") for i in range(700)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    drawn = Counter(row.label for row in labelled_texts(frame, frame, "lang", 2).collect())
    assert len(drawn) == 70 and set(drawn.values()) == {2}


def test_language_without_labels(spark, docs):
    model = fit_language_model(docs.where("lang = 'xx'"))
    assert model.languages == []
    assert {r[0] for r in docs.select(identify_language(model)["lang_pred"]).collect()} == {"und"}
    assert drop_unidentified(docs, model).count() == docs.count() - 3


def slow_fingerprint(text):
    parts = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, near):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_near_copies_match_brute_force(spark):
    base = words(ENGLISH + FRENCH, 300, 7)
    texts = [base, base.upper(), base + " again", "near " + base, None, "", "one", "one two", "ONE", words(FRENCH, 50, 3)]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(1, base)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    prints = {i: slow_fingerprint(t or "") for i, t in rows}
    want = roots(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_groups(frame).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got} == {
        (i, prints[i], want[i]) for i in prints}
    kept = drop_near_duplicates(frame.withColumn("row", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_copies_of_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_large_bucket_is_split_without_losing_links(spark):
    generator = np.random.default_rng(5)
    grown = [0]
    for bit in generator.integers(40, size=3000):  # small steps: one component in crowded buckets
        grown.append(grown[int(generator.integers(len(grown)))] ^ (1 << int(bit)))
    prints = set(grown)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for row in fingerprint_links(frame, 3).collect():
        assert row.a in prints and row.b in prints
        parent[find(row.a)] = find(row.b)
    assert len({find(p) for p in prints}) == 1


def test_fingerprint_of_long_text():
    text = words(ENGLISH, 300_000, 2)
    assert text_fingerprint(text, 3) & (1 << 64) - 1 == slow_fingerprint(text)


@pytest.mark.parametrize("fit, score", [(fit_quality_model, quality_score), (fit_toxicity_model, toxicity_score)])
def test_scores_separate_classes(spark, fit, score):
    # Invented insults stand for the texts of label 1.
    rows = [(i, words(ENGLISH + ["blockhead", "nitwit"] * (i % 2), 60, i), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = fit(frame.where("doc_id < 300"), frame.where("doc_id < 300"), label="label")
    held = frame.where("doc_id >= 300").select("label", score(model).alias("score")).collect()
    assert np.mean([(row.score >= 0.3) == (row.label == 1) for row in held]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string").select(score(model)).collect()
    assert all(0 <= row[0] <= 1 for row in odd)
    unlabelled = fit(frame, frame.where("label > 1"), label="label")
    assert frame.select(score(unlabelled)).distinct().count() == 1


def test_toxicity_beginnings():
    # Invented insults with changing endings; one toxic text is copied many times.
    toxic = [words(ENGLISH + ["blockheaded", "blockheads", "blockheadish"], 80, i) for i in range(60)]
    plain = [words(ENGLISH, 80, 1000 + i) for i in range(200)]
    copies = ["zebra quagga " + words(ENGLISH, 80, 5000)] * 40
    kept = without_copies([(True, text) for text in toxic + copies] + [(False, text) for text in plain])
    assert len(kept) == 261
    found = characteristic_pieces([t for is_toxic, t in kept if is_toxic], [t for is_toxic, t in kept if not is_toxic])
    assert found == [b" block"]


@pytest.mark.parametrize("letters, insult, blank", [
    ("的一是在不了有和人这中大为上个国我以要他", "傻瓜", ""), ("กขคงจฉชซญดตถทนบปผมยร", "ฟฬฟฮฬฟฮ", ""),
    ("абвгдежзиклмнопрстуя", "негодяйский", " "), ("abcdefghijklmnoprstu", "disgusting", " ")])
def test_toxicity_reads_whole_words(letters, insult, blank):
    # Invented texts: random letters, with an insult deep in the text if toxic.  Harmless texts
    # hold words that begin like it.
    generator = random.Random(6)
    harmless = {"негодяйский": "негодование", "disgusting": "disguise"}.get(insult, letters[:2])

    def text(added):
        parts = ["".join(generator.choices(letters, k=generator.randint(3, 8))) for _ in range(40)]
        for _ in range(4):
            parts.insert(generator.randint(10, 40), added)
        return blank.join(parts)

    ordinary, toxic = train_dictionaries([text(insult) for _ in range(60)], [text(harmless) for _ in range(200)], 4096)
    distance = distance_function(ordinary, toxic)
    assert min(distance(text(insult)) for _ in range(40)) > max(distance(text(harmless)) for _ in range(40))


def test_harmless_text_does_not_hide_insults(spark):
    # Invented insults, alone and with ten harmless texts around them.
    rows = [(i, words(ENGLISH + ["blockhead", "nitwit"] * (i % 2), 150, i), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = fit_toxicity_model(frame, frame, label="label")
    plain = [words(ENGLISH, 150, 2000 + i) for i in range(10)]
    mixed = [" ".join([*plain[:5], words(ENGLISH + ["blockhead", "nitwit"] * 2, 150, 3000 + i), *plain[5:]]) for i in range(20)]
    texts = spark.createDataFrame([(text,) for text in [" ".join(plain), *mixed]], "text string")
    scores = [row[0] for row in texts.select(toxicity_score(model)).collect()]
    assert scores[0] < 0.3 <= min(scores[1:])


def slow_patterns(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    found = []
    for kind, (pattern, fits) in enumerate([
            (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15)]):
        found += [(m.start(), kind, m.end(), True) for m in re.finditer(pattern, text) if fits(m[0])]
    return sorted(found)


def test_patterns_match_plain_expressions():
    generator = random.Random(3)
    pieces = ["a@b.co", "@", ".", "1.2.3.4", "+1 (555) 010-9999", "4111111111111111", "4111 1111 1111 1111",
              "-", " ", "x_y", "256", "%", "300.1.1.1", "é", "a@b", "0", "\n"]
    for _ in range(3000):
        text = "".join(generator.choices(pieces, k=generator.randint(1, 12)))
        assert [tuple(s) for s in pattern_spans(text)] == slow_patterns(text), text


def test_field_finds_repeated_number_without_prefix(spark):
    # All numbers are invented.
    filler = [(i, f"Call +1 (555) 010-{1000 + i} or write to u{i}@mail.example today, item 12 of 40.") for i in range(80)]
    text = "Ring +15550109876 now. Later he said 15550109876 again, and 77 more."
    frame = spark.createDataFrame(filler + [(90, text), (91, None), (92, ""), (93, "no digits")], "doc_id bigint, text string")
    model = fit_private_data_model(frame)
    found = {r.doc_id: r.spans for r in frame.select("doc_id", find_private_data(model).alias("spans")).collect()}
    assert [(text[s.start:s.end], s.base) for s in found[90]] == [("+15550109876", True), ("15550109876", False)]
    assert found[91] == found[92] == found[93] == []
    redacted = {r[0]: r[1] for r in frame.select("doc_id", redact_private_data(model)).collect()}
    assert redacted[90] == "Ring [PHONE] now. Later he said [PHONE] again, and 77 more."
    assert (redacted[91], redacted[93]) == (None, "no digits")


def test_field_reads_texts_without_pattern_matches(spark):
    # All numbers and addresses are invented.
    filler = [(i, f"Call +1 555-01{i:02} 77 or +1 (555) 010-{1000 + i}, item 12 of 40.") for i in range(80)]
    texts = ["Ring 010-1234 before 12 today.", "Ring 010-1234 before 12 today. Or write to a@mail.example now."]
    frame = spark.createDataFrame(filler + [(90 + i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    model = fit_private_data_model(frame)
    alone, beside = ([(s.start, s.end) for s in private_spans(model, text) if not s.base] for text in texts)
    assert alone == beside == [(5, 13)]


def test_match_reaches_every_repeat():
    # An invented number; alone, the shape of its repeated part rather tells that it is none.
    number, repeats = "+1 (555) 010-9876", "then (555) " * 60
    model = PrivateDataModel({}, np.log([0.15, 0.15, 0.15, 0.15, 0.4]), np.ones((5, 5)), 0.1 + 5 * np.eye(5))
    for text in (f"{number} {repeats}", f"{repeats} {number}"):
        found = [s for s in private_spans(model, text) if not s.base]
        assert len(found) == 60 and {s.kind for s in found} == {3}


def test_closest_fill_matches_every_choice():
    generator = random.Random(1)
    for _ in range(200):
        count = {length: generator.randint(1, 3) for length in generator.sample(range(2, 40), 4)}
        capacity = generator.randint(1, 90)
        sums = {0}
        for length, most in count.items():
            sums = {s + length * k for s in sums for k in range(most + 1)}
        taken = closest_fill(sorted(count), count, capacity)
        assert all(taken[length] <= count[length] for length in taken)
        assert sum(length * k for length, k in taken.items()) == max(s for s in sums if s <= capacity)


def test_added_tokens_keep_their_ids(scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, ours = Tokenizer.from_file(path), WordTokenizer(path)
    assert np.frombuffer(ours.encode("a <|endoftext|> b"), "<u4").tolist() == [320, 49407, 321]
    generator = random.Random(4)
    pieces = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "<", "e", "\u0301", " ", "\n", "Été", "it's", "7"]
    texts = ["".join(generator.choices(pieces, k=generator.randint(1, 9))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    library.add_tokens([AddedToken("Été", normalized=True), AddedToken("text", single_word=True)])
    library.save(os.path.join(scratch, "more.json"))
    ours = WordTokenizer(os.path.join(scratch, "more.json"))
    for text in texts[:300]:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["It's İstanbul, ΣΑΣ!! e\u0301 a\u00a0b\tc\x1cd <|endoftext|> 12½ can't", None, "", "  \n ", "a" * 3000,
           words(FRENCH, 900, 1), words(ENGLISH, 30, 2), words(ENGLISH, 30, 2), "Été, naïve... œuvre? ﬁn 日本語"]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id bigint, text string").coalesce(1)
    pieces = pack_documents(frame, path, capacity=256).collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and len(documents.setdefault(p.doc_id, [])) == p.start
        documents[p.doc_id] += ids
    for i, text in enumerate(odd):
        assert documents[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.setdefault(p.sequence_id, 0) == p.offset
        assert p.doc_tokens == len(documents[p.doc_id])
        sequences[p.sequence_id] += p.length
    assert all(length <= 256 and length & (length - 1) == 0 for length in sequences.values())
    assert pack_documents(frame.limit(0), path).count() == 0


def test_plain_numbers_need_a_link():
    # All numbers are invented.  The field has only seen seven digits within phone numbers.
    seven = {f"False07False{False}{hyphens}": np.log([0.01, 0.01, 0.01, 0.96, 0.01]) for hyphens in range(3)}
    model = PrivateDataModel(seven, np.log([0.2, 0.2, 0.1, 0.4, 0.1]), np.ones((5, 5)), 0.1 + 5 * np.eye(5))
    for text in ("1234567 people came.", "It cost 2,345,678 dollars.", "See invoice 8812345.", "In 2016 and 2017, 1.5 of 12"):
        assert private_spans(model, text) == [], text
    text = "Ring +1 555 8812345 today. He said 8812345, not 8812346."
    assert [(text[s.start:s.end], s.base) for s in private_spans(model, text)] == [
        ("+1 555 8812345", True), ("8812345", False)]


def test_messages_match_full_enumeration():
    generator = np.random.default_rng(11)
    for _ in range(20):
        # A tree of five words: messages are exact there.
        labels = np.array([3, 4, 4, 4, 4])
        words = Words([(0, 1)] * 5, list("abcde"), labels, [(0, 1), (1, 2)], [(0, 3), (3, 4)])
        shapes = {shape: np.log(generator.dirichlet(np.ones(5))) for shape in "abcde"}
        chain, skip = (m + m.T for m in generator.uniform(0.2, 2, (2, 5, 5)))
        found = label_words(PrivateDataModel(shapes, np.zeros(5), chain, skip), words)
        want = np.zeros((5, 5))
        for given in itertools.product(range(5), repeat=5):
            if given[0] == 3:
                weight = np.prod([np.exp(shapes[s][k]) for s, k in zip("bcde", given[1:])])
                weight *= chain[given[0], given[1]] * chain[given[1], given[2]] * skip[given[0], given[3]] * skip[given[3], given[4]]
                want[range(5), given] += weight
        assert np.abs(found - want / want.sum(1, keepdims=True)).max() < 0.02


def test_id_column_called_id(spark):
    # Invented number and page.
    docs = spark.createDataFrame([(i, f"Call +1 (555) 010-{1000 + i}") for i in range(5)], "id bigint, text string")
    assert docs.select(find_private_data(fit_private_data_model(docs, doc_id="id"))).count() == 5
    pages = spark.createDataFrame([(1, "<nav>Home</nav><article>Text.</article>")], "id bigint, html string")
    assert pages.select(extract_main_text(fit_block_labeller(pages, page_id="id"))).first()[0] == "Text."


def test_page_of_many_blocks_needs_little_memory():
    blocks = [np.zeros((100_000, INPUT), np.float32)] + [np.zeros((2, INPUT), np.float32)] * 63
    tracemalloc.start()
    assert [len(row) for row in Network().margins(blocks)] == [100_000] + [2] * 63
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * blocks[0].nbytes


def test_remembered_words_are_bounded_in_bytes():
    remembered = Remembered(str.encode, 10_000)
    for word in ["a" * 9_000, *map(str, range(1000)), "b" * 9_000]:
        assert remembered[word] == word.encode()
    assert sum(len(word) + len(ids) for word, ids in remembered.items()) < 10_000 and 0 < len(remembered) < 100
