"""Every corpus job on the given tables, against plain statements of what its columns mean."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import jobs
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def table(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(number, divisor):
    return zlib.crc32(str(number).encode()) % divisor


def smallest_reachable(ids, linked):
    """The smallest id that links lead to, for each id."""
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


@SCALES
def test_contamination(spark, scale):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in table(spark, scale, "benchmark"):
        words = word.findall(lower(item.text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item.item_id)
    sizes, want = {len(window) for window in windows}, {}
    for doc in table(spark, scale, "documents"):
        words, hit, items = word.findall(lower(doc.text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    items |= found
        want[doc.doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(map(str, items)))),
                            len(hit) > 0 and 20 * len(hit) >= len(words))
    got = jobs.run_contamination(spark, data_dir(scale)).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in got} == want and len(got) == len(want)


@SCALES
def test_linked_vectors(spark, scale):
    rows = table(spark, scale, "embeddings")
    groups, pairs = defaultdict(list), []
    for row in rows:
        if row.label is not None and row.embedding and None not in row.embedding and np.isfinite(row.embedding).all() and any(row.embedding):
            values = np.array(row.embedding, float)
            groups[row.label, len(values)].append((row.vec_id, values / np.linalg.norm(values)))
    for members in groups.values():
        matrix = np.array([vector for _, vector in members])
        pairs += [(members[i][0], members[j][0]) for i, j in np.argwhere(np.triu(matrix @ matrix.T >= 0.98, 1))]
    links = defaultdict(int)
    for pair in pairs:
        for end in pair:
            links[end] += 1
    label = smallest_reachable([row.vec_id for row in rows], pairs)
    got = jobs.run_linked_vectors(spark, data_dir(scale)).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
        (v, links[v], label[v], v == label[v]) for v in label} and len(got) == len(rows)


@SCALES
def test_simhash_groups(spark, scale):
    prints = {}
    for doc in table(spark, scale, "documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(doc.text))
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2) if words else 0)], np.uint64)
        prints[doc.doc_id] = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    ids = sorted(prints)
    label = smallest_reachable(ids, [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3])
    got = jobs.run_simhash_groups(spark, data_dir(scale)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", label[i]) for i in ids}


@SCALES
def test_url_verdicts(spark, scale):
    for row, page in zip(jobs.run_url_verdicts(spark, data_dir(scale)).orderBy("page_id").collect(),
                         sorted(table(spark, scale, "pages"), key=lambda p: p.page_id), strict=True):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        fitting = [(len(rule), rule, verdict) for verdict, rule in jobs.URL_RULES for name, slash, rest in [rule.partition("/")]
                   if ("." + host).endswith("." + name) and path.startswith(slash + rest if rest else "")]
        assert (row.page_id, row.host, row.path) == (page.page_id, host, path)
        if fitting:
            assert (row.rule, row.verdict) == max(fitting)[1:]
        else:
            assert row.rule is None and row.verdict in ("allow", "block")


@SCALES
def test_language_id(spark, scale):
    docs = {doc.doc_id: doc for doc in table(spark, scale, "documents")}
    got = jobs.run_language_id(spark, data_dir(scale)).collect()
    learned = {doc.lang for doc in docs.values() if doc.lang is not None and remainder(doc.doc_id, 4) != 2}
    right = [row.lang_pred == docs[row.doc_id].lang for row in got if row.held_out and docs[row.doc_id].lang and row.lang_pred != "und"]
    assert {row.doc_id for row in got} == docs.keys() and np.mean(right) > 0.9
    for row in got:
        text = docs[row.doc_id].text or ""
        assert row.held_out == (remainder(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        assert row.lang_pred in learned if any(map(str.isalpha, text)) else row.lang_pred == "und"


@pytest.mark.parametrize("job, divisor, left_out, label", [
    (jobs.run_quality_scores, 5, 0, "quality"), (jobs.run_toxicity_scores, 4, 2, "toxic")])
def test_learned_scores(spark, mid_dir, odd_dir, job, divisor, left_out, label):
    labels = {row.doc_id: row[label] for row in table(spark, "sf0.01", "labels")}
    for folder in (mid_dir, odd_dir):
        got = job(spark, folder).collect()
        for row in got:
            assert row.held_out == (remainder(row.doc_id, divisor) == left_out)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        if folder == mid_dir:
            held = [row.predicted == labels[row.doc_id] for row in got if row.held_out and labels.get(row.doc_id) is not None]
            assert np.mean(held) > 0.9


@SCALES
def test_packed_sequences(spark, scale):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.run_packed_sequences(spark, data_dir(scale)).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    docs = table(spark, scale, "documents")
    assert pieces.keys() == {doc.doc_id for doc in docs}
    for doc in docs:
        ids, place = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2], 0
        for row in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            part = np.array(ids[row.start:row.start + row.length], "<u4")
            assert (row.start, row.doc_tokens, row.ids_crc32) == (place, len(ids), zlib.crc32(part.tobytes()))
            place += row.length
        assert place == len(ids)
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 4096


def digest(found, kinds):
    return sha(",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(found)))


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


ASSIGNED = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(only_digits(m[0])) <= 15)}
SECRET = {"assign": (ASSIGNED, lambda m: len(m[2]) >= 8), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
          "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32)}


@SCALES
@pytest.mark.parametrize("job, patterns", [(jobs.run_private_data, PERSONAL), (jobs.run_secrets, SECRET)])
def test_spans(spark, scale, job, patterns):
    docs, kinds = {doc.doc_id: doc.text or "" for doc in table(spark, scale, "documents")}, list(patterns)
    got = job(spark, data_dir(scale)).collect()
    assert {row.doc_id for row in got} == docs.keys()
    for row in got:
        found = [(m.start(), i, m.end()) for i, (pattern, fits) in enumerate(patterns.values())
                 for m in re.finditer(pattern, docs[row.doc_id]) if fits(m)]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(f[1] == i for f in found) for i in range(len(kinds))]
        assert row.base_sha256 == digest(found, kinds)
        assert {f"{kinds[kind]}:{start}:{end}" for start, kind, end in found} <= set(row.spans.split(","))


@SCALES
def test_page_texts(spark, scale):
    pages = {page.page_id: page for page in table(spark, scale, "pages")}
    got = jobs.run_page_texts(spark, data_dir(scale)).collect()
    assert {(row.page_id, row.url) for row in got} == {(page.page_id, page.url) for page in pages.values()}
    for row in got:
        assert row.n_chars == len(row.text) and "<script" not in row.text
        assert all(block == " ".join(block.split()) != "" for block in row.text.split("\n\n")) or row.text == ""


@SCALES
def test_infill_examples(spark, scale):
    rows = {row.doc_id: tuple(row)[1:] for row in jobs.run_infill_examples(spark, data_dir(scale)).collect()}
    docs = table(spark, scale, "documents")
    assert len(rows) == len(docs)
    for doc in docs:
        text = doc.text or ""
        lines, key = re.findall(r"[^\n]*\n|[^\n]+", text), sha(f"7:{doc.doc_id}")
        first, second, _, order = (int(key[i:i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        if not text or re.search("<[PSM]>", text):
            want = ("plain", None, None, sha(text))
        elif order % 100 < 50:
            want = ("spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            want = ("psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert rows[doc.doc_id] == (len(lines), *want, sha(text))
