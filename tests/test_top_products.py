"""Top inner products against a plain ranking of all pairs, and how many pairs they look at."""

import numpy as np
import pytest

from tessera.ml import top_products as TP

FACTORS = "id int, features array<float>"


def frame(spark, ids, vectors):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)], FACTORS)


def ranked(user_ids, users, item_ids, items, k):
    """Every pair scored in single precision, largest first, then by item id."""
    rows = set()
    for user_id, user in zip(user_ids, users.astype(np.float32)):
        scores = np.zeros(len(items), np.float32)
        for x, column in zip(user, items.astype(np.float32).T):
            scores += x * column
        order = np.lexsort((item_ids, -scores))[:k]
        rows |= {(int(user_id), rank, int(item_ids[i]), float(scores[i])) for rank, i in enumerate(order, 1)}
    return rows


@pytest.mark.parametrize("n_items", [4, 3000])
@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_equals_ranking_of_all_pairs(spark, monkeypatch, n_items, spread):
    monkeypatch.setattr(TP, "BLOCK", 64)  # several blocks and directions
    monkeypatch.setattr(TP, "LONGEST", 50)
    random = np.random.default_rng(n_items)
    users, items = random.normal(size=(700, 6)), random.normal(size=(n_items, 6))
    items *= np.exp(spread * random.normal(size=(n_items, 1))) / np.linalg.norm(items, axis=1, keepdims=True)
    user_ids, item_ids = random.permutation(700) - 20, random.permutation(n_items) * 3
    got = TP.top_products(frame(spark, user_ids, users), frame(spark, item_ids, items), 10).collect()
    assert len(got) == 700 * min(10, n_items)
    assert {tuple(row) for row in got} == ranked(user_ids, users, item_ids, items, 10)


def test_ties_at_the_last_rank_go_to_the_smaller_id(spark):
    """Forty equal items, and a user without any preference."""
    items = np.concatenate([np.tile([2.0, 1.0], (40, 1)), [[1.0, 0.5], [-1.0, 3.0]]])
    item_ids = np.arange(42)[::-1]
    users = np.array([[1.0, 0.0], [0.0, 0.0], [-1.0, -1.0]])
    got = TP.top_products(frame(spark, range(3), users), frame(spark, item_ids, items), 10).collect()
    assert {tuple(row) for row in got} == ranked(range(3), users, item_ids, items, 10)


def test_a_block_gets_few_of_the_items(spark, monkeypatch):
    """Scoring every pair would take all items to all blocks."""
    seen, send = [], TP._wanted
    monkeypatch.setattr(TP, "_wanted", lambda *bounds: seen.append(bounds) or send(*bounds))
    random = np.random.default_rng(1)
    items = frame(spark, range(5000), random.normal(size=(5000, 4)) * np.exp(0.5 * random.normal(size=(5000, 1))))
    TP.top_products(frame(spark, range(5000), random.normal(size=(5000, 4))), items, 10)
    sent = [len(ids) // 4 for batch in send(*seen[0])(iter(items.toArrow().to_batches()))
            for ids in batch["items"].to_pylist()]
    assert 0 < sum(sent) < 0.2 * 5000 * len(seen[0][0])
