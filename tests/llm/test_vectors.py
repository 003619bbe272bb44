"""Exact search and the recurrent model against plain arithmetic."""

import numpy as np

from costgrid.llm.gated_model import GatedModel
from costgrid.llm.topk import top_matches


def test_top_matches_equal_all_scores(spark):
    random = np.random.default_rng(3)
    vectors = [(i, random.normal(0, 0.2, 40).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (401, [0.1, None]), (402, [float("nan")] * 40), (403, [float("inf")] * 40), (404, [3.0]), (405, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = top_matches(table, table.where("vec_id % 50 = 0"), candidate_rows=64, query_rows=3).collect()
    whole = {i: np.zeros(40, int) for i, v in [*vectors, *odd[4:]]}
    for i, v in [*vectors, *odd[4:]]:
        whole[i][:len(v)] = np.floor(256 * np.array(v, np.float32).astype(float))
    expected = set()
    for q in range(0, 340, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_matches(table.limit(0), table.limit(0)).count() == 0


def test_chances_add_up_and_training_helps():
    text = np.tile([1, 2, 3, 4, 5, 6, 7, 0], 8000)
    model = GatedModel(np.bincount(text), 0)
    after = [model.log_likelihoods([np.array([1, w])])[0] - model.log_likelihoods([np.array([1])])[0] for w in range(9)]
    assert abs(np.exp(after).sum() - 1) < 1e-3
    documents = [np.array([1, 2, 3, 4, 5, 6, 7, 0])] * 3
    before = model.log_likelihoods(documents).sum()
    assert model.train(text).log_likelihoods(documents).sum() > before / 2


def test_state_crosses_windows():
    random = np.random.default_rng(1)
    model = GatedModel(np.arange(50, 0, -1), 5)
    model.load(model.vector() + random.normal(0, 0.3, len(model.vector())))
    document = random.integers(0, 51, 300)
    state, before, total = np.zeros((1, model.hidden), np.float32), np.array([0]), 0.0
    for word in document:
        state = model._step(before, state)[0]
        before = np.array([word])
        total += model._log_likelihood(state, before)[0]
    together = model.log_likelihoods([document[:5], document, document[:70]])
    assert abs(together[1] - total) < 1e-2 * abs(total)
