import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm.language_model import score_texts, spelling_grams, tokens
from tagpulse.llm.pitman_yor import WEIGHED, Hierarchy, draw_tables, root_probabilities

from .rows import ODD_TEXTS, frame, prose


def test_counts_match_a_plain_reading_and_held_out_text_is_likelier_than_under_the_base(spark):
    texts = [*ODD_TEXTS, *(prose(i, 150) for i in range(90))]
    held_out = {i for i in range(len(texts)) if i % 5 == 0}
    rows = score_texts(frame(spark, texts), F.col("doc_id") % 5 == 0).collect()
    split = [tokens(text or "") for text in texts]
    count = Counter(word for i, words in enumerate(split) if i not in held_out for word in words)
    total = sum(count.values())
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        words = split[row.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score <= 1e-9
    tested = [row for row in rows if row.doc_id in held_out]
    assert sum(row.score for row in tested) > sum(row.base_score for row in tested)


def test_word_order_counts_and_pairs_are_counted_over_all_chunks(spark):
    texts = ["red cat sat", "red cat ran", "blue dog sat", "blue dog", "red cat sat", "cat red sat", "red new cat"]
    docs = frame(spark, texts)
    apart, together = ({row.doc_id: row.score for row in score_texts(
        docs.repartitionByRange(n, "doc_id"), F.col("doc_id") >= 4).collect()} for n in (3, 1))
    assert together[4] > together[5] + 1
    assert together[4] == pytest.approx(together[0])
    assert apart == pytest.approx(together)


def test_nothing_to_learn_from(spark):
    docs = frame(spark, ["a b", None])
    assert [(row.n_known, row.score) for row in score_texts(docs, F.lit(True)).collect()] == [(0, 0.0), (0, 0.0)]
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_every_context_shares_out_a_probability_of_one():
    grams, _ = spelling_grams([b"then", b"than", b"the", b"hen", b"ten"] * 4, order=3)
    seen, counts = np.unique(grams, return_counts=True)
    context = np.uint64(ord("t") << 16 | ord("h") << 8)
    asked = np.unique(np.concatenate([seen, context | np.arange(256, dtype=np.uint64)]))
    asked = asked[(asked >> np.uint64(8)) & np.uint64(255) == ord("h")]
    n = np.array([dict(zip(seen.tolist(), counts.tolist())).get(gram, 0) for gram in asked.tolist()])
    root = root_probabilities(np.bincount((seen & np.uint64(255)).astype(np.int64), minlength=256))
    assert root.sum() == pytest.approx(1)
    found, _ = Hierarchy(asked, n, 3, root, 1).sample()
    assert found[asked >> np.uint64(8) == context >> np.uint64(8)].sum() == pytest.approx(1)


@pytest.mark.parametrize("customers", [1, 2, 3, 7, WEIGHED, WEIGHED + 1])
@pytest.mark.parametrize("opening", [0.2, 3.0, 40.0])
def test_tables_follow_the_weights_of_all_ways_to_seat_the_customers(customers, opening):
    discount, draws = 0.6, 20_000
    ways = [1.0]  # by number of tables; scaled, as only ratios count
    for n in range(customers):
        more = [0.0] * (n + 2)
        for tables, weight in enumerate(ways):
            more[tables + 1] += weight * opening
            more[tables] += weight * (n - discount * tables)
        ways = [weight / sum(more) for weight in more]
    mean = sum(tables * weight for tables, weight in enumerate(ways))
    found = draw_tables(np.full(draws, customers), np.full(draws, opening), discount,
                        np.random.default_rng(5).random((1, draws)))
    assert found.min() >= 1 and found.max() <= customers
    assert found.mean() == pytest.approx(mean, rel=0.05)


def test_a_word_seen_more_often_after_the_same_words_is_likelier_after_a_new_one(spark):
    """Its pairs have more customers, so more tables, each of which sends one to the restaurant of words."""
    texts = [f"k{k} {word}" for k in range(10) for word, times in (("b", 100), ("c", 3)) for _ in range(times)]
    rows = score_texts(frame(spark, [*texts, "new b", "new c"]), F.col("doc_id") >= len(texts)).collect()
    often, seldom = (row.score for row in sorted(rows, key=lambda row: row.doc_id)[-2:])
    assert often > seldom + 0.05


def test_the_words_that_may_follow_share_out_a_probability_of_one(spark):
    texts = ["a b a a b", "b b a", "a", "", "b a b", "a b"] * 5
    words = ["", "a", "b", "new"]
    asked = ["", *words[1:], *(f"{u} {w}" for u in words[1:] for w in words[1:])]
    rows = score_texts(frame(spark, [*texts, *asked]), F.col("doc_id") >= len(texts)).collect()
    p = {asked[row.doc_id - len(texts)]: 10 ** row.score for row in rows if row.doc_id >= len(texts)}
    # The matrix of P(w | u), but for a scale of each word that leaves its eigenvalues: rows that sum to 1 have 1 as the largest.
    steps = [[p[u] if not w else 1.0 if not u else p[f"{u} {w}"] / p[w] for w in words] for u in words]
    steps[0][0] = p[""]
    assert max(abs(np.linalg.eigvals(np.array(steps)))) == pytest.approx(1, abs=1e-5)
