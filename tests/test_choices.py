"""Dominance against a comparison of all pairs, on stock cards and on points made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopsift.operators import dominance as D
from shopsift.plans import choices
from shopsift.sources.tables import stock_cards
from shopsift.sources.workspace import materialize


def beats(a, b):
    low = lambda v: float("-inf") if v is None else v
    pairs = [(low(x), low(y)) for x, y in zip(a, b, strict=True)]
    return all(x >= y for x, y in pairs) and any(x > y for x, y in pairs)


@pytest.mark.parametrize(("block", "k"), [(4096, 1), (7, 1), (7, 4)])
def test_rarely_beaten_points_match_all_pairs(spark, monkeypatch, block, k):
    monkeypatch.setattr(D, "BLOCK", block)
    rng = random.Random(block + k)
    rows = [(g, *[rng.choice([None, 0, 1, 2, 5]) for _ in range(4)]) for g in [0] * 150 + [1] * 9 + [2]]
    rows += rows[:30]
    df = spark.createDataFrame(rows, "day int, a int, b int, c int, d int").repartition(5)
    found = D.rarely_beaten(df, "day", D.point(["a", "b", "c", "d"]), k).collect()
    want = {}
    for g, *p in rows:
        beaten = sum(1 for h, *q in rows if h == g and beats(q, p))
        if beaten < k:
            want[g, tuple(float("-inf") if v is None else float(v) for v in p)] = (rows.count((g, *p)), beaten)
    assert {(r.day, tuple(r.point)): (r.copies, r.beaten) for r in found} == want
    assert len(found) == len(want)


def test_undominated_cards_match_all_pairs(spark, odd):
    names = ["disk_gb", "ram_gb", "screen_in", "cpu_tier", "gpu_score", "condition_factor"]
    rows = choices.priced_cards(stock_cards(spark, odd)).collect()
    days = {}
    for r in rows:
        days.setdefault(r.snapshot_date, set()).add((-r.current_price, *[r[n] for n in names]))
    want = sorted(r.card_id for r in rows if not any(beats(q, (-r.current_price, *[r[n] for n in names])) for q in days[r.snapshot_date]))
    found = choices.undominated_listings(spark, odd)
    assert found.columns == ["snapshot_date", "card_id", "name", "current_price", *names]
    assert sorted(r.card_id for r in found.collect()) == want
    assert len(days) <= len(want) < len(rows)


def test_one_index_answers_any_weights(spark, odd):
    index = materialize(choices.choice_index(spark, odd, 5))
    cards = choices.priced_cards(stock_cards(spark, odd)).withColumn("point", choices.comparison())
    for weights in ({"current_price": 1.0}, {"current_price": 0.2, "ram_gb": 3.0, "disk_gb": 0.01}, choices.EVEN_WEIGHTS):
        score = sum((F.col(n) * float(w) / (-1e6 if n == "current_price" else 1) for n, w in weights.items()), F.lit(0.0))
        best = cards.groupBy("snapshot_date", "point").agg(F.max(score).alias("score")).where("score is not null")
        want = {}
        for r in best.collect():
            want.setdefault(r.snapshot_date, []).append(round(r.score, 6))
        found = {}
        for r in choices.picks_for_weights(spark, odd, weights, 5, index).where("score > double('-infinity')").orderBy("rank").collect():
            found.setdefault(r.snapshot_date, []).append(round(r.score, 6))
        assert found == {d: sorted(s, reverse=True)[:5] for d, s in want.items()}
    with pytest.raises(ValueError, match="0 or more"):
        choices.picks_for_weights(spark, odd, {"ram_gb": -1.0}, 5, index)
