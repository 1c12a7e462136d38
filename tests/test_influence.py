"""Influence of score terms and exposure of titles, recounted in Python from scores and answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shopsift.operators import features as FE
from shopsift.operators import scoring as SC
from shopsift.operators import snapshots as SN
from shopsift.plans import publishing, rankings
from shopsift.sources.tables import category_requests, listing_cards


def test_term_influence(spark, odd):
    scored = SC.with_scores(FE.card_features(SN.snapshot_rows(listing_cards(spark, odd))), keep_weights=True)
    rows = scored.select("snapshot_file", "category", "score", SC.profile_score("w_cpu").alias("other")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.snapshot_file, r.category].append((r.score, r.other))
    want = {}
    for key, pairs in groups.items():
        top = [{i for i, p in enumerate(pairs) if p[c] is not None and sum(q[c] is not None and q[c] > p[c] for q in pairs) < 10} for c in (0, 1)]
        want[key] = (len(top[0]), len(top[0] & top[1]))
    found = rankings.score_term_influence(spark, odd).collect()
    assert len(found) == 7 * len(want)
    assert {(r.snapshot_file, r.category): (r.n_top, r.n_kept) for r in found if r.term == "cpu"} == want


def test_title_exposure(spark, odd):
    sessions = {r.request_id: r.session_id for r in category_requests(spark, odd).collect()}
    answers = publishing.serve_category_requests(spark, odd).withColumn("day", F.date_format("requested_ts", "yyyy-MM-dd")).collect()
    shown, answered = defaultdict(set), defaultdict(set)
    for r in answers:
        answered[r.day, r.category].add(r.request_id)
        if r.name is not None:
            shown[r.day, r.category, r.name].add(r.request_id)
    want = {k: (len(v), len({sessions[i] for i in v} - {None}), len(v) / len(answered[k[:2]])) for k, v in shown.items()}
    found = publishing.title_exposure_daily(spark, odd).collect()
    assert {(str(r.request_date), r.category, r.name): (r.n_requests, r.n_sessions, r.share) for r in found} == want
