"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_missing_and_repeated_ids_lose_no_text(spark, stage):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, c), (None, c), (3, d), (3, d)]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, None), (b, None), (c, 7), (d, 3)])
