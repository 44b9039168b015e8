"""Mixing a corpus to target shares of domains that are only known for some of its documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table
from wrenchworks.llm.terms import descend, labelled_features, score, text_features

# Posteriors are rounded to this many steps, so that documents alike in them are summed before fitting.
STEPS = 200


def mix_domains(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str,
    text_col: str,
    domain_col: str,
    targets: dict[str, float],
    labelled_rows: int = 16_000,
    least_rate: float = 0.0,
) -> DataFrame:
    """Give every document the rate at which it enters a mix with the ``targets`` shares of tokens.

    ``labelled`` holds ``id_col`` and ``domain_col`` for some documents. A
    classifier fitted on at most ``labelled_rows`` of them predicts how much of
    each domain a document belongs to. A document that belongs to domains with
    target 0 by more than half gets rate 0. For the others, projected gradient
    descent finds rates of at least ``least_rate`` whose expected token totals
    by wanted domain come closest to the targets by relative error.

    With the default the mix is as long as the wanted documents are together:
    common domains are thinned and rare ones repeated. With a ``least_rate`` of
    1 no wanted document is lost; then the mix grows until the most common
    domain has its share.

    Returns the columns of ``docs`` with ``domains`` (the membership by domain),
    ``tokens`` (words), ``rate``, ``copies``, a whole number with the rate as
    its mean that depends on the id alone, and ``reached``, the expected shares
    of the whole mix, the same in every row, to hold against the targets.
    Columns of ``docs`` with these names are replaced. A null text has no
    tokens; an empty table gives an empty result.
    """
    names = sorted(targets)
    numbered = labelled.where(F.col(domain_col).isin(names)).select(
        id_col, (F.array_position(F.array(*map(F.lit, names)), F.col(domain_col)) - 1).cast("int").alias("domain")
    )
    texts, labels = labelled_features(docs, numbered, id_col, text_col, "domain", labelled_rows)
    prior = np.log(np.bincount(labels, minlength=len(names)) + 0.5)

    def gradient(some: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return softmax(scores + prior) - np.eye(len(names))[labels[some]]

    weights = descend(texts, labels, len(names), gradient)

    @F.pandas_udf("domains array<int>, tokens long")
    def describe(text: pd.Series) -> pd.DataFrame:
        likely = np.array([score(weights, text_features(t)) for t in text]).reshape(-1, len(names))
        rounded = np.rint(softmax(likely + prior) * STEPS).astype(np.int32)
        return pd.DataFrame({"domains": list(rounded), "tokens": [len((t or "").split()) for t in text]})

    # Written once, so that every text is scored once, for the totals and for the result.
    kept = [c for c in docs.columns if c not in ("domains", "tokens", "rate", "copies", "reached") or c in (id_col, text_col)]
    described = stage_table(docs.select(*kept, describe(F.col(text_col)).alias("_found")), "described-documents")
    alike = described.groupBy(F.col("_found.domains").alias("domains")).agg(F.sum("_found.tokens").alias("tokens"))
    shares = np.array([targets[n] for n in names])
    steps, totals = fit_rates(stage_table(alike, "domain-totals"), shares, least_rate)
    reached = dict(zip((n for n in names if targets[n] > 0), (totals / max(totals.sum(), 1)).tolist()))

    @F.pandas_udf("double")
    def rate(domains: pd.Series) -> pd.Series:
        if not len(domains):
            return pd.Series([], dtype=float)
        return pd.Series(rates(*among_wanted(np.stack(domains.to_numpy()) / STEPS, shares > 0), steps, least_rate))

    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / F.lit(1 << 20)
    members: list[Column] = [x for i, n in enumerate(names) for x in (F.lit(n), F.col("_found.domains")[i] / STEPS)]
    return (
        described.withColumn("domains", F.create_map(*members))
        .withColumn("tokens", F.col("_found.tokens"))
        .withColumn("rate", rate("_found.domains"))
        .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
        .withColumn("reached", F.create_map(*(F.lit(x) for pair in reached.items() for x in pair)))
        .drop("_found")
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, initial=-np.inf, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def among_wanted(domains: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Memberships by wanted domain, with sum 1, and whether at most half of the document belongs to the others."""
    inside = domains[:, wanted]
    whole = np.maximum(inside.sum(axis=1, keepdims=True), 1 / STEPS)
    return inside / whole, domains[:, ~wanted].sum(axis=1) <= 0.5


def rates(domains: np.ndarray, kept: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the given gradient steps from 1, each projected back to at least ``least``; 0 if not ``kept``."""
    rate = np.ones(len(domains))
    for step in steps:
        rate = np.maximum(rate - domains @ step, least)
    return rate * kept


def fit_rates(
    alike: DataFrame, shares: np.ndarray, least: float, rounds: int = 40, close: float = 0.002
) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradient steps by domain whose :func:`rates` bring the token totals of ``alike`` to the target shares, and those totals.

    Steps and totals are by wanted domain, those with a share above 0.

    Only the totals by domain pass through the driver. A document's rate
    follows from its domains and the steps so far, so no state is kept.
    """
    wanted = shares > 0
    shares = shares[wanted]

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shares))
            for b in batches:
                if b.num_rows:
                    domains, kept = among_wanted(b["domains"].flatten().to_numpy().reshape(b.num_rows, -1) / STEPS, wanted)
                    total += (b["tokens"].to_numpy() * rates(domains, kept, steps, least)) @ domains
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "total"])

        found = np.zeros(len(shares))
        for at, total in alike.mapInArrow(add_up, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
            found[at] = total
        return found

    there = now = totals([])
    if not there.sum():
        return [], there
    # The length of the mix; where nothing may be thinned, a little more than the most common domain asks for.
    size = there.sum() if least < 1 else 1.01 * (there / shares).max()
    scale = np.maximum(there, 1e-3 * there.sum())
    steps: list[np.ndarray] = []
    while len(steps) < rounds and (np.abs(now - size * shares) / scale).max() > close:
        steps.append((now - size * shares) / scale)
        now = totals(steps)
    return steps, now
