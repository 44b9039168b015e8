"""Language identification: the family first, then closely related languages one against one."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table

# Families of widely written languages. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finno-ugric": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "pa", "ur"),
}
# Letter triples are counted in so many cells.
CELLS = 4096


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.frombuffer(bytes(map(str.isalpha, map(chr, range(0x110000)))), bool)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of a whole text's letter triples, or None for a text without letters.

    Whatever is no letter counts as one gap, so triples also tell how words begin and end.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[points]
    if not is_letter.any():
        return None
    points = np.where(is_letter, points, 0)
    points = np.concatenate([[0], points[np.append(True, (points[1:] | points[:-1]) != 0)], [0]]).astype(np.uint32)
    triples = (points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA6B + points[2:] * 0xC2B2AE35).astype(np.uint32) >> 20
    return np.sqrt(np.bincount(triples, minlength=CELLS) / len(triples)).astype(np.float32)


def fit_boundary(first: np.ndarray, second: np.ndarray, penalty: float = 1e-4, updates: int = 300) -> np.ndarray:
    """Weights and, last, the offset of a linear support vector machine: positive for ``first``, negative for ``second``.

    Least mean squared hinge loss by accelerated gradient steps; both sides weigh the same.
    """
    rows = np.concatenate([first, second])
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    side = np.repeat([1.0, -1.0], [len(first), len(second)]).astype(np.float32)
    share = np.repeat([0.5 / len(first), 0.5 / len(second)], [len(first), len(second)]).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(updates):  # squared rows sum to 2, so a step of 1/4 is safe
        short = np.maximum(1 - side * (rows @ ahead), 0)
        stepped = ahead + 0.25 * (2 * (share * side * short) @ rows - penalty * ahead)
        weights, ahead = stepped, stepped + k / (k + 3) * (stepped - weights)
    return weights


class Boundaries:
    """Support vector machines between every two of some classes."""

    def __init__(self, classes: list[str], weights: dict[tuple[str, str], np.ndarray]):
        self.classes = classes
        self.pairs = [(classes.index(a), classes.index(b)) for a, b in weights]
        self.weights = np.array(list(weights.values()), np.float32).reshape(len(weights), CELLS + 1)

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each profile that wins most duels (ties: by the larger margins), and how surely."""
        margins = profiles @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -9, 9)))
        wins = np.zeros((len(profiles), len(self.classes)))
        belief = np.zeros_like(wins)
        for (a, b), margin, p in zip(self.pairs, margins.T, sure.T):
            wins[:, a] += margin > 0
            wins[:, b] += margin <= 0
            belief[:, a] += p
            belief[:, b] += 1 - p
        duels = max(1, len(self.classes) - 1)
        best = np.argmax(wins + belief / (duels + 1), axis=1)
        if len(self.classes) == 1:
            return best, np.ones(len(profiles))
        return best, belief[np.arange(len(best)), best] / duels


def predict_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str,
    text_col: str,
    lang_col: str,
    families: dict[str, tuple[str, ...]] = FAMILIES,
    rows_per_language: int = 1_500,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, learned from the ``labelled`` texts.

    Texts are compared by their letter triples. Support vector machines, one
    for every two families, choose the family; others, one for every two
    languages of a family, choose the language. At most ``rows_per_language``
    labelled texts of each language, chosen by a hash of their ``id_col``, are
    used, and each machine is fitted in a task of its own. Labelled rows without
    id, letters or language teach nothing.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if nothing could be learned. Columns of ``docs`` with the names
    of the two new ones are replaced; an empty table gives an empty result.
    """
    family_of = {lang: family for family, langs in families.items() for lang in langs}
    # A level is the choice between families (named "") or between the languages of one family.
    boundaries = fit_levels(labelled, id_col, text_col, lang_col, family_of, rows_per_language)

    def choose(text: pd.Series) -> pd.DataFrame:
        found = [letter_profile(t) for t in text]
        at = np.array([i for i, p in enumerate(found) if p is not None], int)
        lang, score = np.full(len(text), "und", object), np.zeros(len(text))
        if len(at) and boundaries:
            profiles = np.stack([found[i] for i in at])
            top = boundaries[""]
            family, surely = top.decide(profiles)
            for k, name in enumerate(top.classes):
                inside = family == k
                if inside.any():
                    member, also = boundaries[name].decide(profiles[inside])
                    lang[at[inside]] = np.array(boundaries[name].classes, object)[member]
                    score[at[inside]] = surely[inside] * also
        return pd.DataFrame({"lang_pred": lang, "score": score})

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        parts = [choose(text.iloc[i : i + 512]) for i in range(0, len(text), 512)]
        return pd.concat(parts, ignore_index=True) if parts else choose(text)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict(F.col(text_col))).select(*kept, "_found.lang_pred", "_found.score")


def fit_levels(
    labelled: DataFrame, id_col: str, text_col: str, lang_col: str, family_of: dict[str, str], rows_per_language: int
) -> dict[str, Boundaries]:
    """The machines of every level, by its name."""
    @F.pandas_udf("binary")
    def profile(text: pd.Series) -> pd.Series:
        return text.map(lambda t: None if (p := letter_profile(t)) is None else p.astype(np.float16).tobytes())

    hashed = labelled.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text")
    )

    def first(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
        return rows.withColumn("_at", place).where(F.col("_at") <= rows_per_language).drop("_at")

    # The last hash that still counts is found without the texts; a second cut matters only where ids repeat.
    limits = stage_table(first(hashed.select("lang", "place")).groupBy("lang").agg(F.max("place").alias("limit")), "language-samples")
    chosen = first(
        hashed.join(F.broadcast(limits), "lang").where("place <= limit").select("lang", "place", profile("text").alias("profile"))
    )
    langs = sorted(r.lang for r in limits.select("lang").collect())
    members: dict[str, list[str]] = {}
    for lang in langs:
        members.setdefault(family_of.get(lang, f"only {lang}"), []).append(lang)
    levels = {"": sorted(members), **members}
    duels = [(level, a, b) for level, classes in levels.items() for a, b in combinations(classes, 2)]
    if not duels:
        return {level: Boundaries(classes, {}) for level, classes in levels.items()} if langs else {}

    def duels_of(lang: str) -> list[tuple[int, bool]]:
        """The duels a language has a part in, itself or through its family, and whether it is on the first side."""
        names = {lang, next(f for f, m in members.items() if lang in m)}
        return [(k, a in names) for k, (level, a, b) in enumerate(duels) if (a in names) != (b in names)]

    parts = labelled.sparkSession.createDataFrame(
        [(lang, k, first) for lang in langs for k, first in duels_of(lang)], "lang string, duel int, first boolean"
    )

    def fit(texts: pa.Table) -> pa.Table:
        found = list(zip(texts["first"].to_pylist(), texts["profile"].to_pylist()))
        sides = [[np.frombuffer(p, np.float16).astype(np.float32) for at, p in found if at is side] for side in (True, False)]
        if all(sides):
            weights = fit_boundary(*map(np.stack, sides))
        else:  # only one side has letters, so it always wins
            weights = np.append(np.zeros(CELLS, np.float32), np.float32(bool(sides[0]) - bool(sides[1])))
        return pa.table({"duel": pa.array(texts["duel"].to_numpy()[:1]), "weights": pa.array([weights], pa.list_(pa.float32()))})

    fitted = (
        chosen.where("profile is not null")
        .join(F.broadcast(parts), "lang")
        .select("duel", "first", "profile")
        .groupBy("duel")
        .applyInArrow(fit, "duel int, weights array<float>")
    )
    by_duel = dict.fromkeys(range(len(duels)), np.zeros(CELLS + 1, np.float32))
    by_duel |= {r.duel: np.array(r.weights, np.float32) for r in fitted.collect()}
    return {
        level: Boundaries(classes, {(a, b): by_duel[k] for k, (at, a, b) in enumerate(duels) if at == level})
        for level, classes in levels.items()
    }
