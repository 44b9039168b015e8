"""Personal data in texts: clear matches by format, further candidates by boosted trees."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wrenchworks.llm.number_examples import CARD_WORDS, OTHER_WORDS, PHONE_WORDS, UNITS, make_examples
from wrenchworks.llm.spans import find_spans, per_document
from wrenchworks.llm.staging import stage_table

BASE = ["email", "ip", "card", "phone"]

# Runs are matched whole and from their start on, which keeps the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Generators of further candidates; they overlap each other and the matches above.
    "run": r"(?<![0-9])[0-9]{12,19}(?![0-9])",
    "fours": r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])",
    "dialled": r"(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|(?<![0-9])[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}

# What a generator's candidates are, if they are personal data.
PROPOSES = {"run": "card", "fours": "card", "dialled": "phone"}

# The first digits of the large card issuers, and area codes and exchanges as they are given out.
ISSUED = r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"
DIALLABLE = r"[2-9][0-9]{2}\)?[\x20.-]?[2-9][0-9]{2}[\x20.-][0-9]{4}$"

FEATURES = ["generator", "digits", "luhn", "known_start", "style", "named", "unit", "beside_left", "beside_right", "left", "right"]


def find_personal_data(docs: DataFrame, id_col: str, text_col: str, precision: float = 0.95) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    Matches of the four formats that pass their checks are always reported. A
    format's match can swallow two numbers that stand side by side, and then
    fails for having too many digits; and phone numbers without a country code
    look like other numbers. So narrower patterns propose overlapping
    candidates, and gradient-boosted trees judge them by their format and by
    what stands beside them: words such as "card" or "order", units, or further
    numbers. Accepted candidates that overlap no reported match are added.

    The trees learn from example sentences made in code, whose truth is known,
    and never from ``docs``. The threshold is the lowest score with at least
    ``precision`` on examples kept out of the fit. So a text has the same
    findings whatever else is in the table.

    Returns a row per input row: ``id_col``, the numbers ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` of format matches, ``base_sha256`` and
    ``spans``. A null text counts as empty. Other columns of ``docs`` are not
    read.
    """
    found = stage_table(_described(find_spans(docs, id_col, text_col, "[0-9@]", PATTERNS)), "personal-data")
    reported = found.where("is_base").unionByName(_judged(found, precision), allowMissingColumns=True)
    everyone = found.groupBy("row", "id").agg(F.lit(None).cast("string").alias("kind"))
    spans = reported.select("row", "id", "kind", "start", "end", "is_base")
    return per_document(spans.unionByName(everyone, allowMissingColumns=True), id_col, BASE)


def _described(spans: DataFrame) -> DataFrame:
    """Spans with ``is_base``, whether they are reported by their format alone, and the features of candidates."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    dialled = F.col("kind") == "dialled"
    has_check_digit = F.when(n.between(12, 19), luhn(digits)).otherwise(False)
    passes = (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))
        .when(F.col("kind") == "card", has_check_digit)
        .when(F.col("kind") == "phone", n.between(9, 15))
        .otherwise(False)
    )
    mine, theirs = (F.when(dialled, F.lit(words_before(a))).otherwise(F.lit(words_before(b))) for a, b in ((PHONE_WORDS, CARD_WORDS), (CARD_WORDS, PHONE_WORDS)))
    features = {
        "generator": F.coalesce(*(F.when(F.col("kind") == k, i) for i, k in enumerate(PROPOSES))),
        "digits": F.least(n, F.lit(20)),
        "luhn": ~dialled & has_check_digit,
        "known_start": F.when(dialled, F.col("value").rlike(DIALLABLE)).otherwise(F.col("value").rlike(ISSUED)),
        "style": F.when(F.col("value").contains("("), 3).when(F.col("value").rlike("[.-]"), 2).when(F.col("value").contains(" "), 1).otherwise(0),
        "named": F.when(F.col("before").rlike(words_before(OTHER_WORDS)), 2).when(F.regexp_like("before", mine), 1).when(F.regexp_like("before", theirs), 3).otherwise(0),
        "unit": F.col("after").rlike(r"^\x20?(?:" + "|".join(UNITS) + r")(?!\p{L})"),
        # 0 no number beside it, 1 one that is joined to it, 2 one after a space.
        "beside_left": F.when(F.col("before").rlike(r"[0-9][./-]$"), 1).when(F.col("before").rlike(r"[0-9]\x20$"), 2).otherwise(0),
        "beside_right": F.when(F.col("after").rlike(r"^[./-][0-9]"), 1).when(F.col("after").rlike(r"^\x20[(0-9]"), 2).otherwise(0),
        "left": character_class(F.right("before", F.lit(1))),
        "right": character_class(F.left("after", F.lit(1))),
    }
    return spans.select(
        "row",
        "id",
        F.when(F.col("value").isNotNull(), F.col("kind")).alias("kind"),
        "start",
        "end",
        F.coalesce(passes, F.lit(False)).alias("is_base"),
        *(c.cast("double").alias(name) for name, c in features.items()),
    )


def words_before(words: list[str]) -> str:
    """Pattern for a text that ends with one of ``words``, in either case, and up to two other characters."""
    return r"(?iu)(?<!\p{L})(?:" + "|".join(w.rstrip(".") for w in words) + r")[^\p{L}0-9]{1,2}$"


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def character_class(c: Column) -> Column:
    """0 none, 1 white space, 2 digit, 3 letter, 4 other."""
    return (
        F.when(c.isNull() | (c == ""), 0.0).when(c.rlike(r"\s"), 1.0).when(c.rlike("[0-9]"), 2.0).when(c.rlike(r"\p{L}"), 3.0)
    ).otherwise(4.0)


def _judged(found: DataFrame, precision: float) -> DataFrame:
    """Candidates that the trees accept and that overlap no reported match and no accepted candidate before them."""
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(1, Window.unboundedFollowing)
    base = F.col("is_base")
    same = F.max(base).over(Window.partitionBy("row", "start", "end"))
    taken = (F.max(F.when(base, F.col("end"))).over(before) > F.col("start")) | (F.min(F.when(base, F.col("start"))).over(after) < F.col("end"))
    candidates = (
        found.where("kind is not null")
        .withColumn("free", ~same & ~F.coalesce(taken, F.lit(False)))
        .where("free and generator is not null")
    )
    judge, threshold = _fit(found.sparkSession, precision)
    kind = F.element_at(F.array(*map(F.lit, PROPOSES.values())), (F.col("generator") + 1).cast("int"))
    return (
        judge(candidates)
        .where(F.col("score") >= threshold)
        .withColumn("reach", F.max("end").over(before))
        .where("reach is null or reach <= start")
        .withColumn("kind", kind)
    )


def _fit(spark: SparkSession, precision: float, examples: int = 6_000) -> tuple[Callable[[DataFrame], DataFrame], float]:
    """A function that adds a ``score`` to candidates, and the score from which on they are right often enough."""
    made = [(i, *example) for i, example in enumerate(make_examples(examples))]
    texts = spark.createDataFrame(made, "example long, text string, at long, to long, right_one boolean").coalesce(1)
    spans = _described(find_spans(texts, "example", "text", "[0-9]", {k: PATTERNS[k] for k in PROPOSES}))
    truth = texts.select(F.col("example").alias("id"), F.col("at").alias("start"), F.col("to").alias("end"), F.col("right_one").cast("double").alias("label"))
    # Features take few values each, so the examples come down to a small table of different ones.
    known = stage_table(
        spans.where("generator is not null").join(truth, ["id", "start", "end"])
        .groupBy((F.col("id") % 2).alias("held_out"), "label", *FEATURES).agg(F.count("*").cast("double").alias("weight")).coalesce(1),
        "number-examples",
    )
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(weightCol="weight", maxIter=12, maxDepth=5, stepSize=0.4, minInstancesPerNode=1, checkpointInterval=-1, seed=0)
    model = trees.fit(assemble.transform(known.where("held_out = 0")))

    def judge(candidates: DataFrame) -> DataFrame:
        return model.transform(assemble.transform(candidates)).withColumn("score", vector_to_array("probability")[1])

    held_out = judge(known.where("held_out = 1")).select("score", "label", "weight").collect()
    threshold, right, all_of = 1.0, 0.0, 0.0  # of the scores that are more likely right than wrong
    for score, same in groupby(sorted(held_out, reverse=True), key=lambda r: r.score):
        for r in same:
            right, all_of = right + r.label * r.weight, all_of + r.weight
        if score >= 0.5 and right >= precision * all_of:
            threshold = score
    return judge, threshold
