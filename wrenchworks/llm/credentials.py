"""Secrets in texts: clear ones by format, weak ones by the parts of a credential around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.spans import find_spans, per_document
from wrenchworks.llm.staging import stage_table

BASE = ["assign", "access", "hex"]

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Runs are matched from their first character on, which keeps the search linear on very long runs.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "key": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
    "account": r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{2,}""",
    "endpoint": r"""(?<![A-Za-z])[A-Za-z]{2,12}://[^\x20\x09-\x0D"'<>]+""",
}

# A text without any of these holds no part of a credential that could be reported.
WORTH = r"(?i:passw|secret|token|api_?key)|AKIA|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"

# What each kind contributes to a credential.
ROLES = {"access": "identity", "account": "identity", "endpoint": "endpoint"}


def find_credentials(docs: DataFrame, id_col: str, text_col: str, scope: int = 300) -> DataFrame:
    """Find secrets in every text, and weak candidates that other parts of a credential vouch for.

    Assignments to a password-like name, access identifiers and long
    hexadecimal runs are always reported. Weak candidates are short assigned
    values (``short``), other long random-looking runs (``key``), account names
    (``account``) and addresses (``endpoint``). A weak secret needs an identity
    or an endpoint within ``scope`` characters; a weak identity or endpoint
    needs a secret.

    Returns a row per input row: ``id_col``, the numbers ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_sha256`` and ``spans``. A null text
    counts as empty. Other columns of ``docs`` are not read.
    """
    found = find_spans(docs, id_col, text_col, WORTH, PATTERNS)
    size = F.length("value")
    long_value = F.length(F.regexp_extract("value", ASSIGN, 1)) >= 8
    random_looking = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    kind = (
        F.when((F.col("kind") == "assign") & ~long_value, "short")
        .when((F.col("kind") == "access") & (size < 16), None)
        .when((F.col("kind") == "key") & ~random_looking, None)
        .otherwise(F.col("kind"))
    )
    role = F.coalesce(*(F.when(F.col("kind") == k, r) for k, r in ROLES.items()), F.lit("secret"))
    parts = stage_table(
        found.withColumn("kind", F.when(F.col("value").isNotNull(), kind))
        .select("row", "id", "kind", "start", "end", role.alias("role"), F.col("kind").isin(BASE).alias("is_base")),
        "credential-parts",
    )
    weak = parts.where("kind is not null and not is_base")
    reported = parts.where("is_base").unionByName(_vouched_for(_uncovered(weak, parts), parts, scope))
    everyone = parts.groupBy("row", "id").agg(F.lit(None).cast("string").alias("kind"))
    return per_document(reported.unionByName(everyone, allowMissingColumns=True), id_col, BASE)


def _cell(position: str | Column, width: int) -> Column:
    return F.floor(F.col(position) / width if isinstance(position, str) else position / width)


def _uncovered(weak: DataFrame, parts: DataFrame, width: int = 4096) -> DataFrame:
    """Weak candidates that share no character with a span reported anyway."""
    cells = F.explode(F.sequence(_cell("start", width), _cell("end", width))).alias("cell")
    base = parts.where("is_base").select("row", F.col("start").alias("from"), F.col("end").alias("to"), cells)
    inside = weak.select("*", cells).join(base, ["row", "cell"]).where("start < to and end > from")
    return weak.join(inside, ["row", "kind", "start"], "left_anti")


def _vouched_for(weak: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """Weak candidates with a complementary part that starts at most ``scope`` characters away.

    An interval join: positions are cut into cells as wide as a scope. Of each
    role's parts in a cell only the first and last matter to its neighbours, so
    a candidate meets a few rows however many parts lie around it.
    """
    cells = (
        parts.where("kind is not null")
        .groupBy("row", F.col("role").alias("other"), _cell("start", scope).alias("at"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .withColumn("cell", F.explode(F.array(F.col("at") - 1, F.col("at"), F.col("at") + 1)))
    )
    near = F.least(F.abs(F.col("first") - F.col("start")), F.abs(F.col("last") - F.col("start"))) <= scope
    complementary = (F.col("role") == "secret") != (F.col("other") == "secret")
    w, c = weak.withColumn("cell", _cell("start", scope)).alias("w"), cells.alias("c")
    same = (F.col("w.row") == F.col("c.row")) & (F.col("w.cell") == F.col("c.cell"))
    return w.join(c, same & near & complementary, "left_semi").drop("cell")
