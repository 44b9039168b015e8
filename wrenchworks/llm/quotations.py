"""Conversations rebuilt from messages that quote what they answer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from struct import pack

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.llm.numbering import number_rows
from wrenchworks.llm.staging import stage_table
from wrenchworks.operators.hierarchy import management_chain

QUOTE = re.compile(r"(?:>[ \t]?)+")


def parse_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and every line of it with its quote level (0: own) in normalised form.

    Levels are counted by the ``>`` marks in front of a line. Normalised lines
    are in lower case with single spaces; empty ones are left out.
    """
    own, lines = [], []
    for line in (text or "").split("\n"):
        marks = QUOTE.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end() :] if marks else line
        if not level:
            own.append(rest)
        if plain := " ".join(rest.lower().split()):
            lines.append((level, plain))
    return "\n".join(own).strip("\n"), lines


def hash_lines(*levels: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n\n".join("\n".join(x) for x in levels)) - (1 << 63)


def hash_runs(passage: list[str]) -> list[int]:
    """Different hashes of all runs of 1, 2, 4, 8... lines; a run's hash is made from those of its halves."""
    runs, size = [hash_lines([x]) for x in passage], 1
    found = dict.fromkeys(runs)
    while 2 * size <= len(passage):
        runs = [xxhash.xxh64_intdigest(pack("<qq", *halves)) - (1 << 63) for halves in zip(runs, runs[size:])]
        found.update(dict.fromkeys(runs))
        size *= 2
    return list(found)


def hash_passages(lines: list[tuple[int, str]]) -> dict[str, list[int]]:
    """Hashes under which a message is found (``said``) and under which it looks for the one it answers (``quoted``).

    Each list has the whole passage and, if that quotes something itself, the
    passage with its quotes; ``said_runs`` and ``quoted_runs`` have all runs of
    1, 2, 4, 8... lines, ``said_lines`` and ``quoted_lines`` the single lines.
    """
    own, first, second = ([x for n, x in lines if n == level] for level in range(3))
    found = {}
    for name, passage, inner in (("said", own, first), ("quoted", first, second)):
        found[name] = [hash_lines(passage)] * bool(passage) + [hash_lines(passage, inner)] * bool(passage and inner)
        found[f"{name}_runs"] = hash_runs(passage)
        found[f"{name}_lines"] = list(dict.fromkeys(hash_lines([x]) for x in passage))
    return found


def latest_sources(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """Add ``source`` to the rows of ``quoted``: the greatest smaller ``id`` in ``said`` with the same ``key``, if any.

    Both kinds of rows are dealt together to ranges of (key, id). The latest
    source inside the range counts, or else the last one of the ranges before
    it, so a key of any size is spread over many tasks and no pairs are made.
    """
    both = said.select("key", "id", F.lit(True).alias("is_source"), F.lit(None).cast("int").alias("rank")).unionByName(
        quoted.select("key", "id", F.lit(False).alias("is_source"), "rank")
    )
    ranges = stage_table(both.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()), "quotation-ranges")
    source = F.when(F.col("is_source"), F.col("id"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranges.groupBy("key", "range").agg(F.max(source).alias("last"))
    carried = ends.select("key", "range", F.max("last").over(earlier).alias("carried"))
    # A message's quotes come before its own words, so that it never answers itself.
    upto = Window.partitionBy("key", "range").orderBy("id", "is_source").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn("inside", F.max(source).over(upto))
        .where("not is_source")
        .join(carried, ["key", "range"])
        .select("id", "rank", F.coalesce("inside", "carried").alias("source"))
        .where("source is not null")
    )


def find_answered(parsed: DataFrame) -> DataFrame:
    """The message that each one answers, as ``id`` and ``reply_to``; see :func:`link_quotations`."""
    known = parsed.where("id is not null and scope is not null")

    def keys(column: str) -> DataFrame:
        return known.select("id", "scope", F.posexplode(column).alias("rank", "hash")).select(
            "id", "rank", F.xxhash64("scope", "hash").alias("key")
        )

    whole = latest_sources(keys("said"), keys("quoted")).groupBy("id").agg(F.max_by("source", "rank").alias("reply_to"))
    whole = stage_table(whole, "whole-quotations")
    # Shortened quotes and quotes of several messages: only runs that someone still looks for are compared.
    sought = stage_table(keys("quoted_runs").join(whole, "id", "left_anti"), "sought-lines")
    said = keys("said_runs").join(sought.select("key").distinct(), "key", "left_semi")
    candidates = latest_sources(said, sought).select("id", "source").distinct()
    held = F.size(F.array_intersect("quoted_lines", "said_lines"))
    partly = (
        candidates.join(known.select("id", "quoted_lines"), "id")
        .join(known.select(F.col("id").alias("source"), "said_lines"), "source")
        .groupBy("id")
        .agg(F.max_by("source", F.struct(held, "source")).alias("reply_to"))
    )
    return whole.unionByName(partly)


def link_quotations(messages: DataFrame, id_col: str, scope_col: str, role_col: str, text_col: str) -> DataFrame:
    """Rebuild conversations in the order of their replies, without the quotes.

    ``id_col`` numbers messages as they were sent and is unique; quotes are
    looked up among earlier messages of the same ``scope_col`` (a list, channel
    or mailbox). A message answers the latest one whose own text is the whole
    passage it quotes at the first level; if it has deeper quotes, one that
    quoted just these goes first. Where no message said the whole passage, the
    latest ones that said a run of 1, 2, 4, 8... lines of it are compared, and the
    one that holds most of its lines is answered, the latest of equals.

    Returns a row per message: ``id_col``, ``scope_col``, ``conversation`` (the
    id of its first message), ``position`` (from 0), ``reply_to`` (null for a
    message that quotes nothing known), ``text`` without quotes and ``turn``,
    the text with its role in chat format. Messages without an id are their own
    conversations. A null text or role counts as empty. Other columns are not
    read.
    """
    id_type = messages.schema[id_col].dataType.simpleString()
    scope_type = messages.schema[scope_col].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [parse_quotes(t) for t in b["text"].to_pylist()]
            own = pa.array([own for own, _ in texts], pa.string())
            hashes = [hash_passages(lines) for _, lines in texts]
            found = [pa.array([h[name] for h in hashes], pa.list_(pa.int64())) for name in names]
            yield pa.RecordBatch.from_arrays([b["id"], b["scope"], b["role"], own, *found], ["id", "scope", "role", "text", *names])

    names = list(hash_passages([]))
    columns = (F.col(c).alias(n) for c, n in ((id_col, "id"), (scope_col, "scope"), (role_col, "role"), (text_col, "text")))
    hashed = ", ".join(f"{name} array<long>" for name in names)
    parsed = stage_table(
        messages.select(*columns).mapInArrow(parse, f"id {id_type}, scope {scope_type}, role string, text string, {hashed}"),
        "messages",
    )
    replies = stage_table(find_answered(parsed), "replies")
    # Every message answers one other at most, so threads are chains that end at their first message.
    answers = parsed.select("id").join(replies, "id", "left").select(F.col("id").alias("emp_id"), F.col("reply_to").alias("mng_id"))
    threads = management_chain(answers).select(F.col("emp_id").alias("id"), F.col("top_manager_id").alias("first"))
    role = F.coalesce("role", F.lit(""))
    placed = (
        parsed.drop(*names)
        .join(replies, "id", "left")
        .join(threads, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("scope").alias(scope_col),
            F.coalesce("first", "id").alias("conversation"),
            "reply_to",
            "text",
            F.concat(F.lit("<|"), role, F.lit("|>\n"), F.col("text"), F.lit("\n")).alias("turn"),
        )
    )
    return number_rows(placed, "conversation", id_col, "position")
