"""Conversations in reply order, without the quotes that messages repeat.

Replies quote what they answer in lines that begin with ``>``, once per level.
Quoted passages are hashed in a normal form and joined to the message that first
said them.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"^(?:[ \t]?>)+"
_ANY_QUOTE = r"(?m)^[ \t]?>"


def normal_form(text: Column) -> Column:
    """Lower-case words and digits, parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def quoted_lines(text: Column) -> Column:
    """A text's lines as ``level`` (0: own words) and ``line`` without the quote marks."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        return F.struct(level.alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("line"))

    return F.transform(F.split(text, r"\r?\n"), parse)


def passages(lines: Column) -> Column:
    """Neighbouring quoted lines of one level, joined: ``level`` and ``text``."""
    empty = F.array().cast("array<struct<level:int,text:string>>")

    def add(done: Column, line: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(line["level"].alias("level"), F.concat_ws("\n", last["text"], line["line"]).alias("text"))
        begun = F.struct(line["level"].alias("level"), line["line"].alias("text"))
        return F.when(last["level"] == line["level"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(begun))
        )

    return F.filter(F.aggregate(lines, empty, add), lambda p: p["level"] > 0)


def linked_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text"
) -> DataFrame:
    """Remove quotes from messages and link each message to the one it answers.

    All columns are kept; ``text`` loses its quoted lines.  Added are ``n_quotes``
    (quoted passages), ``n_linked`` (those found in an earlier message of the
    conversation) and ``reply_to``, the turn of the message quoted at the first
    level, or else the turn before.  A passage may quote a whole message or some of
    its lines; it is linked to the first turn that says it.  Sorted by ``reply_to``
    and turn, as returned, every message comes after the one it answers.

    A NULL text stays NULL and quotes nothing.  Messages without a conversation or a
    turn are kept without links.  Repeated messages each stay.
    """
    added = ["n_quotes", "n_linked", "reply_to"]
    kept = [c for c in messages.columns if c not in added]
    own = F.filter(quoted_lines(F.col(text)), lambda p: p["level"] == 0)
    spoken = F.trim(F.array_join(F.transform(own, lambda p: p["line"]), "\n"))
    quotes = F.coalesce(F.col(text).rlike(_ANY_QUOTE), F.lit(False))
    plain = F.when(quotes, spoken).otherwise(F.col(text))

    # What was said first where: whole messages and their single lines.
    said = messages.select(F.col(conversation).alias("conv"), F.col(turn).alias("said_at"), plain.alias("said"))
    said = said.select("conv", "said_at", F.explode(F.array_union(F.array("said"), F.split("said", r"\r?\n"))).alias("said"))
    said = said.select("conv", "said_at", normal_form(F.col("said")).alias("said")).where("said <> ''")
    said = said.groupBy("conv", F.xxhash64("said").alias("hash")).agg(F.min("said_at").alias("said_at"))

    # From here on, a message is known by its hash; equal messages of one turn quote the same.
    found = messages.where(quotes).select(
        F.col(conversation).alias("conv"), F.col(turn).alias("at"), F.xxhash64(text).alias("quoting"),
        F.posexplode(passages(quoted_lines(F.col(text)))).alias("n", "passage"),
    )
    parts = F.array_union(F.array("passage.text"), F.split("passage.text", r"\r?\n"))
    found = found.select("conv", "at", "quoting", "n", "passage.level", F.posexplode(parts).alias("part", "line"))
    found = found.withColumn("hash", F.xxhash64(normal_form(F.col("line")))).drop("line").join(said, ["conv", "hash"], "left")
    earlier = F.when(F.col("said_at") < F.col("at"), F.col("said_at"))
    # The whole passage comes first; after it, its first line that can be found.
    found = found.groupBy("conv", "at", "quoting", "n", "level").agg(F.min_by(earlier, F.when(earlier.isNotNull(), F.col("part"))).alias("source"))
    links = found.groupBy("conv", "at", "quoting").agg(
        F.count("*").alias("n_quotes"), F.count("source").alias("n_linked"), F.max(F.when(F.col("level") == 1, F.col("source"))).alias("source")
    )
    same = (F.col(f"m.{conversation}") == F.col("l.conv")) & (F.col(f"m.{turn}") == F.col("l.at")) & (F.col("m.__hash") == F.col("l.quoting"))
    joined = messages.select(*[f"`{c}`" for c in kept], plain.alias("__plain"), F.xxhash64(text).alias("__hash")).alias("m").join(links.alias("l"), same, "left")
    before = F.when(F.col(f"m.{turn}") > 0, F.col(f"m.{turn}") - 1)
    out = joined.select(
        *[F.col("m.__plain").alias(c) if c == text else F.col(f"m.`{c}`") for c in kept],
        F.coalesce("l.n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("l.n_linked", F.lit(0)).alias("n_linked"),
        F.coalesce("l.source", before).alias("reply_to"),
    )
    return out.orderBy(conversation, "reply_to", turn)
