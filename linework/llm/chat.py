"""Chat transcripts as training text, with a loss mask and attachment references.

A message holds typed parts.  Text is written as it is, apart from control strings, which
get a backslash after their first character; images, audio and documents become ordered
placeholders, and their references and token counts are listed beside the text.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What a model may read as control: this template's marks and those of instruction formats.
CONTROL = r"(\||/?s>|/?INST\])"
#: Units (pixels, seconds, pages) of an attachment that make one token.
UNITS_PER_TOKEN = {"image": 784.0, "audio": 0.04, "document": 0.001}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _tokens(part: Column) -> Column:
    count = F.lit(0.0)
    for kind, units in UNITS_PER_TOKEN.items():
        count = F.when(part["kind"] == kind, F.ceil(F.coalesce(part["units"], F.lit(0.0)) / units)).otherwise(count)
    return count.cast("long")


def _written(part: Column) -> Column:
    """Visit one part: its text, or the placeholder of its kind."""
    placeholder = F.when(part["kind"].isin(*UNITS_PER_TOKEN), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    return F.coalesce(placeholder, escape(part["text"]), F.lit(""))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one row per ``conv_id`` with its formatted ``text``.

    ``messages`` has ``conv_id, turn, role`` and either ``text`` or ``parts``, an array of
    ``(kind, text, uri, units)``.  ``loss_spans`` are the start and length, in characters,
    of what ``trained_role`` says; ``attachments`` are ``(kind, uri, tokens)`` in the order
    of their placeholders.  Null texts and roles are empty.  Messages of the same turn are
    ordered by role and text; repeated rows are repeated messages.
    """
    if "parts" not in messages.columns:
        part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units"))
        messages = messages.withColumn("parts", F.array(part))
    parts = F.coalesce("parts", F.array().cast(messages.schema["parts"].dataType))
    role = F.coalesce("role", F.lit(""))
    files = F.transform(F.filter(parts, lambda p: p["kind"].isin(*UNITS_PER_TOKEN)), lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens")))
    turns = messages.select(
        "conv_id", "turn", F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
        F.array_join(F.transform(parts, _written), "").alias("body"), (role == trained_role).alias("trained"), files.alias("files"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.select("*", F.row_number().over(ordered).alias("place"), (F.sum(size).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"))
    span = F.struct(F.col("start"), F.length("body").cast("long").alias("length"))
    rows = placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"), "files"))).alias("rows"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias("loss_spans"),
    )
    return rows.select(
        "conv_id", "n_turns", F.array_join("rows.piece", "").alias("text"), "loss_spans",
        F.flatten("rows.files").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return digests of their turns and trained texts."""
    mark = {m: m.replace("|", r"\|") for m in (TURN, TEXT, END)}
    turns = F.slice(F.split("text", mark[TURN]), 2, 1 << 30)

    def spoken(turn: Column) -> Column:
        halves = F.split(F.regexp_replace(turn, mark[END] + "$", ""), mark[TEXT], 2)
        return F.concat(unescape(halves[0]), F.lit("\n"), unescape(halves[1]), F.lit("\n"))

    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("text", s["start"].cast("int") + 1, s["length"].cast("int")))), "")
    return formatted.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.array_join(F.transform(turns, spoken), "").alias("turns"), loss.alias("loss"), "text").select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
