"""Rendering conversations as training text, proven readable by parsing them back.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. A turn is first rendered
as it is and parsed again. If the parser does not return the same role and text,
because the turn holds a control string or something that looks like an escape, its
content is escaped instead:

    %  becomes %25      <|  becomes %3C|      a line break in a role becomes %0A

The parser always undoes these escapes, so an escaped turn reads back as its source.
The whole conversation is parsed once more at the end, and a difference stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _replace(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return _replace(text, ("%", "%25"), ("<|", "%3C|"))


def unescape(text: Column) -> Column:
    return _replace(text, ("%0A", "\n"), ("%3C|", "<|"), ("%25", "%"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of (role, text).

    A turn runs from its start mark to the first end mark after it; its role ends
    with the first line break.
    """
    pieces = F.split(formatted, r"\Q" + START + r"\E")

    def turn(piece: Column) -> Column:
        inner = F.substring_index(piece, END, 1)
        role = F.substring_index(inner, "\n", 1)
        text = F.substring(inner, F.char_length(role) + 2, F.char_length(inner))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, n_turns, formatted text and loss_spans.

    ``loss_spans`` lists (start, length) in characters, from 0, of the texts of
    ``learned_role`` in ``formatted``, in order. Rows go by turn; equal or null turns
    go by role and text, nulls first. Null roles and texts count as empty, and rows
    with a null conversation id form one conversation. Repeated rows are repeated
    turns. An empty table gives an empty result; other columns are not read.
    """
    blank = F.lit("")
    source = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), blank).alias("role"),
        F.coalesce(F.col(text_col), blank).alias("text"),
    )
    same = F.array(F.struct("role", "text"))
    plain = source.withColumn("reads_back", parse_turns(render_turn(F.col("role"), F.col("text"))) == same)
    encoded = plain.withColumns(
        {
            "role_out": F.when(F.col("reads_back"), F.col("role")).otherwise(_replace(escape(F.col("role")), ("\n", "%0A"))),
            "text_out": F.when(F.col("reads_back"), F.col("text")).otherwise(escape(F.col("text"))),
        }
    ).withColumn("rendered", render_turn(F.col("role_out"), F.col("text_out")))
    so_far = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = encoded.withColumn("end", F.sum(F.char_length("rendered")).over(so_far))
    text_length = F.char_length("text_out")
    gathered = placed.groupBy("conv").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "end",
                    "rendered",
                    F.struct("role", "text").alias("source"),
                    F.struct((F.col("end") - text_length - len(END) - 1).alias("start"), text_length.cast("long").alias("length")).alias("span"),
                )
            )
        ).alias("turns")
    )
    whole = gathered.withColumn("formatted", F.array_join("turns.rendered", ""))
    return whole.select(
        F.col("conv").alias(conv_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.when(parse_turns(F.col("formatted")) == F.col("turns.source"), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source")))
        .alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t.source.role == learned_role), lambda t: t.span
        ).alias("loss_spans"),
    )


def conversation_digests(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, read from the formatted text alone."""
    turns = parse_turns(F.col("formatted"))
    learned = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int"))),
    )
    read = conversations.select(
        conv_col, "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned")
    )
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        conv_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
