"""Chat turns as one training text per conversation, checked by reading it back.

A turn is written as ``### role: text</turn>`` and a line break. Text that
holds a marker or a backslash may be read back differently, so every turn is
first written as it is and parsed; where the parser doesn't return the source,
the turn is written again with its backslashes doubled and its markers broken
by a backslash, which the parser undoes. So are texts with a marker that the
parser would cope with: whoever trains on the result may take it for a turn.
All steps are Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, COLON, CLOSE = "### ", ": ", "</turn>"
END = CLOSE + "\n"


def escape_text(text: Column) -> Column:
    r"""``\`` becomes ``\\``, ``</turn>`` becomes ``<\/turn>`` and ``### `` becomes ``\### ``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit(CLOSE), F.lit("<\\/turn>")), F.lit(OPEN), F.lit("\\" + OPEN))


def escape_role(role: Column) -> Column:
    r"""A backslash before each ``\``, ``:``, ``<`` and line break of a role."""
    return F.regexp_replace(role, r"([\\:<\n])", r"\\$1")


def unescape(text: Column) -> Column:
    """Drops each escaping backslash."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turn(role: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), escape_role(role), F.lit(COLON), body, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, body, text); ``body`` is ``text`` as written.

    Splitting at the end marker is enough, as a written body never holds one;
    a role ends at the first colon without a backslash.
    """
    header = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    written = F.filter(F.split(formatted, END, -1), lambda x: x != "")
    return F.transform(
        written,
        lambda x: F.struct(
            unescape(F.regexp_extract(x, header, 1)).alias("role"),
            F.regexp_extract(x, header, 2).alias("body"),
            unescape(F.regexp_extract(x, header, 2)).alias("text"),
        ),
    )


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_mask``.

    ``loss_mask`` has for each turn how many characters to skip and how many
    to learn next (0 unless the role is ``learn``), counted from the turn's
    start. Turns go by number, NULL first; turns with one number by role, then
    text; repeated rows are repeated turns. NULL roles and texts are empty.
    Turns without a conversation id form one conversation. Other columns are
    ignored.
    """
    empty = F.lit("")
    source = turns.select(
        turns[conversation].alias("_conv"),
        turns[turn].alias("_turn"),
        F.coalesce(turns[role], empty).alias("_role"),
        F.coalesce(turns[text], empty).alias("_text"),
    )
    plain = render_turn(F.col("_role"), F.col("_text"))
    back = parse_turns(plain)
    same = (F.size(back) == 1) & (back[0]["role"] == F.col("_role")) & (back[0]["text"] == F.col("_text"))
    # Only texts with a backslash or marker can differ; the others skip the parser.
    marked = F.contains("_text", F.lit(CLOSE)) | F.contains("_text", F.lit(OPEN))
    suspect = marked | F.contains("_text", F.lit("\\"))
    body = F.when(~suspect, F.col("_text")).when(~marked & same, F.col("_text")).otherwise(escape_text(F.col("_text")))
    written = source.withColumn("_body", body).select(
        "_conv",
        F.struct(
            "_turn",
            "_role",
            "_text",
            render_turn(F.col("_role"), F.col("_body")).alias("written"),
            F.when(F.col("_role") == learn, F.length("_body")).otherwise(0).alias("learn"),
            (F.length(escape_role(F.col("_role"))) + len(OPEN + COLON)).alias("skip"),
        ).alias("_t"),
    )
    ordered = written.groupBy("_conv").agg(F.sort_array(F.collect_list("_t")).alias("_turns"))
    return ordered.select(
        F.col("_conv").alias(conversation),
        F.array_join(F.col("_turns.written"), "").alias("formatted"),
        F.transform("_turns", lambda t: F.struct(t["skip"].alias("skip"), t["learn"].alias("learn"))).alias("loss_mask"),
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """The text under the mask, unescaped, in order."""
    written = F.filter(F.split(formatted, END, -1), lambda x: x != "")
    spans = F.zip_with(written, loss_mask, lambda x, m: F.substring(x, m["skip"] + 1, m["learn"]))
    return F.array_join(F.transform(spans, unescape), "")
