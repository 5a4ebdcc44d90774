"""Conversations as marked-up training text with a loss mask.

A message holds typed parts.  Text parts are escaped; an image, audio or document part
leaves a placeholder, and its reference and the number of tokens it expands to are
listed beside the text in the same order.  A turn reads ``<turn>role``, a line end, the
content and ``</turn>`` with a line end.  In texts and roles ``&`` is written ``&amp;``
and ``<`` is written ``&lt;``, so no text can imitate a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens that one placeholder expands to: size units for each step, and tokens for each step.
# Sizes are pixels of an image, milliseconds of a recording and pages of a document.
EXPANSION = {"image": (28 * 28, 1), "audio": (40, 1), "document": (1, 512)}
TRAINED_ROLE = "assistant"
PARTS_TYPE = "array<struct<kind: string, text: string, ref: string, size: bigint>>"


def escaped(c: Column) -> Column:
    """Text in which no mark can begin."""
    return F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(c: Column) -> Column:
    """The text that ``escaped`` was given."""
    for mark, plain in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        c = F.replace(c, F.lit(mark), F.lit(plain))
    return c


def text_parts(text: Column) -> Column:
    """A plain message as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("size")))


def _written(part: Column) -> Column:
    placeholder = F.when(part["kind"].isin(*EXPANSION), F.concat(F.lit("<"), part["kind"], F.lit("/>"))).otherwise("<attachment/>")
    return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _attachment(part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, (step, each) in EXPANSION.items():
        tokens = F.when(part["kind"] == kind, F.ceil(F.greatest(part["size"], F.lit(1)) / step) * each).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row of training text for each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (``PARTS_TYPE``).  Turns
    stand in order of ``turn``, equal ones in order of role and content; repeated rows stay.
    NULL roles, parts and texts count as empty, a part of unknown kind as an attachment
    of no tokens.  Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and
    length in characters of each assistant content), ``attachments`` (kind, ref, tokens)
    and ``attachment_tokens``.
    """
    parts = F.coalesce("parts", F.expr(f"cast(array() as {PARTS_TYPE})"))
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.concat(F.lit("<turn>"), role, F.lit("\n")).alias("head"),
        F.array_join(F.transform(parts, _written), "").alias("body"),
        F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), _attachment).alias("attachments"),
    ).withColumn("written", F.concat("head", "body", F.lit("</turn>\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    end = F.sum(F.length("written").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = turns.withColumn("start", end - F.length("written"))
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    rows = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "written", span.alias("span"), "attachments"))).alias("t"))
    return rows.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.written", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"), F.flatten("t.attachments").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as a list of (role, text); placeholders stay as they are."""
    def turn(t: Column) -> Column:
        head = F.substring_index(t, "\n", 1)
        return F.struct(unescaped(F.substr(head, F.lit(7))).alias("role"), unescaped(F.substr(t, F.length(head) + 2)).alias("text"))

    return F.transform(F.filter(F.split(formatted, "</turn>\n"), lambda t: t != ""), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of formatted conversations, read back from their text and loss spans."""
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
