"""Chat formatting that is checked by a grammar round trip.

A conversation becomes one text: for each turn a header with its role, the text and an end
mark.  A deterministic parser reads such texts back.  A turn that the parser wouldn't give
back as it was is escaped; then the whole text is parsed and compared with its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash before each backslash and inside whatever could pass for a mark."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    text = F.regexp_replace(text, "</turn>", r"<\\/turn>")
    return F.regexp_replace(text, ":(?= )", r":\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turn = r"(?s)\A### (.*?): (.*)\z"
    return F.transform(F.filter(F.split(formatted, TURN_END), lambda t: t != ""),
                       lambda t: F.struct(unescaped(F.regexp_extract(t, turn, 1)).alias("role"),
                                          unescaped(F.regexp_extract(t, turn, 2)).alias("text")))


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEADER), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its text and loss mask.

    ``loss_spans`` lists the stretches of ``formatted`` to learn from, the texts of
    ``learned_role``, as start and length in UTF-8 bytes.  Null roles and texts are empty;
    rows are ordered by turn, then role and text, and repeated rows are turns of their own.
    A null ``conv_id`` is a conversation.  ``parsed`` gives the turns back.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marks = F.concat("role", F.lit(" "), "text").rlike("###|</turn>")
    plain = ~marks & (parsed(rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text")))
    written = (source.withColumn("plain", plain)
               .withColumn("role_as", F.when(F.col("plain"), F.col("role")).otherwise(escaped(F.col("role"))))
               .withColumn("text_as", F.when(F.col("plain"), F.col("text")).otherwise(escaped(F.col("text"))))
               .withColumn("rendered", rendered(F.col("role_as"), F.col("text_as"))))
    upto = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    size = F.octet_length("text_as").cast("long")
    placed = (written.withColumn("end", F.sum(F.octet_length("rendered").cast("long")).over(upto))
              .withColumn("span", F.when(F.col("role") == learned_role,
                                         F.struct((F.col("end") - len(TURN_END) - size).alias("start"), size.alias("length")))))
    joined = (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "rendered", "role", "text"))).alias("turns"),
                                            F.sort_array(F.collect_list("span")).alias("loss_spans"))
              .withColumn("formatted", F.array_join("turns.rendered", "")))
    same = parsed(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation doesn't survive its round trip")))
    return joined.select("conv_id", checked.alias("formatted"), "loss_spans")


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, nothing between its stretches."""
    data = formatted.cast("binary")
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, learned text, length."""
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(turns)
            .select("conv_id", "formatted", lines.alias("lines"), learned.alias("learned"))
            .select("conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
