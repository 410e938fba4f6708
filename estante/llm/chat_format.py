"""Conversations as training text that parses back to the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is an opening mark, the role, a line end, the text and the closing mark. Answers, which carry the loss, have marks of their own.
PROMPT, ANSWER = ("[INST]", "[/INST]"), ("<s>", "</s>")
#: A mark with any number of backslashes after its first character; texts keep theirs apart by one more.
MARK = r"([\[<])(\\*)(/?INST\]|/?s>)"
TURN = r"(?s)(?:\[INST\]|<s>)(.*?)(?:\[/INST\]|</s>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)(/?INST\]|/?s>)", "$1$2$3")


def rendered(role: Column, text: Column, answer: Column) -> Column:
    opening, closing = (F.when(answer, F.lit(a)).otherwise(F.lit(p)) for p, a in zip(PROMPT, ANSWER))
    return F.concat(opening, role, F.lit("\n"), text, closing)


def parsed(formatted: Column) -> Column:
    """The turns (role, text, loss) that a deterministic parser reads from formatted text."""
    turns = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))

    def turn(raw: Column) -> Column:
        body = F.regexp_extract(raw, TURN, 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(body, F.length(role) + 2)).alias("text"),
                        F.startswith(raw, F.lit(ANSWER[0])).alias("loss"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and turns (role, text, loss; read back from formatted) of every conversation.

    Each turn is rendered and parsed again; one that comes back changed holds
    marks of the template, and is escaped. This happens row by row, before the
    turns of a conversation meet in the one cell that holds its text.

    Reads conv_id, turn, role and text only. Null roles and texts are empty;
    line ends in a role become blanks; turns are in order of turn (nulls first), then role and text;
    repeated rows are repeated turns; rows with a null conv_id form one conversation. An empty table gives an empty one.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    text, answer = F.coalesce("text", F.lit("")), role == "assistant"
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), answer.alias("answer"))
    # A text without a bracket or angle mark of the template needs no parser to tell that it comes back whole.
    suspect = F.rlike(F.concat("role", F.lit("\n"), "text"), F.lit(MARK))
    back = parsed(rendered(F.col("role"), F.col("text"), F.col("answer")))
    same = (F.size(back) == 1) & (back[0]["role"] == F.col("role")) & (back[0]["text"] == F.col("text"))
    plain = rendered(F.col("role"), F.col("text"), F.col("answer"))
    safe = rendered(escaped(F.col("role")), escaped(F.col("text")), F.col("answer"))
    written = rows.withColumn("written", F.when(suspect & ~F.coalesce(same, F.lit(False)), safe).otherwise(plain))
    whole = written.groupBy("conv_id").agg(F.array_join(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written")))["written"], "").alias("formatted"))
    return whole.withColumn("turns", parsed(F.col("formatted")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what each formatted conversation parses back to, to prove the round trip."""
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_conversations(turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
