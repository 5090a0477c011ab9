"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all earlier turns
are the context, and only the reply's text is under the loss mask. A turn reads
``<|role|>text<|end|>``. In texts and roles ``&`` and ``<`` are written ``&amp;``
and ``&lt;`` (in roles also ``>`` as ``&gt;``), so no text can end a turn or
start one, and each can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One example per assistant turn.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.
    Returns ``conv_id``, ``example`` (its number in the conversation, from 0),
    ``text``, and the loss mask as ``loss_start`` and ``loss_length`` in
    characters of ``text``. Turns after the last reply make a last example
    without a mask (null), so that no turn is lost; drop it before training.

    Null texts and roles count as empty. Turns follow their number, nulls first;
    of equal numbers, rows are ordered by role and text, and repeated rows stay.
    An example holds all of its context, so a conversation must fit in a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def head(t: Column) -> Column:
        return F.concat(F.lit("<|"), F.replace(escape(t["role"]), F.lit(">"), F.lit("&gt;")), F.lit("|>"))

    parts = F.transform("turns", lambda t: F.struct((t["role"] == reply_role).alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body")))
    number = F.transform("parts", lambda p, i: F.when(p["reply"] | (i == F.size("parts") - 1), i + 1))
    last = F.element_at("parts", F.col("n"))
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("n") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    examples = (
        turns.select("conv_id", parts.alias("parts"))
        .select("conv_id", "parts", F.posexplode(F.filter(number, lambda i: i.isNotNull())).alias("example", "n"))
        .select("conv_id", "example", last.alias("last"), F.concat(before, last["head"]).alias("prompt"))
    )
    mask = lambda value: F.when(F.col("last.reply"), value).cast("long")
    return examples.select(
        "conv_id",
        F.col("example").cast("long").alias("example"),
        F.concat("prompt", "last.body", F.lit(END)).alias("text"),
        mask(F.length("prompt")).alias("loss_start"),
        mask(F.length("last.body")).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(text, r"<\|end\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(3)), "|>", 1)
        plain = F.replace(role, F.lit("&gt;"), F.lit(">"))
        return F.struct(unescape(plain).alias("role"), unescape(F.substr(part, F.length(role) + 5)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold, read back from them.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per turn)
    describe the turns of the last example; ``loss_chars`` and ``loss_sha256`` the
    unescaped text under all loss masks in order; ``formatted_chars`` is the
    length of all examples.
    """
    trained = F.coalesce(unescape(F.substr("text", F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int"))), F.lit(""))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = read.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"), F.array_join("trained.text", "").alias("trained"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
