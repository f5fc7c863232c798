r"""Training examples from conversations: one for every assistant turn.

An example holds all turns up to an assistant's reply, and only that reply is
trained on. Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Strings that steer a model, these marks and a few common others, can't be
smuggled in by a text: each gets a backslash after its first character
(``<\|im_end|>``), and ``unescape`` takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_REST = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|\|endoftext\|>)"
_PLAIN = r"([<\[])(\\*)" + _REST
_ESCAPED = r"([<\[])\\(\\*)" + _REST


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """One training example per assistant turn of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (from 0), ``text`` (the formatted turns up
    to and including the reply), ``loss_start`` (from 0) and ``loss_chars``: the
    reply's place in ``text``, its end mark excluded. Turns that follow the last
    reply, or a conversation without any, would be lost; they end in a closing
    example with nothing to train on (``loss_chars`` null).

    A null role or text reads as empty. Turns with equal numbers, repeated rows
    included, follow each other by role and text; a null number comes first.
    Rows without a conversation id form one conversation. Other columns are
    ignored. A conversation is put together in one row, as each of its examples
    needs all the turns before it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape(role), F.lit(SEPARATOR))
    turn = F.struct(
        F.col("turn"), role.alias("role"), text.alias("plain"), head.alias("head"), escape(text).alias("body")
    )
    joined = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def example(t: Column, i: Column) -> Column:
        trained = t["role"] == TRAINED_ROLE
        context = F.transform(F.slice("turns", F.lit(1), i), lambda p: F.concat(p["head"], p["body"], F.lit(END)))
        prefix = F.concat(F.array_join(context, ""), t["head"])
        return F.when(
            trained | (i == F.size("turns") - 1),
            F.struct(
                F.concat(prefix, t["body"], F.lit(END)).alias("text"),
                F.when(trained, F.length(prefix)).alias("loss_start"),
                F.when(trained, F.length(t["body"])).alias("loss_chars"),
            ),
        )

    examples = F.filter(F.transform("turns", example), lambda e: e.isNotNull())
    return joined.select("conv_id", F.posexplode(examples).alias("example", "e")).select("conv_id", "example", "e.*")


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: the inverse of the formatting.

    Returns ``conv_id``, ``turns`` (array of role and text, from the last
    example, which holds all), ``trained`` (the unescaped replies under the loss
    masks, joined in order) and ``formatted_chars`` (over all examples).
    """
    reply = F.expr("substring(text, loss_start + 1, loss_chars)")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", unescape(reply).alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    marked = F.filter(F.split("last", r"<\|im_end\|>"), lambda t: t != "")
    parts = F.transform(marked, lambda t: F.split(t, r"<\|im_sep\|>"))
    turns = F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring(p[0], len(START) + 1, 1 << 30)).alias("role"), unescape(p[1]).alias("text")
        ),
    )
    return whole.select(
        "conv_id",
        turns.alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("trained"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what its examples read back to."""
    back = read_back(prefix_target_examples(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
