r"""Chat conversations as supervised training examples.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its text is trained on.  Turns after the last reply, or a
conversation without any reply, give one more example with nothing to train on,
so no turn is lost.

A turn is written ``<|im_start|>role\ntext<|im_end|>\n``.  Control strings inside
a text are escaped by one backslash behind their ``<`` (and any backslashes
already there are kept), which ``unescaped`` takes back exactly; line breaks
inside a role are escaped too.

Edge cases: a null text or role is empty; turns are ordered by number, and turns
with the same number by role and text; repeated rows are repeated turns; a null
conversation id is a conversation of its own.  An example repeats its context,
as the format demands, so a conversation must fit into a row many times over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _read_role(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), _escaped_role(role), F.lit("\n"))


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (0-based), context, target, suffix.

    ``context + target + suffix`` is the example's text and ``target`` its trained part
    (null where there is nothing to train on).  ``turns`` has conv_id, turn, role, text.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    talks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("t")
    )
    written = lambda x: F.concat(_header(x["role"]), escaped(x["text"]), F.lit(END + "\n"))
    last = F.size("t") - 1
    numbered = talks.select(
        "conv_id", "t", F.posexplode(
            F.filter(F.sequence(F.lit(0), last), lambda i: (F.col("t")[i]["role"] == "assistant") | (i == last))
        ).alias("example", "i"),
    )
    turn = F.col("t")[F.col("i")]
    before = F.array_join(F.transform(F.slice("t", F.lit(1), F.col("i")), written), "")
    trained = turn["role"] == "assistant"
    return numbered.select(
        "conv_id",
        "example",
        F.concat(before, F.when(trained, _header(turn["role"])).otherwise(written(turn))).alias("context"),
        F.when(trained, escaped(turn["text"])).alias("target"),
        F.when(trained, F.lit(END + "\n")).otherwise("").alias("suffix"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example's text as an array of structs (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(
        pieces,
        lambda p: F.struct(
            _read_role(F.substring_index(p, "\n", 1)).alias("role"),
            unescaped(
                F.substr(p, F.locate("\n", p) + 1, F.length(p) - F.locate("\n", p) - len(END) - 1)
            ).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Columns conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn),
    loss_chars and loss_sha256 (all trained text in order) and formatted_chars.
    """
    whole = F.concat("context", F.coalesce("target", F.lit("")), "suffix")
    read = examples.select(
        "conv_id", "example", F.coalesce(unescaped(F.col("target")), F.lit("")).alias("trained"), whole.alias("whole")
    )
    per_talk = read.groupBy("conv_id").agg(
        F.max_by("whole", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum(F.length("whole")).alias("formatted_chars"),
    )
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        per_talk.withColumn("turns", read_turns(F.col("whole")))
        .withColumn("loss", F.array_join("trained.trained", ""))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            digest(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            digest(F.col("loss")).alias("loss_sha256"),
            "formatted_chars",
        )
    )
