"""Conversations as text segments for training, with a loss flag on each segment.

A ``Template`` declares how turns are written and which roles may follow which.
A finite-state machine whose state is the role spoken last checks the order of
the turns; every conversation is written out, in order or not. A turn becomes
three segments: the marker that opens its role, its text, and the end marker.
Only texts of learned roles carry the loss flag.

Markers inside a text get a backslash after their first character (and one more
if backslashes stand there already), so no text can open or end a turn, and
``unescape`` restores the text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written.

    Each marker starts with ``[`` or ``<`` and holds neither of them further on.
    ``opens`` has the opening marker of each named role. Any other role stands
    between the two markers of ``other``. ``follows`` lists the roles that may
    come after each role, and after ``start``.
    """

    opens: dict[str, str]
    other: tuple[str, str]
    end: str
    learned: tuple[str, ...]
    follows: dict[str, tuple[str, ...]]

    def marker(self) -> str:
        """Pattern of a marker with any number of backslashes behind its first character."""
        markers = [*self.opens.values(), *self.other, self.end]
        return r"([\[<])(\\*)(" + "|".join(re.escape(m[1:]) for m in markers) + ")"


INSTRUCT = Template(
    opens={"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"},
    other=("[ROLE]", "[/ROLE]"),
    end="</s>",
    learned=("assistant",),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escape(text: Column, template: Template = INSTRUCT) -> Column:
    """The text without any marker of the template."""
    return F.regexp_replace(text, template.marker(), r"$1\\$2$3")


def unescape(text: Column, template: Template = INSTRUCT) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, template.marker().replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def first_bad_turn(roles: Column, template: Template = INSTRUCT) -> Column:
    """Position (from 1) of the first role that may not follow the one before it; null if all may."""
    def pair(before: Column, role: Column) -> Column:
        return F.struct(before.alias("before"), role.alias("role"))

    allowed = F.array(*[pair(F.lit(a), F.lit(b)) for a, after in template.follows.items() for b in after])

    def step(state: Column, role: Column) -> Column:
        at = state["at"] + 1
        bad = state["bad"].isNull() & ~F.array_contains(allowed, pair(state["role"], role))
        return F.struct(role.alias("role"), at.alias("at"), F.when(bad, at).otherwise(state["bad"]).alias("bad"))

    begin = F.struct(F.lit(START).alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(roles, begin, step, lambda state: state["bad"])


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Write each conversation out as ``segments`` (text, loss), with ``first_bad_turn``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Turns come in order of ``turn``, null first, and turns under one number
    in order of role and text; repeated rows are turns of their own. A null role
    or text is empty. Turns without a ``conv_id`` form one conversation. One
    conversation must fit in a task's memory, as it becomes one row.
    """
    given = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = given.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        role, no = turn["role"], F.lit(False)
        opening = F.concat(F.lit(template.other[0]), escape(role, template), F.lit(template.other[1]))
        for name, marker in template.opens.items():
            opening = F.when(role == name, F.lit(marker)).otherwise(opening)
        return F.array(segment(opening, no), segment(escape(turn["text"], template), role.isin(*template.learned)),
                       segment(F.lit(template.end), no))

    return whole.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                        first_bad_turn(F.col("turns.role"), template).alias("first_bad_turn"))


def formatted_text(segments: Column) -> Column:
    """All segments as one text."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns (role, text) that a formatted text holds."""
    def turn(part: Column) -> Column:
        role_end = F.locate(template.other[1], part)
        role = F.substring(part, F.lit(len(template.other[0]) + 1), role_end - len(template.other[0]) - 1)
        role, begin = unescape(role, template), role_end + len(template.other[1])
        for name, marker in template.opens.items():
            here = part.startswith(marker)
            role, begin = F.when(here, F.lit(name)).otherwise(role), F.when(here, len(marker) + 1).otherwise(begin)
        return F.struct(role.alias("role"), unescape(F.substring(part, begin, F.length(part)), template).alias("text"))

    parts = F.split(formatted, re.escape(template.end), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format conversations and describe each by what can be read back from its segments.

    ``turns_sha256`` covers role, newline, text and newline of every turn, and
    ``loss_sha256`` the unescaped texts under the loss flag. Comparing them with
    digests of the input shows that formatting lost and changed nothing.
    """
    found = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    found = found.withColumn("read", read_turns(F.col("formatted"), template))
    learned = F.filter("segments", lambda s: s["loss"])
    found = found.withColumn("loss_text", F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), ""))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_bad_turn")
