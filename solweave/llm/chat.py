"""Conversations as training text with a loss mask, from a declarative template.

A template names the roles, the order in which they may speak and what is
written around each text.  The order is a finite-state machine over roles.
Machines compose: what a block of turns does to every state is a small table,
so blocks of a long conversation are run apart and their tables are chained.

Everything is built from DataFrame functions; no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation that are gathered at a time.
BLOCK_TURNS = 256


@dataclass(frozen=True)
class Template:
    """``{role}`` in ``before`` stands for the turn's role.  ``order`` gives
    for each state the roles that may speak next; a role is also the state
    after it.  Texts of ``trained`` roles count towards the loss."""

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escape(text: Column) -> Column:
    r"""Texts can't hold marks: ``<|`` becomes ``<\|``, and one more backslash
    is added where there are some already, so that nothing is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """``(conv_id, segments, valid)`` for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``segments``
    are ``(text, loss)`` in order: a mark before each text, the escaped text,
    a mark after it.  Joined, they are the formatted conversation.  ``valid``
    says whether the roles follow the template's order; others are formatted
    all the same.  Null roles and texts count as empty; turns with equal
    numbers are ordered by role and text, null numbers come first.
    """
    role = F.replace(escape(F.coalesce(F.col("role").cast("string"), F.lit(""))), F.lit("\n"), F.lit("<\\n|"))
    text = escape(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = turns.select(
        "conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("_block"),
        F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("_turn"))
    blocks = rows.groupBy("conv_id", "_block").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    blocks = blocks.select("conv_id", F.struct(
        "_block", F.flatten(F.transform("_turns", lambda t: _segments(t, template))).alias("segments"),
        _run_machine(F.col("_turns"), template).alias("moves")).alias("_part"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("_part")).alias("_parts"))
    states = list(template.order)
    end = F.aggregate("_parts", F.lit(0), lambda state, p: F.when(state < 0, state).otherwise(F.get(p["moves"], state)))
    return whole.select(
        "conv_id", F.flatten(F.transform("_parts", lambda p: p["segments"])).alias("segments"),
        end.isin([states.index(s) for s in template.final]).alias("valid"))


def _segments(turn: Column, template: Template) -> Column:
    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    head, tail = template.before.split("{role}")
    return F.array(
        segment(F.concat(F.lit(head), turn["role"], F.lit(tail)), F.lit(False)),
        segment(turn["text"], turn["role"].isin(*template.trained)),
        segment(F.lit(template.after), F.lit(False)))


def _run_machine(turns: Column, template: Template) -> Column:
    """For each state before the turns, the state after them; -1 once a role
    spoke out of order."""
    states = list(template.order)
    moves = F.create_map(*(x for k, s in enumerate(states) for role in template.order[s] for x in (
        F.lit(f"{k} {role}"), F.lit(states.index(role)))))
    step = lambda after, turn: F.transform(after, lambda s: F.coalesce(
        F.element_at(moves, F.concat_ws(" ", s.cast("string"), turn["role"])), F.lit(-1)))
    return F.aggregate(turns, F.array(*(F.lit(k) for k in range(len(states)))), step)


def formatted(segments: str = "segments") -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHATML) -> Column:
    """Roles and texts read back from a formatted conversation."""
    head, tail = template.before.split("{role}")
    quoted = "\\Q" + template.after + "\\E"

    def turn(part):
        body = F.substr(part, F.lit(len(head) + 1))
        cut = F.instr(body, tail)
        role = unescape(F.replace(F.substr(body, F.lit(1), cut - 1), F.lit("<\\n|"), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(body, cut + len(tail))).alias("text"))

    parts = F.split(text, quoted)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
