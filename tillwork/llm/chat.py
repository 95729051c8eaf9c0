"""Formatting conversations for training, by a finite-state machine over roles, in built-in functions.

A conversation is formatted in parts that each cover a fixed range of turn numbers, so a very long one is
never gathered in one task. The machine runs over each part from every state at once, and composing those
small tables in order gives the verdict on the whole conversation.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REJECTED_STATE = -1
_END_TURN_SENTINEL = (1 << 63) - 1


class RoleMarkers(NamedTuple):
    """The control strings around a role's text, and whether the text and the closing string count in the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and in which order they may come.

    ``transitions`` gives, for each state, the state to which each allowed role leads; its first key is the
    start. A role without ``marks`` is written as its name and its text, around and between the ``unlisted``
    strings. Inside names and texts, each control or ``reserved`` string, and ``escape`` itself, is replaced
    by ``escape``, a number and a semicolon. So no text can forge a turn, and each can be restored.
    """

    marks: Mapping[str, RoleMarkers]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    unlisted: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    reserved: Sequence[str] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        reached = {
            state for moves in self.transitions.values() for state in moves.values()
        }
        if unknown := reached.union(self.final_states) - self.transitions.keys():
            raise ValueError(f"states without transitions: {sorted(unknown)}")
        if len(
            {self.unlisted[0], *(marks.opening for marks in self.marks.values())}
        ) <= len(self.marks):
            raise ValueError("each role needs an opening string of its own")
        strings = [*self._codes().keys() - {self.escape}, *self._codes().values()]
        for one, other in product(strings, repeat=2):
            if (one != other and one in other) or any(
                other.startswith(one[cut:]) for cut in range(1, len(one))
            ):
                raise ValueError(
                    f"{one!r} and {other!r} overlap, so the output could not be read back"
                )

    def escaped(self, text: Column) -> Column:
        return reduce(
            lambda done, swap: F.replace(done, F.lit(swap[0]), F.lit(swap[1])),
            self._codes().items(),
            text,
        )

    def restored(self, text: Column) -> Column:
        swaps = reversed(self._codes().items())
        return reduce(
            lambda done, swap: F.replace(done, F.lit(swap[1]), F.lit(swap[0])),
            swaps,
            text,
        )

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as its opening, its text and its closing, each with a ``loss`` flag."""
        before, between, after = self.unlisted
        marks = _struct(
            RoleMarkers(
                F.concat(F.lit(before), self.escaped(role), F.lit(between)), after
            )._asdict()
        )
        for name, listed in self.marks.items():
            marks = F.when(role == name, _struct(listed._asdict())).otherwise(marks)
        pieces = [
            (marks.opening, False),
            (self.escaped(text), marks.loss),
            (marks.closing, marks.closing_loss),
        ]
        return F.array(
            *(_struct({"text": piece, "loss": loss}) for piece, loss in pieces)
        )

    def next_state(self, state: Column, role: Column) -> Column:
        """The number of the state after ``role``. A conversation that is rejected stays so."""
        numbers = self.state_numbers()
        result = F.lit(_REJECTED_STATE)
        for origin, moves in self.transitions.items():
            for name, goal in moves.items():
                result = F.when(
                    (state == numbers[origin]) & (role == name), numbers[goal]
                ).otherwise(result)
        return result

    def state_numbers(self) -> dict[str, int]:
        return {state: number for number, state in enumerate(self.transitions)}

    def _codes(self) -> dict[str, str]:
        around = (
            string
            for marks in self.marks.values()
            for string in (marks.opening, marks.closing)
        )
        controls = dict.fromkeys([self.escape, *around, *self.unlisted, *self.reserved])
        return {
            control: f"{self.escape}{number};"
            for number, control in enumerate(controls)
        }


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": RoleMarkers("<<SYS>>", "<</SYS>>"),
        "user": RoleMarkers("[INST]", "[/INST]"),
        "assistant": RoleMarkers("[ANSWER]", "</s>", loss=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=["answered"],
    reserved=["<s>"],
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Gives one row per ``conv_id`` and ``part``, with its ``segments`` and their joined ``text``. The parts
    of a conversation, in order, make up all of it; most have only part 0. Each carries the verdict on the
    whole: ``valid`` if every role was allowed where it stands, else the ``first_bad_turn``, and ``complete``
    if it also ends in a final state. Conversations that fail are formatted all the same.

    A null text or role is empty, and a null ``conv_id`` is one conversation. Null turns come last. Rows
    that share a turn, repeated ones too, all appear, in the order of role and text.
    """
    position = F.coalesce(F.col("turn").cast("long"), F.lit(_END_TURN_SENTINEL))
    placed = turns.select(
        F.struct("conv_id", F.floor(position / turns_per_part).alias("part")).alias(
            "key"
        ),
        position.alias("position"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    in_order = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    emitted = F.flatten(
        F.transform(in_order, lambda turn: template.segments(turn.role, turn.text))
    )
    parts = placed.groupBy("key").agg(emitted.alias("segments"))
    final_numbers = [template.state_numbers()[state] for state in template.final_states]
    return parts.join(_validate_conversations(placed, template), "key").select(
        "key.*",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        (F.col("run.state") != _REJECTED_STATE).alias("valid"),
        F.col("run.state").isin(final_numbers).alias("complete"),
        F.nullif("run.bad_turn", F.lit(_END_TURN_SENTINEL)).alias("first_bad_turn"),
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """The ``role`` and original ``text`` of each turn in a formatted text."""
    before, between, after = template.unlisted
    unlisted = RoleMarkers(before, after)
    all_marks = (*template.marks.values(), unlisted)
    forms = (
        f"{re.escape(marks.opening)}.*?{re.escape(marks.closing)}"
        for marks in all_marks
    )

    def inside(turn: Column, marks: RoleMarkers) -> Column:
        return F.substring(
            turn,
            len(marks.opening) + 1,
            F.length(turn) - len(marks.opening + marks.closing),
        )

    def read(turn: Column) -> Column:
        name, said = (
            F.substring_index(inside(turn, unlisted), between, side) for side in (1, -1)
        )
        result = _struct(
            {"role": template.restored(name), "text": template.restored(said)}
        )
        for role, marks in template.marks.items():
            listed = _struct(
                {"role": role, "text": template.restored(inside(turn, marks))}
            )
            result = F.when(turn.startswith(marks.opening), listed).otherwise(result)
        return result

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){'|'.join(forms)}"), 0), read
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """All that lies under the loss mask, restored and joined with nothing between."""
    counted = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(
        F.transform(counted, lambda segment: template.restored(segment.text)), ""
    )


def _validate_conversations(placed: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each part's ``key``, the ``run`` of the machine over its whole conversation. Texts are not read."""

    def at(state: Column | int) -> Column:
        return _struct({"state": state, "bad_turn": F.lit(None).cast("long")})

    def take_turn(run: Column, turn: Column) -> Column:
        state = template.next_state(run.state, turn.role)
        bad_turn = F.coalesce(
            run.bad_turn, F.when(state == _REJECTED_STATE, turn.position)
        )
        return _struct({"state": state, "bad_turn": bad_turn})

    def take_part(run: Column, part: Column) -> Column:
        return F.when(run.state == _REJECTED_STATE, run).otherwise(part.runs[run.state])

    roles = placed.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("position", "role"))).alias("roles")
    )
    runs = F.transform(
        F.lit(list(template.state_numbers().values())),
        lambda s: F.aggregate("roles", at(s), take_turn),
    )
    tables = roles.select("key", runs.alias("runs"))
    whole = tables.groupBy("key.conv_id").agg(
        F.sort_array(F.collect_list(F.struct("key", "runs"))).alias("parts")
    )
    judged = whole.select("parts", F.aggregate("parts", at(0), take_part).alias("run"))
    return judged.select(F.explode("parts.key").alias("key"), "run")


def _struct(fields: Mapping[str, object]) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
