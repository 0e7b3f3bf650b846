"""Format conversations as training text, with turn order validation, chat templates and loss masks.

Uses only built-in Spark expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tripflow.operators.hot_keys import has_oversized_group
from tripflow.operators.ordered import with_row_number, with_lag

ESCAPE = "\\"

# The roles allowed to follow each role.
ROLE_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine for turn order. The state is the previous role, or null before the first turn."""

    first: Sequence[str] = ("system", "user")
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final: Sequence[str] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is valid."""
        is_allowed = when(state.isNull(), role.isin(*self.first))
        for previous_role, next_roles in self.transitions.items():
            is_allowed = is_allowed.when(state == previous_role, role.isin(*next_roles))
        return is_allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as opening marker, role, separator, text and closing marker.

    The opening and closing markers, stripped of whitespace, are control strings. Backslashes and control strings
    in roles and text are escaped as a backslash and a digit, so content cannot inject or terminate a turn.
    The loss mask covers the text of ``trained_roles``, plus their closing markers if ``train_on_closing`` is set.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closing: bool = False
    order: TurnStateMachine = field(default_factory=TurnStateMachine)

    def __post_init__(self) -> None:
        if not all(
            marker and ESCAPE not in marker and not marker[0].isdigit()
            for marker in self._reserved[1:]
        ):
            raise ValueError(
                "Markers may not be empty, begin with a digit or hold a backslash"
            )
        end_marker = self.closing.strip()
        end_prefixes = tuple(
            end_marker[:length] for length in range(1, len(end_marker))
        )
        has_overlap = any(
            marker.endswith(end_prefixes) for marker in (self.opening, end_marker)
        )
        if (
            has_overlap
            or end_marker in self.opening
            or set(end_marker) & set(self.separator)
        ):
            raise ValueError(
                "The closing could be mistaken for text next to another marker"
            )

    @property
    def _reserved(self) -> list[str]:
        """Reserved strings, indexed by their escape digit. The last one is escaped only in roles."""
        return [ESCAPE, self.opening.strip(), self.closing.strip(), self.separator[:1]]

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape all control strings in the text."""
        for digit, reserved in enumerate(
            self._reserved if is_role else self._reserved[:-1]
        ):
            text = replace(text, lit(reserved), lit(f"{ESCAPE}{digit}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        for digit, reserved in reversed(list(enumerate(self._reserved))):
            text = replace(text, lit(f"{ESCAPE}{digit}"), lit(reserved))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as header, text and closing segments, each with a ``loss`` flag."""
        is_trained_role = role.isin(*self.trained_roles)
        parts = [
            (
                concat(
                    lit(self.opening),
                    self.escape(role, is_role=True),
                    lit(self.separator),
                ),
                lit(False),
            ),
            (self.escape(text), is_trained_role),
            (lit(self.closing), is_trained_role & lit(self.train_on_closing)),
        ]
        return array(
            *[struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, conversation: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn_text: Column) -> Column:
            parts = split(
                substr(turn_text, lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(conversation, re.escape(self.closing)), ""), parse_turn
        )

    def loss_text(self, segments: Column) -> Column:
        """Concatenate the segments included in the loss, without separators, and unescape the result."""
        return self.unescape(
            array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
        )


CHATML = ChatTemplate(
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    train_on_closing=True,
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate turn order and apply the template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per input row, with ``conv_id``, a 1-based ``position``, the previous ``state``, ``role``,
    whether the transition is ``allowed``, and ``segments``. Oversized conversations are split across tasks.

    Turns are ordered by number with nulls last, and ties are broken by role and text. Duplicate rows count as
    separate turns. Null roles and texts become empty strings, rows with a null ID form one conversation, and
    extra columns are ignored. Out-of-order turns are flagged but still formatted.
    """
    df = turns.select(
        "conv_id",
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    needs_split = has_oversized_group(df, ["conv_id"])
    df = with_row_number(
        df,
        ["conv_id"],
        [col("turn").isNull(), "turn", "role", "text"],
        "position",
        needs_split,
    )
    df = with_lag(df, ["conv_id"], ["position"], "state", col("role"), needs_split)
    is_allowed = template.order.allows(col("state"), col("role"))
    segments = template.segments(col("role"), col("text"))
    return df.select(
        "conv_id",
        "position",
        "state",
        "role",
        is_allowed.alias("allowed"),
        segments.alias("segments"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate the output of :func:`format_turns` into one training example per ``conv_id``.

    Each example has ``segments``, their concatenated ``text``, ``first_fault`` (the position of the first invalid
    transition) and ``valid`` (all transitions are allowed and the last role is a final state). An example is a
    single value and must fit in one task; for larger conversations, write out :func:`format_turns` instead.
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    ends_in_final_state = max_by("role", "position").isin(*template.order.final)
    conversations = format_turns(turns, template).groupBy("conv_id")
    examples = conversations.agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        F.min(when(~col("allowed"), col("position"))).alias("first_fault"),
        (bool_and("allowed") & ends_in_final_state).alias("valid"),
    )
    return examples.withColumn("text", array_join("segments.text", ""))
