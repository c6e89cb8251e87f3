"""Format conversations as training text, using a role state machine to validate turns and emit segments."""

import itertools
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.llm.expressions import let, null_to_empty

# The state is the role of the most recent turn, or one of these sentinels.
START, OTHER = "(start)", "(other)"

_LAST_BLOCK_ID = 2**63 - 1


@dataclass(frozen=True)
class Role:
    """A chat role: its heading, the states it may follow, and whether its text counts towards the loss."""

    name: str
    heading: str
    after: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: ``opening``, then a heading line, the text and ``end_of_turn`` for each turn.

    An undeclared role uses ``other_heading`` plus its name as the heading, and is always out of order.
    Set ``loss_on_end`` to also include the end-of-turn marker in the loss for roles that have ``loss``.
    """

    roles: tuple[Role, ...] = (
        Role("system", "### System:", after=(START,)),
        Role("user", "### User:", after=(START, "system", "assistant")),
        Role("assistant", "### Assistant:", after=("user", "tool"), loss=True),
        Role("tool", "### Tool:", after=("assistant", "tool")),
    )
    final_states: tuple[str, ...] = ("assistant",)
    opening: str = "<chat>"
    end_of_turn: str = "</turn>"
    other_heading: str = "### Other:"
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        controls = self.control_strings
        end_marker = self.end_of_turn
        if any(len(control) < 2 or {"\\", "\n"} & set(control) for control in controls):
            raise ValueError(
                "Control strings need two characters at least, and no backslash or line break"
            )
        if any(a in b for a, b in itertools.permutations(controls, 2)):
            raise ValueError("No control string may contain another")
        if any(
            end_marker.startswith(end_marker[i:]) for i in range(1, len(end_marker))
        ):
            raise ValueError("The end of a turn must not overlap itself")

    @property
    def control_strings(self) -> list[str]:
        return [
            self.opening,
            self.end_of_turn,
            self.other_heading,
            *(role.heading for role in self.roles),
        ]

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block_turns: int = 64,
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``position``, ``role``, ``in_order``, ``accepted`` and ``segments``.

    ``in_order`` flags a valid transition from the previous role, ``accepted`` flags a last turn in a
    final state, and each segment is a ``text`` with a ``loss`` flag. All rows are formatted, including
    duplicate and out-of-order turns. Ties are broken by role and text, null turn numbers sort last,
    null text is treated as empty, and rows with a null conversation id form one conversation.

    Long conversations are partitioned into blocks of ``block_turns`` turn numbers. Only each block's
    size and last state are sent to a single task, to derive the next block's offset and initial state.
    """
    role_names = [role.name for role in template.roles]
    normalized_df = turns_df.select(
        F.struct(F.col(conversation_column).alias("id")).alias("chat"),
        F.coalesce(
            F.floor(F.col(order_column) / block_turns), F.lit(_LAST_BLOCK_ID)
        ).alias("block"),
        F.col(order_column).alias("turn"),
        F.col(role_column).alias("role"),
        F.when(F.col(role_column).isin(role_names), F.col(role_column))
        .otherwise(OTHER)
        .alias("state"),
        null_to_empty(text_column).alias("text"),
    )
    chat_window = Window.partitionBy("chat").orderBy("block")
    blocks_df = (
        normalized_df.groupBy("chat", "block")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role", "state"))["state"].alias("last_state"),
        )
        .withColumns(
            {
                "n_before": F.sum("size").over(chat_window) - F.col("size"),
                "first_state": F.lag("last_state", default=START).over(chat_window),
                "is_last": F.lead("block").over(chat_window).isNull(),
            }
        )
    )
    block_window = Window.partitionBy("chat", "block").orderBy("turn", "role", "text")
    row_num = F.row_number().over(block_window)
    prev_state = F.coalesce(F.lag("state").over(block_window), "first_state")
    transitions_df = normalized_df.join(blocks_df, ["chat", "block"]).withColumns(
        {"number": row_num, "before": prev_state}
    )
    transition_checks = {
        role.name: F.col("before").isin(list(role.after)) for role in template.roles
    }
    is_last = F.col("is_last") & (F.col("number") == F.col("size"))
    return transitions_df.select(
        F.col("chat.id").alias("conv_id"),
        (F.col("n_before") + F.col("number") - 1).alias("position"),
        "role",
        _case_when(F.col("state"), transition_checks, F.lit(False)).alias("in_order"),
        (is_last & F.col("state").isin(list(template.final_states))).alias("accepted"),
        _transition_segments(template).alias("segments"),
    )


def validate_conversations(formatted_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``format_turns`` output into a ``valid`` flag and the first out-of-order position per conversation."""
    return formatted_df.groupBy("conv_id").agg(
        (F.every("in_order") & F.some("accepted")).alias("valid"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias(
            "first_out_of_order"
        ),
        *extra_aggs,
    )


def assemble_conversations(formatted_df: DataFrame) -> DataFrame:
    """Extend ``validate_conversations`` with all ``segments`` and the full ``text``, which must fit in one row."""
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    conversations_df = validate_conversations(
        formatted_df, F.flatten(sorted_turns["segments"]).alias("segments")
    )
    return conversations_df.withColumn("text", F.array_join("segments.text", ""))


def parse_conversation(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` structs."""
    roles_by_heading = {role.heading: F.lit(role.name) for role in template.roles}

    def parse_turn(turn: Column, heading: Column) -> Column:
        other_name = F.url_decode(
            unescape(F.substr(heading, F.lit(len(template.other_heading) + 2)))
        )
        role = _case_when(
            heading,
            roles_by_heading,
            F.when(heading != template.other_heading, other_name),
        )
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(heading) + 2)).alias("text"),
        )

    turns = F.split(
        F.substr(text, F.lit(len(template.opening) + 2)),
        re.escape(f"{template.end_of_turn}\n"),
    )
    return F.transform(
        F.array_remove(turns, ""),
        lambda turn: let(
            F.substring_index(turn, "\n", 1), lambda heading: parse_turn(turn, heading)
        ),
    )


def _transition_segments(template: ChatTemplate) -> Column:
    """Build the segments emitted on the transition from state ``before`` to ``state``."""
    other_heading = F.concat_ws(
        " ", F.lit(template.other_heading), template.escape(F.url_encode("role"))
    )
    heading = _case_when(
        F.col("state"),
        {role.name: F.lit(role.heading) for role in template.roles},
        other_heading,
    )
    opening = F.when(F.col("before") == START, f"{template.opening}\n").otherwise("")
    has_loss = F.col("state").isin([role.name for role in template.roles if role.loss])
    segments = (
        (F.concat(opening, heading, F.lit("\n")), F.lit(False)),
        (template.escape(F.col("text")), has_loss),
        (F.lit(f"{template.end_of_turn}\n"), has_loss & F.lit(template.loss_on_end)),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _case_when(key: Column, cases: Mapping[str, Column], otherwise: Column) -> Column:
    for value, result in cases.items():
        otherwise = F.when(key == value, result).otherwise(otherwise)
    return otherwise
