"""Format conversations for training: validate turn order, apply a chat template and set loss masks.

Formatting uses only built-in functions and does not shuffle text. Validation reads only turn
numbers and roles, partitioned into blocks so that long conversations are spread across tasks.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    inline,
    lag,
    min_by,
    row_number,
    struct,
)

from layerwise.functions.sql import any_of, literal
from layerwise.llm.runtime import map_rows, stage
from layerwise.operators.joins import apply_join_hint

# Turns are validated in blocks of 2**BLOCK_BITS turn numbers.
BLOCK_BITS = 10


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine for turn order. The state is the previous role, initially None."""

    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def violation(self, state: str, role: str, is_last: str) -> str:
        """Build SQL that returns a transition's violation type, or null if it is valid."""
        known_roles = sorted(
            {
                next_role
                for next_roles in self.transitions.values()
                for next_role in next_roles
            }
        )
        is_allowed = any_of(
            f"{state} <=> {'NULL' if prev_role is None else literal(prev_role)} AND {_role_in_sql(role, next_roles)}"
            for prev_role, next_roles in self.transitions.items()
        )
        return f"""CASE WHEN NOT {_role_in_sql(role, known_roles)} THEN 'unknown_role'
            WHEN NOT {is_allowed} THEN 'out_of_order'
            WHEN {is_last} AND NOT {_role_in_sql(role, self.final)} THEN 'unfinished' END"""


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters and which segments contribute to the training loss.

    Control tokens in message text are escaped by inserting a backslash after their first character,
    even if backslashes are already there. Escaping is reversible and leaves other text unchanged.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self):
        reserved_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or reserved_chars & set(token[1:]) for token in self.controls
        ):
            raise ValueError(
                "No control string may hold a backslash or the start of one."
            )
        if not (
            self.opening.startswith(self.controls)
            and self.closing.startswith(self.controls)
        ):
            raise ValueError(
                "The opening and the closing must start with a control string."
            )
        if self.opening.count("{role}") != 1 or not re.search(
            r"\{role}[^\w.*%+-]", self.opening
        ):
            raise ValueError(
                "The opening must hold {role} once, followed by a separator."
            )

    def segments(self, role: str, text: str) -> str:
        """Build SQL for a turn's segments, as an array of structs with `text` and a `loss` flag."""
        prefix, suffix = map(literal, self.opening.split("{role}"))
        is_trained = _role_in_sql(role, self.trained_roles)
        parts = [
            (f"concat({prefix}, url_encode({role}), {suffix})", "false"),
            (self.escape(text), is_trained),
            (literal(self.closing), is_trained if self.train_on_closing else "false"),
        ]
        structs = (f"struct({text} AS text, {loss} AS loss)" for text, loss in parts)
        return f"array({', '.join(structs)})"

    def escape(self, text: str) -> str:
        """Build SQL that escapes the control tokens in `text`."""
        for token in self.controls:
            pattern = rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            text = rf"regexp_replace({text}, {literal(pattern)}, r'$0\\')"
        return text

    def unescape(self, text: str) -> str:
        """Reverse control token escaping in a Python string."""
        for token in self.controls:
            pattern = rf"({re.escape(token[0])})\\(?=\\*{re.escape(token[1:])})"
            text = re.sub(pattern, r"\1", text)
        return text

    def turn_pattern(self) -> re.Pattern:
        """Compile a regex for one formatted turn that captures its encoded role and escaped text."""
        prefix, suffix = map(re.escape, self.opening.split("{role}"))
        return re.compile(
            f"{prefix}(.*?){suffix}(.*?){re.escape(self.closing)}", re.DOTALL
        )


@dataclass(frozen=True)
class FormattedChats:
    """Result of `format_chats`: all `turns` with their `segments`, and turn order `violations`."""

    template: ChatTemplate
    turns: DataFrame
    violations: DataFrame

    def valid_turns(self) -> DataFrame:
        """Return the turns of conversations that have no turn order violations."""
        invalid_ids_df = apply_join_hint(
            stage(self.violations.selectExpr("conv_id AS id").distinct())
        )
        return self.turns.join(invalid_ids_df, expr("conv_id <=> id"), "left_anti")


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> FormattedChats:
    """Validate and format turns given as rows of `conv_id`, `turn`, `role` and `text`.

    `text` is replaced by `segments`: the opening delimiter, escaped text and closing delimiter,
    each with a `loss` flag. Each `violation` is reported with its `conv_id` and zero-based
    `position`, and validation continues from that turn's role.

    Null texts and roles become empty strings. Roles are URL-encoded so they cannot break the
    delimiter. Null turn numbers sort last, ties are ordered by role and then text, and duplicate
    rows are kept. Rows with a null `conv_id` form one conversation. Text is never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    turns_df = turns_df.selectExpr(
        "conv_id",
        "turn",
        "nvl(role, '') AS role",
        "make_valid_utf8(nvl(text, '')) AS text",
    )
    violation_expr = template.order.violation("state", "role", "is_last")
    validated_df = _add_turn_states(turns_df).selectExpr(
        "conv_id", "position", f"{violation_expr} AS violation"
    )
    segments_expr = f"{template.segments('role', 'text')} AS segments"
    return FormattedChats(
        template,
        turns_df.selectExpr("conv_id", "turn", "role", segments_expr),
        validated_df.dropna(subset="violation"),
    )


def audit_chats(chats: FormattedChats) -> DataFrame:
    """Parse each conversation back from its formatted text and compute checksums and counts.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the unescaped text that contributes to the loss.
    `formatted_chars` counts all characters, and `violation` is the first turn order violation.
    Hashing is sequential, so each conversation streams through a single task, one turn at a time.
    """
    template = chats.template
    pattern = chats.template.turn_pattern()

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            buffer = ""
            turn_count = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, is_trained in segments:
                formatted_chars += len(text)
                if is_trained:
                    loss_hash.update((unescaped := template.unescape(text)).encode())
                    loss_chars += len(unescaped)
                buffer += text
                while template.closing in buffer and (
                    turn_match := pattern.match(buffer)
                ):
                    role = unquote_plus(turn_match[1])
                    content = template.unescape(turn_match[2])
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    turn_count = turn_count + 1
                    buffer = buffer[turn_match.end() :]
            yield conv_id, turn_count, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "segments"]
    sorted_df = chats.turns.repartition("conv_id").sortWithinPartitions(sort_keys)
    checksums_df = map_rows(
        sorted_df.select("conv_id", inline("segments")),
        audit_partition,
        f"""conv_id {dict(sorted_df.dtypes)["conv_id"]}, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long""",
    )
    first_violation = min_by("violation", "position").alias("violation")
    violations_df = chats.violations.groupBy(col("conv_id").alias("id")).agg(
        first_violation
    )
    return checksums_df.join(violations_df, expr("conv_id <=> id"), "left").drop("id")


def _add_turn_states(turns_df: DataFrame) -> DataFrame:
    """Add each turn's `position`, `state` (the previous role) and `is_last` flag."""
    block_expr = (
        f"struct(conv_id, turn IS NULL, shiftright(turn, {BLOCK_BITS})) AS block"
    )
    turns_df = turns_df.selectExpr("conv_id", "turn", "role", block_expr)
    conv_window = Window.partitionBy("block.conv_id")
    ordered_conv_window = conv_window.orderBy("block")
    blocks_df = (
        turns_df.groupBy("block")
        .agg(count("*").alias("size"), F.max(struct("turn", "role")).alias("last"))
        .select(
            "block",
            lag("last.role").over(ordered_conv_window).alias("entry_state"),
            (F.sum("size").over(ordered_conv_window) - col("size")).alias("earlier"),
            F.sum("size").over(conv_window).alias("total"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role")
    return (
        turns_df.withColumns(
            {
                "rank": row_number().over(block_window),
                "previous": lag("role").over(block_window),
            }
        )
        .join(blocks_df, "block")
        .selectExpr(
            "*",
            "earlier + rank - 1 AS position",
            "coalesce(previous, entry_state) AS state",
            "earlier + rank = total AS is_last",
        )
    )


def _role_in_sql(role: str, roles: tuple[str, ...] | list[str]) -> str:
    return any_of(f"{role} = {literal(role_name)}" for role_name in roles)
