"""Format conversations for training with a chat template, validating their role order with a state machine.

The state is the role of the previous turn, so validating a turn only requires its predecessor. That is a running
aggregate, which ``with_running_aggregates`` computes in slices for very long conversations. The data stays at one row
per turn throughout, and formatting is done in Spark SQL.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkrisk.llm.texts import named
from sparkrisk.operators.ordered import (
    group_sum,
    max_before,
    running_sum,
    with_running_aggregates,
)

_ESCAPE = "\\"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 1000


@dataclass(frozen=True)
class Role:
    """A chat role: its opening and closing markers, allowed state transitions and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation's start marker, its roles, and the three markers that delimit an unknown role's name and text.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of each marker.
    Escaped text therefore never contains a marker, and the escaping is reversible.
    """

    beginning: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]

    def __post_init__(self):
        openings = [
            self.beginning,
            self.other_role[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            if len(marker) < 2 or _ESCAPE in marker:
                raise ValueError(
                    f"The marker {marker!r} needs two characters or more, and no backslash"
                )
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if overlaps or (marker != other and marker in other):
                raise ValueError(f"The markers {marker!r} and {other!r} overlap")

    @cached_property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.other_role, *role_markers})

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers in a text column."""
        for reserved in (_ESCAPE, *self.markers):
            text = replace(
                text, lit(reserved), lit(reserved[0] + _ESCAPE + reserved[1:])
            )
        return text

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse one or more complete formatted turns into (role, text) pairs."""
        parts = self._marker_pattern.split(formatted_text)
        fields = zip(parts[1::2], map(self.unescape, parts[2::2]))
        for marker, text in fields:
            if marker == self.beginning:
                continue
            if marker == self.other_role[0]:
                role, (_, text), closing = text, next(fields), self.other_role[2]
            else:
                role = self._roles_by_opening[marker]
                closing = self.roles[role].closing
            if next(fields, None) != (closing, ""):
                raise ValueError(f"A turn of {role!r} doesn't end with {closing!r}")
            yield role, text

    @cached_property
    def _marker_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})")

    @cached_property
    def _roles_by_opening(self) -> dict[str, str]:
        return {role.opening: name for name, role in self.roles.items()}


INSTRUCT_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",), may_start=True),
        "user": Role(
            "[INST]",
            "[/INST]",
            followed_by=("assistant",),
            may_start=True,
            may_end=True,
        ),
        "assistant": Role(
            "[REPLY]", "</s>", followed_by=("user",), may_end=True, loss_on_text=True
        ),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Apply the chat template to each turn and validate the role order.

    Returns one row per turn: ``conv_id``, 1-based ``position``, ``role``, ``segments``, ``violation`` and ``is_valid``.
    ``segments`` holds the turn's markers and escaped text as (``text``, ``loss``) structs; concatenated by position,
    they form the conversation. ``violation`` is ``unknown_role``, ``bad_start``, ``bad_order``, ``bad_end`` or null,
    and ``is_valid`` is true if the whole conversation has no violations. Invalid conversations are still formatted.

    A null role or text is treated as empty, and rows with a null id form one conversation. Null turn numbers sort last.
    Turns with duplicate numbers are all kept, ordered by role and then by content. Other columns are ignored.
    """
    df = turns.select(
        named(id_column).alias("conv_id"),
        named(order_column).isNull().alias("is_unnumbered"),
        named(order_column).alias("turn"),
        coalesce(make_valid_utf8(named(role_column)), lit("")).alias("role"),
        coalesce(make_valid_utf8(named(text_column)), lit("")).alias("text"),
    )
    # with_running_aggregates samples its sort keys, so identify each text by a compact prefix and hash.
    df = df.withColumn(
        "content", expr("struct(left(text, 32) AS opening, xxhash64(text) AS hash)")
    )
    order = ["is_unnumbered", "turn", "role"]
    violation_sql = _build_violation_sql(template)
    df = with_running_aggregates(
        df,
        ["conv_id"],
        [*order, "content"],
        {
            "position": running_sum("1"),
            "n_turns": group_sum("1"),
            "state": max_before(f"struct({', '.join(order)})"),
        },
        {"n_violations": group_sum(f"int({violation_sql} IS NOT NULL)")},
        is_stored=True,
    )
    return df.select(
        "conv_id",
        "position",
        "role",
        _build_segments(template).alias("segments"),
        expr(f"{violation_sql} AS violation"),
        expr("n_violations = 0 AS is_valid"),
    )


def audit_formatted_turns(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Audit the output of ``format_turns`` using only its segments, returning one row of digests per conversation.

    ``turns_sha256`` hashes each parsed turn as role, newline, text, newline. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text selected by the loss mask, and ``formatted_chars`` counts all code points. Digests are
    order-dependent, so each conversation is streamed through a single task without accumulating its turns in memory.
    """
    schema = StructType(
        [
            formatted_df.schema["conv_id"],
            formatted_df.schema["is_valid"],
            *StructType.fromDDL(_DIGEST_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id", "is_valid"))
        digests = (
            (*key, *_compute_digests(turns, template)) for key, turns in conversations
        )
        for digest_batch in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(list(zip(*digest_batch)), schema=arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.select("conv_id", "is_valid", "segments").mapInArrow(
        digest_conversations, schema
    )


def _build_violation_sql(template: ChatTemplate) -> str:
    """Build the SQL that checks a turn's ``role`` and the previous turn's ``state`` against the transition table."""

    def role_in(names: Collection[str]) -> str:
        return (
            f"role IN ({', '.join(map(_to_sql_literal, names))})" if names else "false"
        )

    roles = template.roles.items()
    transitions = " ".join(
        f"WHEN {_to_sql_literal(name)} THEN {role_in(role.followed_by)}"
        for name, role in roles
    )
    return f"""CASE
        WHEN NOT {role_in(template.roles)} THEN 'unknown_role'
        WHEN position = 1 AND NOT {role_in([name for name, role in roles if role.may_start])} THEN 'bad_start'
        WHEN NOT (CASE state.role {transitions} ELSE true END) THEN 'bad_order'
        WHEN position = n_turns AND NOT {role_in([name for name, role in roles if role.may_end])} THEN 'bad_end'
    END"""


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_segments(template: ChatTemplate) -> Column:
    def segment(text: str | Column, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    text = template.escape(col("text"))
    escaped_role = template.escape(col("role"))
    opening, separator, closing = template.other_role
    segments = array(*map(segment, (opening, escaped_role, separator, text, closing)))
    for role_name, role in template.roles.items():
        parts = (
            segment(role.opening),
            segment(text, role.loss_on_text),
            segment(role.closing, role.loss_on_closing),
        )
        segments = when(col("role") == role_name, array(*parts)).otherwise(segments)
    prefix = F.slice(array(segment(template.beginning)), 1, expr("int(position = 1)"))
    return concat(prefix, segments)


def _compute_digests(
    turns: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segments in map(itemgetter("segments"), turns):
        formatted_text = "".join(segment["text"] for segment in segments)
        formatted_chars += len(formatted_text)
        for role, text in template.parse(formatted_text):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in segments
            if segment["loss"]
        )
        loss_chars += len(loss_text)
        loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
