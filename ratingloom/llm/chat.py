"""Format conversations for training and generate the corresponding loss mask.

A template defines a finite-state machine whose states are the roles: the allowed transitions, the
accepting states, and the output of each transition. The machine processes chunks of a conversation
independently; only the final state of each chunk is passed to the next.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice, permutations, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema
from ratingloom.llm.corpus import null_to_empty

# The state before the first turn.
START_STATE = None
TURNS_PER_CHUNK = 1024
ROWS_PER_BATCH = 1000

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, well_ordered boolean"
)


@dataclass(frozen=True)
class Role:
    """A chat role's markers, allowed previous states, and termination and training flags."""

    opening: str
    closing: str
    follows: tuple[str | None, ...]
    may_end: bool = False
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, the conversation start marker, and fallback markers for unknown roles.

    An unknown role is rendered as its name and text, delimited by the three `stray` markers.
    With `train_closing`, the loss mask also includes the closing marker of a trained role.
    """

    roles: Mapping[str, Role]
    beginning: str = "<s>"
    stray: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    train_closing: bool = False

    def __post_init__(self):
        markers = self.markers
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs at least two characters, and no backslash")
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        if any(a in b for a, b in permutations(markers, 2)) or any(
            marker.startswith(suffix) for marker, suffix in product(markers, suffixes)
        ):
            raise ValueError(
                "markers must differ, and none may hold or overlap another"
            )

    @property
    def markers(self) -> list[str]:
        """All markers used by this template."""
        paired = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return [self.beginning, *paired, *self.stray]

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each marker."""
        marker_pattern = "|".join(rf"\Q{marker}\E" for marker in self.markers)
        return F.regexp_replace(text, rf"(?s)(?={marker_pattern}|\\).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` and return the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": Role("<<SYS>>", "<</SYS>>", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[REPLY]", "</s>", follows=("user",), may_end=True, trained=True
        ),
    }
)


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Each output row has `conv_id`, a zero-based `position`, `segments` (`text`, `loss`), and
    `in_order`: whether the role transition is valid and, for the last row, ends in an accepting
    state. Concatenating the segments by position gives the formatted conversation. The output is
    partitioned by `conv_id` and `stretch` (chunk ID); `is_split` flags multi-chunk conversations.

    Out-of-order rows are flagged but still formatted. Null text is treated as empty, and long text
    is not truncated. A null role is treated as an unknown role with an empty name. Null turns sort
    last, ties on turn are broken by role and text, and duplicates are kept. Rows with a null
    `conv_id` are dropped, and empty input gives empty output. A task processes at most
    `stretch_turns` turn numbers at a time. Other columns are ignored.
    """
    chunk_id = F.coalesce(
        F.expr(f"turn DIV {stretch_turns}"), F.lit(2**63 - 1)
    ).alias("stretch")
    valid_df = conversations.filter(F.col("conv_id").isNotNull())
    turns_df = valid_df.select(
        "conv_id", chunk_id, "turn", "role", null_to_empty("text")
    )
    sort_keys = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    chunk_window = Window.partitionBy("conv_id", "stretch").orderBy(*sort_keys)
    role = F.coalesce("role", F.lit(""))
    position = F.col("n_before") + F.row_number().over(chunk_window) - 1
    transitions_df = turns_df.join(
        _chunk_entry_states(turns_df), ["conv_id", "stretch"]
    ).select(
        "conv_id",
        "stretch",
        "is_split",
        "text",
        role.alias("role"),
        F.coalesce(F.lag(role).over(chunk_window), "entry_state").alias("state"),
        position.alias("position"),
        (position == F.col("n_turns") - 1).alias("is_last"),
    )
    return transitions_df.select(
        "conv_id",
        "position",
        _emitted_segments(template).alias("segments"),
        _is_valid_transition(template).alias("in_order"),
        "stretch",
        "is_split",
    )


def parse_and_digest(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_turns` by its markers and hash the resulting training data.

    Returns, for each `conv_id`: `n_turns` and `turns_sha256`, computed over the newline-terminated
    role and text of each parsed turn; `loss_chars` and `loss_sha256` of the unescaped text included
    in the loss; `formatted_chars`; and the `well_ordered` flag. Hashing is sequential, so each
    conversation streams through one task in constant memory. When called directly after
    `format_turns`, only multi-chunk conversations need a shuffle.
    """
    schema = arrow_schema(DIGEST_SCHEMA)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = TurnParser(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group, parser)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while records := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*records))), schema)

    def compute_digests(df: DataFrame, *keys: str) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "position")
        return sorted_df.select("conv_id", "segments", "in_order").mapInArrow(
            hash_rows, DIGEST_SCHEMA
        )

    # Spark skips the shuffle when the data already has the requested partitioning.
    single_chunk_df = compute_digests(
        formatted_df.filter("NOT is_split"), "conv_id", "stretch"
    )
    return single_chunk_df.union(
        compute_digests(formatted_df.filter("is_split"), "conv_id")
    )


class TurnParser:
    """Parses formatted text back into turns using only the template's markers."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._marker = re.compile(f"({'|'.join(map(re.escape, template.markers))})")
        self._opened_by = {role.opening: name for name, role in template.roles.items()}

    def turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn."""
        unescape = self._template.unescape
        parts = self._marker.split(formatted_text)
        for before, marker, after in zip(parts[0::2], parts[1::2], parts[2::2]):
            if marker in self._opened_by:
                yield self._opened_by[marker], unescape(after)
            elif marker == self._template.stray[1]:
                yield unescape(before), unescape(after)


def _chunk_entry_states(turns_df: DataFrame) -> DataFrame:
    """Return each chunk's `entry_state`, row offset `n_before`, total `n_turns` and `is_split`."""
    last_turn = F.max(F.struct(F.isnull("turn"), "turn", F.isnull("role"), "role"))
    chunks_df = turns_df.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("n"),
        F.coalesce(last_turn["role"], F.lit("")).alias("exit_state"),
    )
    conv_window = Window.partitionBy("conv_id")
    return chunks_df.select(
        "conv_id",
        "stretch",
        F.lag("exit_state").over(conv_window.orderBy("stretch")).alias("entry_state"),
        (F.sum("n").over(conv_window.orderBy("stretch")) - F.col("n")).alias(
            "n_before"
        ),
        F.sum("n").over(conv_window).alias("n_turns"),
        (F.count("*").over(conv_window) > 1).alias("is_split"),
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    """Check that `role` can follow `state` and, on the last turn, is an accepting state."""
    is_valid = F.lit(False)
    for name, role in template.roles.items():
        for state in role.follows:
            matches = (F.col("role") == name) & F.col("state").eqNullSafe(state)
            is_valid |= matches if role.may_end else matches & ~F.col("is_last")
    return is_valid


def _emitted_segments(template: ChatTemplate) -> Column:
    """Build the segments emitted by the transition from `state` to `role`."""

    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    text, (prefix, separator, suffix) = template.escape(F.col("text")), template.stray
    header = F.concat(F.lit(prefix), template.escape(F.col("role")), F.lit(separator))
    segments = F.array(make_segment(header), make_segment(text), make_segment(suffix))
    for name, role in template.roles.items():
        closing = make_segment(role.closing, role.trained and template.train_closing)
        role_segments = F.array(
            make_segment(role.opening), make_segment(text, role.trained), closing
        )
        segments = F.when(F.col("role") == name, role_segments).otherwise(segments)
    start_segments = F.array_repeat(
        make_segment(template.beginning), F.isnull("state").cast("int")
    )
    return F.concat(start_segments, segments)


def _digest_conversation(
    conv_id: int, rows: Iterable[dict], parser: TurnParser
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    in_order = True
    for row in rows:
        formatted_text = "".join(segment["text"] for segment in row["segments"])
        for role, text in parser.turns(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        escaped_text = "".join(
            segment["text"] for segment in row["segments"] if segment["loss"]
        )
        loss_text = ChatTemplate.unescape(escaped_text)
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        n_chars += len(formatted_text)
        in_order &= row["in_order"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        in_order,
    )
