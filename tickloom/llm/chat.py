"""Format conversations as training windows of whole turns within a token budget.

Prefix sums of the token counts determine how many new turns fit into a window. Each window first
repeats the active system turn and a few turns of history. The loss covers only new assistant
turns, so every response is trained on exactly once.
"""

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom import settings
from tickloom.llm import arrays
from tickloom.operators import skew
from tickloom.operators.series import Series, running_count, running_last

SYSTEM, ASSISTANT = "system", "assistant"
# Special tokens of widely used chat models, which their tokenizers would interpret as control tokens.
CONTROL_STRINGS = (
    "<|startoftext|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
SECTION_TURNS = 4096
# When checking a conversation against the per-task size limit, this many bytes count as one extra turn.
TURN_BYTES = 1024
WINDOWS_PER_BATCH = 256
WINDOWS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_EXIT_OFFSETS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "start": pa.int64(), "exits": pa.list_(pa.int32())}
)
TokenCounter = Callable[[Sequence[str]], Sequence[int]]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing`` and newline.

    Markers and ``reserved`` strings in the text are escaped by inserting a backslash after their
    first character. Any that already have backslashes there get one more, so escaping is reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = CONTROL_STRINGS

    @cached_property
    def _escapable(self) -> re.Pattern:
        control_strings = (self.opening, self.closing, *self.reserved)
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*(?={re.escape(token[1:])})"
                for token in control_strings
            )
        )

    def escape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0].removesuffix("\\"), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        return (
            f"{self.opening}{quote(role, safe=' ')}\n",
            self.escape(text),
            f"{self.closing}\n",
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted window into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.opening).partition("\n")
            for turn in formatted.split(f"{self.closing}\n")[:-1]
        )
        return [(unquote(role), self.unescape(text)) for role, _, text in turns]


def format_conversations(
    turns: DataFrame,
    count_tokens: TokenCounter,
    *,
    budget: int = 2048,
    history_turns: int = 2,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows.

    The result has the ``WINDOWS_SCHEMA`` columns plus ``is_spread``. ``first_turn`` is a zero-based
    index into the conversation. A window's first ``repeated_turns`` turns are context. ``loss_spans``
    are code point ranges in its text that cover only the escaped assistant responses. History is
    dropped, oldest first, if the first new turn would not otherwise fit. Turns are never truncated:
    one that does not fit alongside the system turn gets a window with ``n_tokens`` over the budget.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. Every
    turn counts as at least one token.

    A conversation that is too long for one task is split across tasks in sections of ``section_turns``
    and flagged ``is_spread``. Splitting does not change its windows. All other conversations are
    shuffled only once, and the windows of each are contiguous and ordered within a partition.
    """

    def iter_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Iterator[dict]]]:
        rows = _render_turns(batches, template, count_tokens)
        return (
            (key, _add_token_offsets(section))
            for key, section in groupby(rows, itemgetter("conv_id", "start", "stop"))
        )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window
            for (_, *span), section in iter_sections(batches)
            for window in _iter_windows(section, *span, budget, history_turns)
        )
        for chunk in batched(windows, WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), WINDOWS_SCHEMA)

    def find_exit_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (conv_id, start, stop), section in iter_sections(batches):
            yield pa.record_batch(
                [
                    [conv_id],
                    [start],
                    [
                        _compute_exit_offsets(
                            section, start, stop, budget, history_turns
                        )
                    ],
                ],
                _EXIT_OFFSETS_SCHEMA,
            )

    def format_windows(df: DataFrame, is_spread: bool) -> DataFrame:
        return df.mapInArrow(
            format_batches, from_arrow_schema(WINDOWS_SCHEMA)
        ).withColumn("is_spread", F.lit(is_spread))

    def repartition_by_section(df: DataFrame) -> DataFrame:
        num_partitions = settings.shuffle_partitions(turns.sparkSession)
        return df.repartition(num_partitions, "conv_id", "stop").sortWithinPartitions(
            "conv_id", "stop", "place"
        )

    numbered = _number_turns(turns)
    (unsplit_df,) = numbered.wholes
    unsplit_df = unsplit_df.selectExpr(
        "conv_id",
        "0 AS start",
        f"{2**62} AS stop",
        "number - 1 AS place",
        "role",
        "text",
    )
    windows = format_windows(
        unsplit_df.sortWithinPartitions("conv_id", "place"), is_spread=False
    )
    if numbered.cut is None:
        return windows
    sections_df = _split_into_sections(
        numbered.cut, section_turns, before=history_turns, after=budget
    )
    entry_offsets_df = _resolve_entry_offsets(
        repartition_by_section(sections_df).mapInArrow(
            find_exit_offsets, from_arrow_schema(_EXIT_OFFSETS_SCHEMA)
        )
    )
    aligned_df = skew.attach(
        sections_df, entry_offsets_df, ["conv_id", "start"]
    ).withColumn("start", F.col("start") + F.col("entry"))
    return windows.union(
        format_windows(repartition_by_section(aligned_df), is_spread=True)
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute a ``DIGESTS_SCHEMA`` row per conversation from the unmodified output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256``
    covers all text in the loss spans. Both hash unescaped text, so they can be compared with the source.
    """

    # SHA-256 is sequential, so a conversation's windows stream through one task, a batch at a time.
    def compute_digest(conv_id: int, conv_windows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
        )
        for window in conv_windows:
            for role, text in template.parse(window["text"])[
                window["repeated_turns"] :
            ]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            for span in window["loss_spans"]:
                response = template.unescape(
                    window["text"][span["start"] : span["end"]]
                )
                loss_hash.update(response.encode())
                row["loss_chars"] += len(response)
            row["formatted_chars"] += len(window["text"])
            row["n_windows"] += 1
        return row | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in arrays.split_batches(batches) for row in batch.to_pylist()
        )
        for chunk in batched(
            (compute_digest(*group) for group in groupby(rows, itemgetter("conv_id"))),
            1000,
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), DIGESTS_SCHEMA)

    repartitioned_df = (
        windows.where("is_spread")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        windows.where("NOT is_spread")
        .union(repartitioned_df)
        .mapInArrow(digest_batches, from_arrow_schema(DIGESTS_SCHEMA))
    )


def _number_turns(turns: DataFrame) -> Series:
    """Add each turn's one-based ``number`` and the active ``system`` prompt."""
    df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        arrays.sanitize_text("role").alias("role"),
        arrays.sanitize_text().alias("text"),
    )
    sizes_df = df.groupBy("conv_id").agg(
        F.ceil(F.sum(1 + F.octet_length("text") / TURN_BYTES)).alias("count")
    )
    series = Series.of(
        df, ["conv_id"], ["is_unnumbered", "turn", "role", "text"], sizes=sizes_df
    )
    active_system = running_last(F.when(F.col("role") == SYSTEM, F.col("text")))
    return series.with_running(number=running_count(), system=active_system)


def _split_into_sections(
    numbered_df: DataFrame, section_turns: int, before: int, after: int
) -> DataFrame:
    """Split conversations into sections of the turns from ``start`` to ``stop``, with overlap on both sides.

    The turn at ``start`` carries the active system prompt.
    """
    position = F.col("number") - 1
    section_ids = F.sequence(
        *(
            F.floor(bound / section_turns)
            for bound in (F.greatest(position - after, F.lit(0)), position + before)
        )
    )
    start = F.col("section") * section_turns
    return numbered_df.withColumn("section", F.explode(section_ids)).select(
        "conv_id",
        start.alias("start"),
        (start + section_turns).alias("stop"),
        position.alias("place"),
        "role",
        "text",
        F.when((position == start) & (F.col("role") != SYSTEM), F.col("system")).alias(
            "system"
        ),
    )


def _compute_exit_offsets(
    turns: Iterable[dict], start: int, stop: int, budget: int, history_turns: int
) -> list[int]:
    """Map each possible offset of this section's first window to the offset of the next section's first window."""
    turns = [turn | {"text": None, "parts": None} for turn in turns]
    overlap = start - turns[0]["place"]
    exit_offsets = {}
    for offset in reversed(range(min(stop - start, len(turns) - overlap))):
        next_offset = (
            _find_window_span(turns, offset + overlap, budget, history_turns)[1]
            - overlap
        )
        exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
    return [
        max(exit_offsets.get(entry, entry) - (stop - start), 0)
        for entry in range(max(budget, 1))
    ]


def _resolve_entry_offsets(exit_offsets_df: DataFrame) -> DataFrame:
    """Compute ``entry``, the turn offset of each section's first window, by scanning one row per section in order."""

    def propagate_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry = 0
        for batch in batches:
            entries = []
            for start, exit_offsets in zip(
                batch["start"].to_pylist(), batch["exits"], strict=True
            ):
                entries.append(entry if start else 0)
                entry = exit_offsets[entries[-1]].as_py()
            yield batch.drop_columns("exits").append_column(
                "entry", pa.array(entries, pa.int32())
            )

    sorted_df = exit_offsets_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "start"
    )
    return sorted_df.mapInArrow(
        propagate_offsets, "conv_id bigint, start bigint, entry int"
    )


def _render_turns(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    count_tokens: TokenCounter,
) -> Iterator[dict]:
    """Yield rows with their rendered ``parts`` and ``tokens`` count. A row's ``system`` prompt becomes a nested turn."""
    for batch in arrays.split_batches(batches):
        rows = batch.to_pylist()
        system_turns = []
        for row in rows:
            if row.get("system") is not None:
                row["system"] = {"role": SYSTEM, "text": row["system"]}
                system_turns.append(row["system"])
        for turn in rows + system_turns:
            turn["parts"] = template.render(turn["role"], turn["text"])
        counts = count_tokens(["".join(turn["parts"]) for turn in rows + system_turns])
        for turn, count in zip(rows + system_turns, counts, strict=True):
            turn["tokens"] = max(int(count), 1)
        yield from rows


def _add_token_offsets(turns: Iterable[dict]) -> Iterator[dict]:
    """Add each turn's cumulative token offsets (``before`` and ``end``) and the active system turn (``in_force``)."""
    total, active_system = 0, None
    for turn in turns:
        active_system = (
            turn if turn["role"] == SYSTEM else turn.get("system") or active_system
        )
        yield turn | {
            "before": total,
            "end": (total := total + turn["tokens"]),
            "in_force": active_system,
        }


def _find_window_span(
    turns: list[dict], start: int, budget: int, history_turns: int
) -> tuple[list[dict], int]:
    """Return the context turns and the exclusive end index of the window that begins at ``start``."""
    new_turn, history_start = turns[start], start
    system_turns = (
        [new_turn["in_force"]]
        if new_turn["in_force"] and new_turn["role"] != SYSTEM
        else []
    )
    remaining_budget = budget - sum(turn["tokens"] for turn in system_turns)
    for previous in reversed(turns[max(start - history_turns, 0) : start]):
        # History stops at a system turn, which would otherwise appear to apply to the turns before it.
        if (
            SYSTEM in (new_turn["role"], previous["role"])
            or new_turn["end"] - previous["before"] > remaining_budget
        ):
            break
        history_start -= 1
    stop = bisect_right(
        turns,
        turns[history_start]["before"] + remaining_budget,
        lo=start + 1,
        key=itemgetter("end"),
    )
    return system_turns + turns[history_start:start], stop


def _iter_windows(
    turns: Iterable[dict], start: int, stop: int, budget: int, history_turns: int
) -> Iterator[dict]:
    """Yield consecutive windows from position ``start`` that begin before ``stop``, buffering about one at a time."""
    buffer: list[dict] = []
    for turn in chain(turns, [None]):
        buffer += [turn] if turn and start < stop else []
        while (
            buffer
            and start < stop
            and (index := start - buffer[0]["place"]) < len(buffer)
        ):
            if turn and turn["end"] - buffer[index]["before"] <= budget:
                break
            context_turns, end = _find_window_span(buffer, index, budget, history_turns)
            yield _build_window(context_turns, buffer[index:end])
            start = start + end - index
            buffer = buffer[max(end - history_turns, 0) :]


def _build_window(context_turns: list[dict], new_turns: list[dict]) -> dict:
    parts = [part for turn in context_turns + new_turns for part in turn["parts"]]
    end_offsets = list(accumulate(map(len, parts)))
    assistant_prefix_indices = (
        3 * position
        for position, turn in enumerate(new_turns, len(context_turns))
        if turn["role"] == ASSISTANT
    )
    return {
        "conv_id": new_turns[0]["conv_id"],
        "first_turn": new_turns[0]["place"],
        "text": "".join(parts),
        "n_tokens": sum(turn["tokens"] for turn in context_turns + new_turns),
        "repeated_turns": len(context_turns),
        "loss_spans": [
            {"start": end_offsets[index], "end": end_offsets[index + 1]}
            for index in assistant_prefix_indices
        ],
    }
