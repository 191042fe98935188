"""Chat formatting with loss masks for arbitrary chat templates.

A template is any function from a list of messages to a string. Each conversation prefix is rendered
and diffed against the previous one to find what its last turn added and whether it modified earlier
output. Rendering the turn twice more with placeholder content separates the content from the
surrounding markers. No substring search is used, so content that resembles a marker is safe.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.llm import chat_template
from tocsin.llm.frames import store, as_valid_text
from tocsin.operators.joins import lookup_join
from tocsin.operators.ranking import number_rows_within

Template = Callable[[Sequence[dict]], str]

# Each part after the first is rendered with context: this many turns from the start of the
# conversation, plus this many immediately preceding the part.
CONTEXT_TURNS = 2
ROWS_PER_BATCH = 256

FORMATTED_SCHEMA = """
    part long, n_parts long, formatted string,
    turns array<struct<role: string, begin: int, end: int, text_begin: int, text_end: int>>,
    loss_spans array<struct<begin: int, end: int>>, rewrites_history boolean
"""
AUDIT_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean
"""


@dataclass(frozen=True)
class ChatFormat:
    """Formatting settings: the template, the roles to train on and the maximum turns per row.

    Longer conversations are split into parts. Each part is rendered with a few context turns, which
    are then stripped. Concatenating the parts reproduces the full rendering unless the template
    depends on turns outside that context (e.g. by counting them); raise ``part_turns`` if it does.
    """

    template: Template = chat_template.render
    loss_roles: Collection[str] = ("assistant",)
    part_turns: int = 64

    def __post_init__(self):
        if self.part_turns < CONTEXT_TURNS or self.part_turns % 2:
            raise ValueError(
                "part_turns must be even, so that roles alternate in every part"
            )


def locate_turns(
    template: Template, messages: Sequence[dict], context: Sequence[dict] = ()
) -> tuple[str, list[dict], bool]:
    """Render ``messages`` after ``context`` and compute the span of each turn.

    Returns the added text, the turn spans within it, and whether the template rewrote history.

    Offsets are in code points. If a later turn modifies earlier output, earlier spans are truncated
    at the first change. Content that is overwritten or omitted by the template has no span.
    """
    history = list(context)
    previous = template(history) if history else ""
    offset, turns, rewrites_history = len(previous), [], False
    for message in messages:
        current = template([*history, message])
        begin = (
            len(previous)
            if current.startswith(previous)
            else _common_prefix_length(previous, current)
        )
        if begin < len(previous):
            rewrites_history, offset = True, min(offset, begin)
            turns = [_truncate_bounds(turn, begin) for turn in turns]
        probe_a, probe_b = (
            template([*history, message | {"content": char}]) for char in "12"
        )
        prefix_len = _common_prefix_length(probe_a, probe_b)
        suffix_len = _common_prefix_length(
            probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
        )
        text_span = (
            (prefix_len, max(len(current) - suffix_len, prefix_len))
            if probe_a != probe_b
            else (None, None)
        )
        turns.append(_truncate_bounds((begin, len(current), *text_span), len(current)))
        history.append(message)
        previous = current
    field_names = ("begin", "end", "text_begin", "text_end")
    turn_spans = [
        {"role": message["role"]}
        | {
            name: None if pos is None else pos - offset
            for name, pos in zip(field_names, turn)
        }
        for message, turn in zip(messages, turns)
    ]
    return previous[offset:], turn_spans, rewrites_history


def format_conversations(
    rows: DataFrame, settings: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation part (``part`` of ``n_parts``), with the ``formatted`` text,
    the spans of its ``turns``, the ``loss_spans`` and a ``rewrites_history`` flag.

    Null texts and roles are treated as empty strings, and null ids form a single conversation.
    Null turns sort last, ties are broken by role and text, and duplicate rows are kept as separate
    turns. Empty input produces empty output.
    """
    turns = rows.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        as_valid_text("role").alias("role"),
        as_valid_text("text").alias("content"),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "content"]
    schema = _schema_with_conv_id(rows, FORMATTED_SCHEMA)
    return (
        _split_into_parts(turns, order_by, settings.part_turns)
        .repartition("conversation", "part")
        .sortWithinPartitions("conversation", "part", "place", *order_by)
        .mapInArrow(
            partial(_map_record_batches, partial(_render_parts, settings), schema),
            schema,
        )
    )


def audit_formatted(
    formatted: DataFrame,
    parse: Callable[[str], list[dict]] = chat_template.parse,
    unescape: Callable[[str], str] = chat_template.unescape,
) -> DataFrame:
    """Parse formatted output and checksum each conversation's turns and loss-span text.

    Hashing is sequential, so all parts of a long conversation stream through one task in order.
    """
    parts = formatted.drop("turns")
    multipart = parts.where("n_parts > 1").repartition("conv_id")
    sorted_parts = multipart.sortWithinPartitions("conv_id", "part")
    schema = _schema_with_conv_id(formatted, AUDIT_SCHEMA)
    audit = partial(
        _map_record_batches, partial(_digest_parts, parse, unescape), schema
    )
    return parts.where("n_parts = 1").union(sorted_parts).mapInArrow(audit, schema)


def _split_into_parts(turns: DataFrame, order_by: list, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` and ``place``, replicating it to parts that use it as context."""
    sizes = turns.groupBy("conversation").agg(
        F.ceil(F.count("*") / part_turns).alias("n_parts")
    )
    multipart = store(sizes.where("n_parts > 1")).rows
    defaults = {"n_parts": F.lit(1), "part": F.lit(0), "place": F.lit(0)}
    if multipart.isEmpty():
        return turns.withColumns(defaults)

    # The arrival id is a tiebreaker that lets identical, interchangeable rows spread across tasks.
    multipart_turns = lookup_join(turns, multipart, ["conversation"])
    multipart_turns = store(
        multipart_turns.withColumn("arrival", F.monotonically_increasing_id())
    ).rows
    numbered = number_rows_within(
        multipart_turns, ["conversation"], [*order_by, "arrival"], "place"
    )
    position = F.col("place")
    last_part = F.col("n_parts") - 1
    end_part = F.least(F.floor((position + CONTEXT_TURNS) / part_turns), last_part)
    parts = F.sequence(
        F.floor(position / part_turns),
        F.when(position < CONTEXT_TURNS, last_part).otherwise(end_part),
    )
    single_part = lookup_join(
        turns, multipart, ["conversation"], "left_anti"
    ).withColumns(defaults)
    return single_part.unionByName(
        numbered.drop("arrival").withColumn("part", F.explode(parts))
    )


def _render_parts(settings: ChatFormat, rows: Iterable[dict]) -> Iterator[dict]:
    for (conversation, part), group in groupby(
        rows, itemgetter("conversation", "part")
    ):
        context, messages = [], []
        for row in group:
            is_context = row["place"] < part * settings.part_turns
            message = {"role": row["role"], "content": row["content"]}
            (context if is_context else messages).append(message)
        formatted, turns, rewrites_history = locate_turns(
            settings.template, messages, context
        )
        yield conversation | {
            "part": part,
            "n_parts": row["n_parts"],
            "formatted": formatted,
            "turns": turns,
            "loss_spans": [
                {"begin": turn["text_begin"], "end": turn["text_end"]}
                for turn in turns
                if turn["role"] in settings.loss_roles and turn["text_end"] is not None
            ],
            "rewrites_history": rewrites_history,
        }


def _digest_parts(
    parse: Callable, unescape: Callable, parts: Iterable[dict]
) -> Iterator[dict]:
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        rewrites_history = False
        for part in group:
            formatted = part["formatted"]
            for message in parse(formatted):
                turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = unescape(formatted[span["begin"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted)
            rewrites_history |= part["rewrites_history"]
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
            "rewrites_history": rewrites_history,
        }


def _map_record_batches(
    function: Callable, schema: StructType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's records through ``function`` and yield the results as Arrow batches."""
    records = (record for batch in batches for record in batch.to_pylist())
    for results in batched(function(records), ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(results), to_arrow_schema(schema))


def _schema_with_conv_id(rows: DataFrame, ddl: str) -> StructType:
    id_schema = StructType().add("conv_id", rows.schema["conv_id"].dataType)
    return StructType([*id_schema, *StructType.fromDDL(ddl)])


def _common_prefix_length(a: str, b: str) -> int:
    """Return the length of the longest common prefix."""
    lengths = range(1, min(len(a), len(b)) + 1)
    return bisect_left(lengths, True, key=lambda n: not a.startswith(b[:n]))


def _truncate_bounds(bounds: tuple, limit: int) -> tuple:
    """Clamp a turn's bounds to ``limit``, dropping its text span if that extends past the limit."""
    begin, end, text_begin, text_end = bounds
    if text_end is None or text_end > limit:
        text_begin = text_end = None
    return min(begin, limit), min(end, limit), text_begin, text_end
