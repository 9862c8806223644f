"""Formatting of conversations as training texts with loss masks, each validated by a round-trip parse.

The turns are shuffled once. A typical conversation is processed by one task and becomes one row. A very long one
is range-partitioned by turn and becomes several rows, so that no single task or row has to hold all of it.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewise.functions.sql import aliased_columns
from edgewise.joins import broadcast_or_skew_join
from edgewise.llm.chat_template import CHAT_ML, ChatTemplate, Turn
from edgewise.runtime import materialize

PART_BYTES = 2**22
# Per-turn overhead on top of the role and text, which bounds the number of turns in a part.
TURN_OVERHEAD_BYTES = 64
BATCH_CHARS = 2**21

_FORMATTED_SCHEMA = (
    "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_escaped long"
)
_PARSED_SCHEMA = "conv_id long, part long, position long, role string, text string"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _FormatSettings(NamedTuple):
    template: ChatTemplate
    loss_roles: frozenset[str]
    part_bytes: int


def _map_rows(
    rows: DataFrame, convert: Callable[[Iterable[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Stream each partition's rows through ``convert`` as dictionaries, in small batches to limit memory use."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for row in convert(row for chunk in chunks for row in chunk.to_pylist()):
            pending.append(row)
            size += 256 + len(row.get("text", ""))
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(pending, schema)
                pending, size = [], 0
        yield pa.RecordBatch.from_pylist(pending, schema)

    return rows.mapInArrow(convert_batches, columns)


def _split_into_parts(turns: Iterable[dict], part_bytes: int) -> Iterator[list[dict]]:
    for _, conversation in groupby(turns, key=itemgetter("conv_id")):
        part, size = [], 0
        for turn in conversation:
            if part and size + turn["size"] > part_bytes:
                yield part
                part, size = [], 0
            part.append(turn)
            size += turn["size"]
        yield part


def _format_turns(settings: _FormatSettings, turns: Iterable[dict]) -> Iterator[dict]:
    for part in _split_into_parts(turns, settings.part_bytes):
        rendered = settings.template.render(
            [Turn(turn["role"], turn["text"]) for turn in part]
        )
        loss_turns = (
            parsed
            for parsed in rendered.turns
            if parsed.turn.role in settings.loss_roles
        )
        yield {
            "conv_id": part[0]["conv_id"],
            "part": part[0]["position"],
            "text": rendered.text,
            "loss_spans": [
                {"start": parsed.start, "end": parsed.end} for parsed in loss_turns
            ],
            "n_turns": len(part),
            "n_escaped": rendered.n_escaped,
        }


def _format_partitioned_turns(
    partitioned_df: DataFrame, settings: _FormatSettings, is_whole: bool
) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "unnumbered", "turn", "role", "text"
    )
    position_expr = "0L" if is_whole else "monotonically_increasing_id()"
    indexed_df = sorted_df.selectExpr(
        "conv_id", "role", "text", "size", f"{position_expr} AS position"
    )
    return _map_rows(
        indexed_df, partial(_format_turns, settings), _FORMATTED_SCHEMA
    ).selectExpr("*", f"{is_whole} AS is_whole")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans, n_turns, n_escaped, is_whole).

    ``loss_spans`` are the code point ranges in ``text`` that hold the content of ``loss_roles`` turns, excluding
    delimiters. A conversation of up to ``PART_BYTES`` becomes one row with ``is_whole`` set. A longer one is split at
    turn boundaries, and concatenating its texts in ``part`` order gives the full text. Part numbers may have gaps.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and then text. A null role or text is treated as
    an empty string. Duplicate rows are kept as repeated turns, rows with a null ``conv_id`` form one conversation,
    other columns are ignored, and empty input produces no rows.
    """
    settings = _FormatSettings(template, frozenset(loss_roles), PART_BYTES)
    rows = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    ).selectExpr(
        "*",
        "struct(conv_id) AS key",
        f"{TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text) AS size",
    )
    sizes = rows.groupBy("key").agg(
        *aliased_columns(n_turns="count(*)", is_long=f"sum(size) > {PART_BYTES}")
    )
    long_conversations = materialize(sizes.where("is_long"))
    if not (n_long := long_conversations.count()):
        return _format_partitioned_turns(
            rows.repartition("conv_id"), settings, is_whole=True
        )
    flagged_df = broadcast_or_skew_join(
        rows, long_conversations, ["key"], "n_turns", 64 * n_long
    )
    whole_df = flagged_df.where("is_long IS NULL").repartition("conv_id")
    # Range boundaries are sampled to the driver, so use only a prefix of the text. This preserves the sort order.
    range_keys = (
        "conv_id",
        "unnumbered",
        "turn",
        "role",
        flagged_df["text"].substr(1, 64),
    )
    long_df = flagged_df.where("is_long").repartitionByRange(*range_keys)
    return _format_partitioned_turns(whole_df, settings, is_whole=True).union(
        _format_partitioned_turns(long_df, settings, is_whole=False)
    )


def _parse_parts(template: ChatTemplate, parts: Iterable[dict]) -> Iterator[dict]:
    for part in parts:
        for position, parsed in enumerate(template.parse(part["text"])):
            yield {
                "conv_id": part["conv_id"],
                "part": part["part"],
                "position": position,
                **parsed.turn._asdict(),
            }


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse formatted texts into (conv_id, part, position, role, text) rows. Fails on malformed text."""
    return _map_rows(
        formatted.select("conv_id", "part", "text"),
        partial(_parse_parts, template),
        _PARSED_SCHEMA,
    )


def _digest(template: ChatTemplate, parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conversation in groupby(parts, key=itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conversation:
            for parsed in template.parse(part["text"]):
                turns_hash.update(f"{parsed.turn.role}\n{parsed.turn.text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(part["text"])
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Compute content digests of each formatted conversation, for comparison with its source or another release.

    ``turns_sha256`` covers every parsed turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 must be computed sequentially, so the parts of
    a long conversation are streamed through a single task. Whole conversations are not shuffled.
    """
    columns = "conv_id", "text", "loss_spans"
    whole_df = formatted.where("is_whole").select(*columns)
    parts_df = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    compute_digests = partial(
        _map_rows, convert=partial(_digest, template), columns=_DIGESTS_SCHEMA
    )
    return compute_digests(whole_df).union(compute_digests(parts_df.select(*columns)))
