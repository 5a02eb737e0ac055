"""Format conversations for training as prefix trees.

Conversations with a common prefix form a tree with one node per turn. A sequence stores each
node's tokens once, in depth-first order. Position ids on each branch continue from the parent
turn, matching those of the standalone conversation. Every turn lists the token intervals of its
ancestors and may attend only to those and to its own preceding tokens.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.llm.chat_template import (
    LOSS_ROLE,
    ChatTokenizer,
    parse,
    shared_tokenizer,
    unescape,
)
from delaylab.llm.spans import let, exclusive_scan
from delaylab.llm.tasks import (
    Columns,
    arrow_schema,
    map_batches,
    map_chunks,
    select_and_cast,
)
from delaylab.operators.ordering import with_running_aggregate
from delaylab.sources.scratch import materialize

_ROWS_PER_BATCH = 64
_ROW_BYTES = 100
_ROW_SHARE = 1 / 64
_SEQUENCES = """tree_id BIGINT, part BIGINT, input_ids ARRAY<INT>, position_ids ARRAY<INT>,
    loss_mask ARRAY<BOOLEAN>,
    turns ARRAY<STRUCT<
        start: INT, end: INT, n_conversations: INT, ancestors: ARRAY<STRUCT<start: INT, end: INT>>
    >>,
    conversations ARRAY<STRUCT<conv_id: BIGINT, last_turn: INT>>"""
_CONVERSATIONS = """conv_id BIGINT, formatted STRING,
    turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING"""

Turns = list[tuple[str, str]]
BatchTransform = Callable[[Iterator[pa.RecordBatch], ChatTokenizer], Iterator[Columns]]


@dataclass(frozen=True)
class ChatFormatter:
    """Builds sequences using the byte-level vocabulary in the ``tiktoken`` file ``ranks_file``.

    A tree whose deduplicated text plus row overhead exceeds ``part_bytes`` is split, depth first,
    into parts of about that size. Each part is a sequence with its own copy of the shared prefix.
    This limits skew: a greeting that starts a third of all conversations is spread across tasks.
    A conversation is never split, so like a document it must fit in one task.

    Texts are compressed before shuffling. They are shuffled once to group turns by conversation,
    and a second time only if the conversation shares a sequence with others.
    """

    ranks_file: str | Path
    part_bytes: int = 32 << 10

    def sequences(self, turns: DataFrame) -> DataFrame:
        """Build one row per sequence from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        ``loss_mask`` marks the tokens of assistant texts. ``turns`` holds each node's token
        interval, its ``ancestors`` and the ``n_conversations`` that include it, which a trainer
        can use as a loss weight. ``conversations`` maps each conversation to its last node.

        A null role or text is treated as empty. Null turn numbers sort last, ties are broken by
        role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
        are dropped. Other columns are ignored.
        """
        return self._map_parts(turns, _build_sequences, _SEQUENCES)

    def read_back(self, sequences: DataFrame) -> DataFrame:
        """Decode each conversation from the tokens that its last turn may attend to.

        Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and the
        unescaped ``loss_text`` selected by the loss mask.
        """
        projected = sequences.select("input_ids", "loss_mask", "turns", "conversations")
        decode = self._with_tokenizer(sequences.sparkSession, _decode_sequences)
        return map_batches(projected, decode, _CONVERSATIONS)

    def round_trip(self, turns: DataFrame) -> DataFrame:
        """Build and decode sequences in one pass, for audits that do not need to store them.

        Each batch of sequences is decoded by the Python worker that built it. Chaining
        ``sequences`` and ``read_back`` returns the same rows, but uses two workers per core.
        """
        sequence_schema = arrow_schema(_SEQUENCES)

        def build_and_decode(
            batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer
        ) -> Iterator[Columns]:
            encoded = (
                pa.record_batch(columns, sequence_schema)
                for columns in _build_sequences(batches, tokenizer)
            )
            return _decode_sequences(encoded, tokenizer)

        return self._map_parts(turns, build_and_decode, _CONVERSATIONS)

    def _map_parts(
        self, turns: DataFrame, transform: BatchTransform, schema: str
    ) -> DataFrame:
        """Apply ``transform`` to complete conversations, with each sequence's rows contiguous."""
        turns = (
            select_and_cast(
                turns, conv_id="long", turn="long", role="string", text="string"
            )
            .dropna(subset="conv_id")
            .fillna({"turn": np.iinfo(np.int64).max, "role": "", "text": ""})
        )
        conversations = (
            map_chunks(turns, _compress_conversations, "conv_id BIGINT, bundle BINARY")
            .groupBy("conv_id")
            .agg(F.collect_list("bundle").alias("bundles"))
            .join(self._parts(turns), "conv_id")
        )
        singletons = conversations.filter("is_alone")
        grouped = (
            conversations.filter(~F.col("is_alone"))
            .repartition("tree_id", "part")
            .sortWithinPartitions("tree_id", "part")
        )
        map_fn = self._with_tokenizer(turns.sparkSession, transform)
        return map_batches(singletons, map_fn, schema).union(
            map_batches(grouped, map_fn, schema)
        )

    def _with_tokenizer(
        self, spark: SparkSession, transform: BatchTransform
    ) -> Callable:
        ranks_bc = spark.sparkContext.broadcast(Path(self.ranks_file).read_bytes())
        return lambda batches: transform(batches, shared_tokenizer(ranks_bc.value))

    def _parts(self, turns: DataFrame) -> DataFrame:
        """Assign each conversation a ``tree_id`` and ``part``; ``is_alone`` flags singleton parts.

        The assignment uses sizes and hashes only to co-locate conversations. Turns are
        deduplicated by comparing their texts when the sequence is built.
        """
        turn_bytes = F.octet_length("role") + F.octet_length("text") + 1
        turn_hash = F.xxhash64("role", "text").alias("hash")
        turn_metadata = F.struct("turn", "role", turn_hash, turn_bytes.alias("bytes"))
        paths = materialize(
            turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn_metadata)).alias("steps"))
            .select("conv_id", F.col("steps.hash").alias("path"), "steps.bytes")
        )
        nodes = F.arrays_zip(_prefix_hashes(F.col("path")).alias("node"), "bytes")
        # Attribute a shared turn's full size to one of its conversations. Add a small overhead
        # per row to bound a task's input size even if all its rows are duplicates.
        row_overhead = F.aggregate(
            "bytes", F.lit(0.0), lambda acc, size: acc + _ROW_BYTES + _ROW_SHARE * size
        )
        text_costs = (
            paths.select("conv_id", F.inline(nodes))
            .groupBy("node", "bytes")
            .agg(F.min("conv_id").alias("conv_id"))
            .groupBy("conv_id")
            .agg(F.sum("bytes").alias("charge"))
        )
        costs = paths.join(text_costs, "conv_id", "left").select(
            "conv_id",
            "path",
            F.col("path")[0].alias("tree_id"),
            (F.coalesce("charge", F.lit(0)) + F.ceil(row_overhead)).alias("charge"),
        )
        running_costs = with_running_aggregate(
            costs, ["tree_id"], ["path", "conv_id"], F.sum, "charge"
        )
        part = F.floor((F.col("running") - F.col("charge")) / self.part_bytes)
        parts = running_costs.select("conv_id", "tree_id", part.alias("part"))
        n_conversations = F.count("*").over(Window.partitionBy("tree_id", "part"))
        return materialize(parts.withColumn("is_alone", n_conversations == 1))


def _prefix_hashes(path: Column) -> Column:
    """Hash the conversation prefix up to and including each turn."""
    positional_hashes = F.transform(path, lambda turn, depth: F.hash(turn, depth))
    return let(
        exclusive_scan(positional_hashes, lambda a, b: a.bitwiseXOR(b)),
        lambda prefix_xors: F.zip_with(
            prefix_xors, path, lambda a, b: F.xxhash64(a, b)
        ),
    )


def _compress_conversations(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Group the batch's rows by conversation and serialize each group as compressed JSON."""
    rows_by_conv = defaultdict(list)
    columns = (batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))
    for conv_id, *row in zip(*columns, strict=True):
        rows_by_conv[conv_id].append(row)
    compress = zstandard.ZstdCompressor().compress
    serialized = (
        json.dumps(rows, ensure_ascii=False).encode() for rows in rows_by_conv.values()
    )
    yield {"conv_id": list(rows_by_conv), "bundle": list(map(compress, serialized))}


def _build_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _rows_to_columns(
        {"tree_id": tree_id, "part": part}
        | _build_sequence(_load_sorted_conversations(group), tokenizer)
        for (tree_id, part), group in groupby(rows, itemgetter("tree_id", "part"))
    )


def _decode_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: ChatTokenizer
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    return _rows_to_columns(
        decoded for row in rows for decoded in _decode_sequence(row, tokenizer)
    )


def _load_sorted_conversations(rows: Iterable[dict]) -> list[tuple[Turns, int]]:
    """Decompress conversations and sort them into depth-first order, interning identical turns."""
    interned: dict[tuple[str, str], tuple[str, str]] = {}

    def load_turns(bundles: list[bytes]) -> Turns:
        turn_rows = sorted(
            row
            for bundle in bundles
            for row in json.loads(zstandard.decompress(bundle))
        )
        return [
            interned.setdefault(turn, turn) for turn in map(itemgetter(1, 2), turn_rows)
        ]

    return sorted((load_turns(row["bundles"]), row["conv_id"]) for row in rows)


def _build_sequence(
    conversations: list[tuple[Turns, int]], tokenizer: ChatTokenizer
) -> dict:
    """Tokenize sorted conversations, skipping the prefix each shares with the previous one."""
    input_ids = []
    position_ids = []
    loss_mask = []
    nodes = []
    conversation_ends = []
    branch: list[int] = []
    prev_turns: Turns = []
    for turns, conv_id in conversations:
        mismatches = (
            i for i, (a, b) in enumerate(zip(prev_turns, turns, strict=False)) if a != b
        )
        del branch[next(mismatches, len(turns)) :]
        for role, text in turns[len(branch) :]:
            ancestors = _visible_intervals(nodes[branch[-1]]) if branch else []
            prefix_length = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            opening, body, closing = tokenizer.encode_turn(role, text)
            start = len(input_ids)
            input_ids += opening + body + closing
            position_ids += range(prefix_length, prefix_length + len(input_ids) - start)
            loss_mask += (
                [False] * len(opening) + [role == LOSS_ROLE] * len(body) + [False]
            )
            branch.append(len(nodes))
            nodes.append(
                {
                    "start": start,
                    "end": len(input_ids),
                    "n_conversations": 0,
                    "ancestors": ancestors,
                }
            )
        for node_idx in branch:
            nodes[node_idx]["n_conversations"] += 1
        conversation_ends.append({"conv_id": conv_id, "last_turn": branch[-1]})
        prev_turns = turns
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "loss_mask": loss_mask,
        "turns": nodes,
        "conversations": conversation_ends,
    }


def _visible_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    start = node["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": node["end"]}]


def _decode_sequence(
    sequence: pa.StructScalar, tokenizer: ChatTokenizer
) -> Iterator[dict]:
    input_ids = sequence["input_ids"].values.to_numpy()
    loss_mask = sequence["loss_mask"].values.to_numpy(zero_copy_only=False)
    nodes = sequence["turns"].as_py()
    for conversation in sequence["conversations"].as_py():
        intervals = _visible_intervals(nodes[conversation["last_turn"]])
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in intervals]
        )
        formatted = tokenizer.decode(input_ids[indices].tolist())
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": list(parse(formatted)),
            "loss_text": unescape(
                tokenizer.decode(input_ids[indices[loss_mask[indices]]].tolist())
            ),
        }


def _rows_to_columns(rows: Iterable[dict]) -> Iterator[Columns]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield {name: [row[name] for row in batch] for name in batch[0]}
