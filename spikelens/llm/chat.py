"""Chat formatting: conversations as token ids with a loss mask, and reading them back.

A turn is laid out as ``<|im_start|>role\\ntext<|im_end|>\\n``. The two control marks are ids of
their own behind the tokenizer's vocabulary. Roles and texts are encoded separately as ordinary
text, so nothing written in them can become a control id; marks that they spell out are escaped,
so that the printed form can be read back as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm import bytewise
from spikelens.llm.batches import batch_of, slices

START, END = "<|im_start|>", "<|im_end|>"

#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

_TURN = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
        ("ids", pa.list_(pa.int32())),
        ("learned_from", pa.int64()),
        ("learned_to", pa.int64()),
    ]
)
_TURN_COLUMNS = "ids array<int>, learned_from long, learned_to long"


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per turn: ``conv_id, position, ids, loss_start, loss_end``.

    The ids of a conversation are its rows' ``ids`` in order of ``position``, which counts the ids
    before them. Loss is taken on the ids from ``loss_start`` up to ``loss_end``, counted in the
    conversation: exactly the text of the assistant's turns. A conversation of any length streams
    through in turn order and is never held whole.

    Null roles and texts count as empty. Turns with equal numbers are ordered by role and text,
    null turn numbers come first, and repeated rows stay. Other columns are ignored. An empty
    table gives an empty result.
    """
    empty = F.lit("")
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, encoder = bytewise.byte_bpe(tokenizer_path)
        start = np.array([tokenizer.get_vocab_size()], "<u4").tobytes()
        end = np.array([tokenizer.get_vocab_size() + 1], "<u4").tobytes()
        line = encoder.encode(["\n"])[0]
        for part in slices(batches):
            rows = []
            roles = encoder.encode([_role(r) for r in part["role"]])
            texts = encoder.encode([escape(t) for t in part["text"]])
            for conv_id, turn, role, text, role_ids, ids in zip(
                part["conv_id"], part["turn"], part["role"], part["text"], roles, texts
            ):
                head = start + role_ids + line
                learned = (len(head) // 4, (len(head) + len(ids)) // 4) if role == LEARNED_ROLE else (0, 0)
                whole = np.frombuffer(head + ids + end + line, "<u4").astype(np.int32)
                rows.append((conv_id, turn, role, text, whole, *learned))
            yield batch_of(rows, _TURN)

    placed = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), _TURN.field("ids"),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before = (), 0
        for batch in batches:
            rows = []
            columns = (batch.column(n).to_pylist() for n in ("conv_id", "learned_from", "learned_to"))
            ids = batch.column("ids")
            for conv_id, first, last, n, turn in zip(*columns, ids.value_lengths().to_pylist(), ids):
                if (conv_id,) != current:
                    current, before = (conv_id,), 0
                rows.append((conv_id, before, turn.values, before + first, before + last))
                before += n
            yield batch_of(
                [(c, p, i.to_numpy(), a, b) for c, p, i, a, b in rows], placed
            )

    return (
        turns.mapInArrow(encode, f"conv_id long, turn long, role string, text string, {_TURN_COLUMNS}")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "ids", "learned_from", "learned_to")
        .mapInArrow(place, "conv_id long, position long, ids array<int>, loss_start long, loss_end long")
    )


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of what the ids of ``format_conversations`` say, one row per conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline of each turn),
    ``loss_chars, loss_sha256`` (all text that loss is taken on) and ``formatted_chars`` (length
    of the printed form, marks included).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = bytewise.byte_bpe(tokenizer_path)
        start, end = tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 1
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        current, turns, state = (), None, None
        closed = lambda: (*current, state[0], turns.hexdigest(), state[1], loss.hexdigest(), state[2])
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if (row["conv_id"],) != current:
                    if current:
                        rows.append(closed())
                    current, state = (row["conv_id"],), [0, 0, 0]
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                ids, before = row["ids"], row["position"]
                if ids[0] != start or end not in ids:
                    raise ValueError(f"conversation {row['conv_id']}: a turn without its marks")
                close = ids.index(end)
                said = decode(ids[1:close])
                role, text = said.split("\n", 1)
                learned = unescape(decode(ids[row["loss_start"] - before : row["loss_end"] - before])) \
                    if row["loss_end"] > row["loss_start"] else ""
                turns.update(f"{_plain_role(role)}\n{unescape(text)}\n".encode())
                loss.update(learned.encode())
                state[0] += 1
                state[1] += len(learned)
                state[2] += len(START) + len(said) + len(END) + len(decode(ids[close + 1 :]))
            yield batch_of(rows, _DIGEST)
        if current:
            yield batch_of([closed()], _DIGEST)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
