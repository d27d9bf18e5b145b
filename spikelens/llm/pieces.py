"""SentencePiece encoding with the source bytes of every piece, and decoding.

A model first rewrites a text by its compiled character map: at each place the longest known
prefix is replaced. Recording where each replacement came from ties every piece to the bytes of
the original text that it stands for.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelens.llm.batches import batch_of, slices
from spikelens.llm.wordwise import WordCache

#: What stands for a space inside pieces.
SPACE = "▁".encode()


class CharacterMap:
    """Longest-prefix lookup in a compiled character map.

    The map is a double-array trie followed by the replacements, each ended by a zero byte. In a
    unit of the trie, bits 10 to 30 hold the offset to its children (bit 9: times 256), bit 8 says
    that a value hangs below, and the low byte is the label.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, found = offset(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            has_value = self.units[node] >> 8 & 1
            node ^= offset(self.units[node])
            if has_value:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[value : self.texts.index(b"\0", value)]
        return found


class Model(NamedTuple):
    processor: object
    characters: CharacterMap
    add_prefix: bool
    trim: bool
    cache: WordCache | None


@lru_cache(maxsize=2)
def load(path: str) -> Model:
    """The model of ``path`` and, where words can be encoded one by one, a cache of words."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as f:
        data = f.read()
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(data)
    rules = proto.normalizer_spec
    processor = sentencepiece.SentencePieceProcessor(model_proto=data)

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in processor.encode(texts, num_threads=1)]

    # No piece joins the end of a word to the space behind it, so words do not depend on each other.
    apart = not any(re.search("[^▁]▁", p.piece) for p in proto.pieces)
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    own = any(p.type == proto.SentencePiece.USER_DEFINED for p in proto.pieces)
    cache = WordCache(whole, whole, re.compile("^ |  | $|▁")) if apart and plain and not own else None
    return Model(
        processor,
        CharacterMap(rules.precompiled_charsmap),
        rules.add_dummy_prefix,
        rules.remove_extra_whitespaces,
        cache,
    )


def normalise(text: bytes, model: Model) -> tuple[bytes, np.ndarray]:
    """The text as pieces see it, and for each of its bytes (and its end) the source byte.

    A byte that a rule or the model put in carries the place where its source begins.
    """
    if not model.characters.units and not model.trim:
        prefix = SPACE if model.add_prefix and text else b""
        source = np.frombuffer(text, np.uint8)
        widths = np.where(source == 32, len(SPACE), 1)
        aligned = np.repeat(np.arange(len(text)), widths)
        end = np.array([len(text)])
        return prefix + text.replace(b" ", SPACE), np.concatenate([np.zeros(len(prefix), int), aligned, end])
    out, aligned, at = bytearray(), [], 0
    while at < len(text):
        width = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        length, new = model.characters.longest(text, at) or (width, text[at : at + width])
        for char in new.decode():
            if char == " " and model.trim and (not out or out.endswith(SPACE)):
                continue
            if not out and model.add_prefix:
                out += SPACE
                aligned += [at] * len(SPACE)
            data = SPACE if char == " " else char.encode()
            out += data
            aligned += [at] * len(data)
        at += length
    end = len(text)
    while model.trim and out.endswith(SPACE):
        end = aligned[-len(SPACE)]
        del out[-len(SPACE) :], aligned[-len(SPACE) :]
    return bytes(out), np.array([*aligned, end])


class Encoded(NamedTuple):
    """Ids of a text with begin and end, and the source bytes ``starts[i]`` to ``ends[i]`` of each."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes texts exactly as the model's library does, and keeps the source of every piece."""

    def __init__(self, path: str):
        self.model = load(path)
        p = self.model.processor
        self.begin, self.end, self.unknown = p.bos_id(), p.eos_id(), p.unk_id()
        self.widths = np.array(
            [1 if p.is_byte(i) else len(p.id_to_piece(i).encode()) for i in range(p.get_piece_size())]
        )

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        if self.model.cache:
            return [np.frombuffer(b, "<u4") for b in self.model.cache.encode(texts)]
        return [np.array(i, "<u4") for i in self.model.processor.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[Encoded]:
        return [self._spans(text, ids) for text, ids in zip(texts, self.ids(texts))]

    def _spans(self, text: str, ids: np.ndarray) -> Encoded:
        source = text.encode()
        seen, aligned = normalise(source, self.model)
        if self.unknown in ids:
            surfaces = self.model.processor.encode(text, return_type="str")
            cuts = np.cumsum([0, *(len(s.encode()) for s in surfaces)])
        else:
            cuts = np.concatenate([[0], np.cumsum(self.widths[ids])])
        if cuts[-1] != len(seen):
            raise ValueError("pieces and normalised text differ in length")
        places = aligned[cuts]
        return Encoded(
            np.concatenate([[self.begin], ids, [self.end]]).astype("<u4"),
            np.concatenate([[0], places[:-1], [len(source)]]),
            np.concatenate([[0], places[1:], [len(source)]]),
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.model.processor.decode(ids.tolist())


def _per_text(docs: DataFrame, id_column: str, text_column: str, model_path: str, row, schema: pa.Schema, columns: str):
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for part in slices(batches):
            encoded = encoder.encode(part["text"])
            yield batch_of([(i, *row(encoder, e)) for i, e in zip(part["doc_id"], encoded)], schema)

    return texts.mapInArrow(encode, columns)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, ids, starts, ends``, begin and end id included.

    Piece ``i`` stands for the UTF-8 bytes ``starts[i]`` up to ``ends[i]`` of the original text.
    Null and empty texts have only the begin and end id. Repeated rows stay, other columns are
    ignored, and an empty table gives an empty result.
    """
    ints = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", ints), ("starts", ints), ("ends", ints)])
    return _per_text(
        docs, id_column, text_column, model_path, lambda _, e: [a.astype(np.int32) for a in e], schema,
        "doc_id long, ids array<int>, starts array<int>, ends array<int>",
    )


def encoding_digests(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of each document's ids and of the text they decode to.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes``; the last counts the
    source bytes that lie in some piece. Rows are those of ``encode_documents``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string()), ("covered_bytes", pa.int64())])

    def digest(encoder: PieceEncoder, e: Encoded):
        decoded = encoder.decode(e.ids)
        return (len(e.ids), hashlib.sha256(e.ids.tobytes()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(), int((e.ends - e.starts).sum()))

    return _per_text(
        docs, id_column, text_column, model_path, digest, schema,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long",
    )
