"""Byte-level BPE with SentencePiece, from a vocabulary of ranked byte strings.

A rank file (``base64(token) rank`` per line) holds all that BPE needs: of all
neighbouring pairs, the one that forms the token of the lowest rank is merged
first.  SentencePiece merges by the highest score.  So each token becomes a
piece scored with its negative rank, with bytes written as the characters
U+0100 to U+01FF, and normalisation switched off.  Ids equal ranks.

Texts are first split by the vocabulary's pattern; each part is encoded on its
own, and decoding puts the tokens' bytes together again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# How the vocabularies' authors split a text before encoding it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 200_000  # parts whose ids a worker keeps at hand
_SPELLING = "".join(map(chr, range(0x100, 0x200)))  # the character of each byte


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _spell(token: bytes) -> str:
    return token.decode("latin-1").translate(_SPELLING)


def piece_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a serialised SentencePiece BPE model."""
    model = ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_spell(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PartEncoder(dict):
    """Ids of text parts, encoded when first asked for and held as packed 32-bit numbers."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self._whole = {token: self.held([rank]) for rank, token in enumerate(tokens)}
        self._pieces = SentencePieceProcessor(model_proto=piece_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall

    @staticmethod
    def held(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def learn(self, parts: Iterable[str]) -> None:
        """Encode all parts not seen before in one call, which costs half as
        much as a call for each."""
        new = list({part for part in parts if part not in self})
        raw = [part.encode() for part in new]
        for part, token, ids in zip(new, raw, self._pieces.encode(list(map(_spell, raw)), num_threads=1)):
            # A part that is a token itself stays whole even where no merges lead to it.
            self[part] = self._whole.get(token) or self.held(ids)

    def __missing__(self, part: str):
        self.learn([part])
        return self[part]

    def forget(self) -> None:
        """Free the remembered parts when they have become many."""
        if len(self) > _REMEMBERED:
            self.clear()

    def encode(self, text: str) -> np.ndarray:
        self.forget()
        parts = self.split(text)
        self.learn(parts)
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32)


class PartCounter(PartEncoder):
    """Token counts of text parts, without their ids."""

    held = staticmethod(len)


def join_tokens(vocabulary: pa.Array, ids: pa.Array) -> pa.Array:
    """The joined tokens of each list of ids.  Looked up in one go, the tokens of
    all lists lie one after another in memory; only the texts' ends are missing."""
    found = vocabulary.take(ids.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False)))
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = ends[np.append(0, np.cumsum(counts)).astype(np.int64)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), found.buffers()[2]])


def encoder(tokens: list[bytes]):
    """Column function: ``token_ids`` of a text and the bytes ``decoded`` from them.

    Both come from one call, so a task needs one Python worker and the ids
    travel once.  A missing text has no ids and no bytes."""

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts, vocabulary = PartEncoder(tokens), pa.array(tokens, pa.binary())
        for batch in batches:
            found = [parts.encode(text.as_py() or "") for text in batch]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
            yield pa.StructArray.from_arrays([ids, join_tokens(vocabulary, ids)], ["token_ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` (the ids' bytes, equal to the text's).

    All rows and columns stay; columns of these two names are replaced.  Bytes
    that are not valid UTF-8 count as U+FFFD.  The rank file is read here and
    sent to the executors, about 1 MB.
    """
    found = docs.withColumn("token_ids", encoder(read_ranks(ranks_path))(F.make_valid_utf8(F.col(text))))
    return found.withColumn("decoded", F.col("token_ids.decoded")).withColumn("token_ids", F.col("token_ids.token_ids"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of their decoding."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
