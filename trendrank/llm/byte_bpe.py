"""Byte-level BPE encoding and decoding through a SentencePiece model.

A byte-level vocabulary is a list of byte strings with ranks. Here it becomes a
SentencePiece BPE model: every byte is mapped to one printable character, each token is a
piece scored by its negative rank, and normalisation is the identity. Merging the best
scored neighbours is then exactly merging the lowest ranks. A text is cut by the split
pattern, each distinct pre-token is encoded once per task, and decoding maps ids back to
bytes.

Token ids are stored the way training shards store them: little-endian unsigned 32-bit
integers, packed into one binary value per text.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.rows import portions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens remembered per task, and the longest one worth remembering (characters).
CACHE_ENTRIES = 400_000
CACHE_CHARS = 64


def load_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (``base64 rank`` per line) in id order; ranks must be 0..n-1."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> list[str]:
    """One printable, non-space character for each byte value."""
    return [chr(b) if 33 <= b < 127 else chr(0x0100 + b) for b in range(256)]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: an integer, a 32-bit float or a length-delimited value."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model in which piece id = rank; the unknown piece
    comes last. Field numbers are those of the public ``sentencepiece_model.proto``."""
    chars = byte_characters()
    pieces = [
        _field(1, _field(1, "".join(chars[b] for b in token).encode()) + _field(2, -float(rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    trainer += b"".join(_field(n, 2**64 - 1) for n in (41, 42, 43))  # no begin, end or pad piece
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts in one task, remembering the packed ids of frequent stretches.

    The split pattern always cuts where a space follows a character that is no white
    space, or precedes one. A text in which every space does so (any other is cut by the
    pattern itself) can therefore be taken apart at its spaces and looked up piece by piece.
    """

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern).findall
        self.inner_space = regex.compile(r"\s (?:\s|\Z)").search if pattern == SPLIT_PATTERN else bool
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chars = dict(enumerate(byte_characters()))
        self.whole = {t: struct.pack("<I", i) for i, t in enumerate(tokens)}
        self.unknown = len(tokens)
        self.cache: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each pre-token. Many go through the model at once, parted by a
        character that no piece holds, so that merges stay within a pre-token."""
        import numpy as np

        out: list[bytes] = []
        mapped = b"\xff".join(words).decode("latin-1").translate(self.chars | {255: " "}).split(" ")
        lines = [" ".join(mapped[i : i + 64]) for i in range(0, len(mapped), 64)]
        for ids in self.model.encode(lines, num_threads=1):
            row = np.array(ids, "<u4")
            ends = np.flatnonzero(row == self.unknown).tolist()
            packed = row.tobytes()
            out += [packed[4 * i : 4 * j] for i, j in zip([0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=True)]
        return out

    def learn(self, stretches: list[str]) -> dict[str, bytes]:
        """Packed ids of stretches of text that hold whole pre-tokens."""
        parts = [[w.encode() for w in self.split(s)] for s in stretches]
        rest = list({w for p in parts for w in p if w not in self.whole})
        ids = dict(zip(rest, self.merge(rest), strict=True)) if rest else {}
        return {
            s: b"".join([self.whole.get(w) or ids[w] for w in p]) for s, p in zip(stretches, parts, strict=True)
        }

    def stretches(self, text: str) -> list[str]:
        if self.inner_space(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.split(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        rows = [self.stretches(t) for t in texts]
        cache = self.cache
        if len(cache) > CACHE_ENTRIES:
            cache.clear()
        new = self.learn(list({w for row in rows for w in row if w not in cache}))
        cache.update(new)
        out = [b"".join([cache[w] for w in row]) for row in rows]
        for w in [w for w in new if len(w) > CACHE_CHARS]:
            del cache[w]
        return out


def encode(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of each text, without special tokens. A null text is an empty one."""
    model = sentencepiece_model(tokens)

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(tokens, model, pattern)
        for texts in batches:
            yield pd.Series([i for run in portions(texts) for i in encoder.encode(run)], dtype=object)

    return packed_ids(F.coalesce(text, F.lit("")))


def decoded_bytes(packed: list[bytes], tokens: list[bytes]) -> list[bytes]:
    import numpy as np

    return [b"".join(map(tokens.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed]


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that packed token ids stand for; null ids stand for none."""

    @F.pandas_udf("binary")
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series(decoded_bytes(packed, tokens), dtype=object)

    return token_bytes(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """``token_ids`` as :func:`encode` gives them and ``decoded``, the bytes that :func:`decode`
    makes of them. One Python process per task does both, where the two functions one after
    the other take two, each with its own vocabulary and rows."""
    model = sentencepiece_model(tokens)

    @F.pandas_udf("token_ids binary, decoded binary")
    def ids_and_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokens, model, pattern)
        for texts in batches:
            for run in portions(texts):
                ids = encoder.encode(run)
                yield pd.DataFrame({"token_ids": ids, "decoded": decoded_bytes(ids, tokens)}, dtype=object)

    return ids_and_bytes(F.coalesce(text, F.lit("")))


def tokenize(docs: DataFrame, tokens: list[bytes], text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids) and ``n_tokens``, and the bytes that the ids
    stand for under the name ``decoded``, if given. Every row stays, whatever its other
    columns hold; existing columns of these names are replaced."""
    if decoded is None:
        rows = docs.withColumn("token_ids", encode(F.col(text), tokens))
    else:
        both = encode_and_decode(F.col(text), tokens)
        rows = docs.withColumns({"token_ids": both["token_ids"], decoded: both["decoded"]})
    return rows.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def default_vocabulary() -> list[bytes]:
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoded_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Per document: its token count and digests of its ids and of the decoded bytes."""
    return tokenize(docs.select("doc_id", "text"), tokens, decoded="decoded").select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes the whole text of every row of ``documents``."""
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
