"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can come last in its encoding. It is the token
that leaves a shorter prefix whose own last token may stand before it. Storing that token for every
prefix gives the encoding by walking back from the end. As a prefix's entry never depends on what
follows, text can be appended without encoding anything again, and an edit only affects the entries
from its place on.

Two tokens may stand side by side if encoding their joined bytes gives the same two tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.llm.texts import text_bytes

#: How the vocabulary's text is split before encoding; tokens never cross these pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pieces and pairs that a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixTokens:
    """The last token of every prefix of one piece of text, growing at the end."""

    def __init__(self, bpe: "ByteBpe", piece: bytes = b"") -> None:
        self.bpe, self.piece, self.last = bpe, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the entries so far stay as they are."""
        begin, self.piece = len(self.piece), self.piece + more
        last, piece = self.last, self.piece
        rank_of, longest, known, fits = self.bpe.ranks.get, self.bpe.longest, self.bpe.pairs.get, self.bpe.fits
        for end in range(begin + 1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = rank_of(piece[start:end])
                if token is None:
                    continue
                pair = (last[start], token)
                good = known(pair)
                if fits(*pair) if good is None else good:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary cannot encode byte {piece[end - 1]}")

    def replace(self, at: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``at`` to ``end``; earlier entries are kept."""
        rest = self.piece[end:]
        self.piece, self.last = self.piece[:at], self.last[: at + 1]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.bpe.token_bytes[found[-1]])
        return found[::-1]


class ByteBpe:
    """An encoder for one vocabulary; ``ranks`` maps every token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.split = regex.compile(split)
        self.pairs: dict[tuple[int, int], bool] = {}
        self._known = _KnownPieces(self)

    def merged(self, piece: bytes) -> list[int]:
        """The definition of the encoding: join the neighbours of lowest rank until none can join."""
        parts = [piece[i: i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, first: int, second: int) -> bool:
        """Whether two tokens can stand side by side in an encoding; first is -1 at the start."""
        if (known := self.pairs.get((first, second))) is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            pair = [first, second] if first >= 0 else [second]
            known = self.pairs[first, second] = self.merged(b"".join(self.token_bytes[t] for t in pair)) == pair
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece; a piece that is itself a token stays whole."""
        if (token := self.ranks.get(piece)) is not None:
            return [token]
        return PrefixTokens(self, piece).tokens()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text as unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self._known.__getitem__, self.split.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


class _KnownPieces(dict):
    """Encoded pieces by their text, filled when asked for, and started afresh when full."""

    def __init__(self, bpe: ByteBpe) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = np.array(self.bpe.encode_piece(piece.encode()), "<u4").tobytes()
        return found


#: The worker's encoder with its vocabulary, kept between tasks so that they profit from known pieces.
_latest: list[ByteBpe] = []


def _encoder(ranks: dict[bytes, int]) -> ByteBpe:
    if not _latest or _latest[0].ranks is not ranks:
        _latest[:] = [ByteBpe(ranks)]
    return _latest[0]


class EncodedText(NamedTuple):
    """A text with its pieces and their tokens, for edits that encode only nearby pieces again."""

    text: str
    spans: list[tuple[int, int]]
    ids: list[list[int]]


def encode_text(bpe: ByteBpe, text: str) -> EncodedText:
    spans = [m.span() for m in bpe.split.finditer(text)]
    return EncodedText(text, spans, [bpe.encode_piece(text[a:b].encode()) for a, b in spans])


def edit_text(bpe: ByteBpe, old: EncodedText, at: int, end: int, new: str) -> EncodedText:
    """Replace characters ``at`` to ``end``; pieces are encoded again only until they match the old ones.

    The split looks at most one character past a piece, so pieces that end before the last
    character in front of the edit are safe.
    """
    text, moved = old.text[:at] + new + old.text[end:], len(new) - (end - at)
    safe = next((k for k, (_, stop) in enumerate(old.spans) if stop >= at), len(old.spans))
    while safe and old.text[old.spans[safe - 1][0]: old.spans[safe - 1][1]].isspace():
        safe -= 1
    spans, ids = old.spans[:safe], old.ids[:safe]
    later = {a + moved: k for k, (a, _) in enumerate(old.spans) if a >= end}
    for match in bpe.split.finditer(text, spans[-1][1] if spans else 0):
        if match.start() in later and match.start() >= at + len(new):
            rest = later[match.start()]
            spans.extend((a + moved, b + moved) for a, b in old.spans[rest:])
            ids.extend(old.ids[rest:])
            break
        spans.append(match.span())
        ids.append(bpe.encode_piece(match.group().encode()))
    return EncodedText(text, spans, ids)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None,
                     with_ids: bool = False) -> DataFrame:
    """Encode every document's whole text and decode it again.

    ``tokenizer_dir`` is the folder with the rank file, by default the one that TOKENIZER_DIR names.
    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of ``docs``:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded bytes), and with ``with_ids`` the ``ids`` as an array. A null
    text counts as empty and has no tokens. Repeated rows are encoded each.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    ranks = spark.sparkContext.broadcast(read_ranks(path))  # a vocabulary: about a megabyte
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks.value)
        for batch in batches:
            lengths, encoded, decoded, ids = [], [], [], []
            for text in batch.column("text"):
                found = bpe.encode(text.as_py().decode("utf-8", "replace"))
                lengths.append(len(found))
                encoded.append(hashlib.sha256(found).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(found)).hexdigest())
                if with_ids:
                    ids.append(found.astype(np.int32))
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(encoded, pa.string()),
                      pa.array(decoded, pa.string()), *[pa.array(ids, pa.list_(pa.int32()))] * with_ids]
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, schema)
