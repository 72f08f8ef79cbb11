"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Merging the best-ranked pair again and again gives every start of a word exactly
one last token. So a word can be read byte by byte: what has to be remembered is
which tokens may still be under way and the token that would stand before each.
These memories are the states of a transducer. They and their transitions are
worked out when first met, from the ranks alone. Tokens are put out once all ways
on agree about them, which takes a bounded look ahead.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table

#: How texts are split before their pieces are encoded; merges never cross these borders.
#: Letters are tried first as they are most frequent, which splits no text differently.
SPLIT_PATTERN = r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"

MAX_STATES = 300_000  # states one worker keeps; beyond it they are worked out anew
MAX_WORDS = 400_000  # encoded pieces one worker keeps
IDS_PER_STEP = 1 << 16  # ids decoded at once
LOOK_AHEAD = 1024  # bytes read before certain tokens are put out
ID_BITS = 24  # of a token's id where it shares a number with something else
NO_TOKEN = (1 << ID_BITS) - 1
STATE_BITS = 38  # of a state's number and the byte after it
STATE = (1 << STATE_BITS) - 1
ROOT = 0
NEVER = 1 << 62


class Steps(dict):
    """(state, byte) -> (last token, new state), each pair in one number; a step is worked out when it is first taken."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, key: int) -> int:
        state, last = self.transducer.step(key >> 8, key & 0xFF)
        found = self[key] = last << STATE_BITS | state << 8
        return found


class Transducer:
    """Reads the bytes of a word and writes its token ids, as merging by rank gives them.

    The ranks must be those of merging: every token is joined from two of lower rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.next_node: dict[int, int] = {}  # (node, byte) of the tree of all tokens' bytes -> node
        self.depth = [0]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                if (key := node << 8 | byte) not in self.next_node:
                    self.next_node[key] = len(self.depth)
                    self.depth.append(self.depth[node] + 1)
                node = self.next_node[key]
        self.token_at: list[int | None] = [None] * len(self.depth)
        for token, rank in ranks.items():
            self.token_at[self._node_of(token)] = rank
        self.inner = bytearray(len(self.depth))  # 1 where longer tokens go on
        for key in self.next_node:
            self.inner[key >> 8] = 1
        self.edges: dict[int, tuple[list, list]] = {}
        self._forget()

    def _node_of(self, token: bytes) -> int:
        node = ROOT
        for byte in token:
            node = self.next_node[node << 8 | byte]
        return node

    def _forget(self) -> None:
        """Start with the first state only: no token yet, none under way.

        A state is its open ways, each a node and the token before it in one number.
        """
        self.states: list[tuple[int, ...]] = [(ROOT << ID_BITS | NO_TOKEN,)]
        self.numbers = {self.states[0]: 0}
        self.steps = Steps(self)

    def _edges(self, token: int) -> tuple[list, list]:
        """(bytes, rank of the merge that uses them up) of all tokens that stand at the left and at the right end while this one is formed."""
        if token not in self.edges:
            whole, parts = self.tokens[token], []
            if len(whole) > 1:
                parts = [whole[i: i + 1] for i in range(len(whole))]
                while len(parts) > 2:
                    _, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                    parts[i: i + 2] = [parts[i] + parts[i + 1]]
            sides = []
            for end in (0, -1):
                below = self._edges(self.ranks[parts[end]])[end] if parts else []
                sides.append([(x, min(until, token)) for x, until in below] + [(whole, NEVER)])
            self.edges[token] = tuple(sides)
        return self.edges[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart: no pair across their border is joined before either half is used up."""
        rank_of, rights = self.ranks.get, self._edges(token)[0]
        for left, left_until in self._edges(before)[1]:
            for right, right_until in rights:
                # Of equal ranks the left pair is joined first.
                rank = rank_of(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and the last token if the word ended there."""
        ways, last, next_node, inner = [], None, self.next_node.get, self.inner
        for way in self.states[state]:
            after = next_node(way >> ID_BITS << 8 | byte)
            if after is None:
                continue
            before = way & NO_TOKEN
            if inner[after]:
                ways.append(after << ID_BITS | before)
            if last is None:
                token = self.token_at[after]
                if token is not None and (before == NO_TOKEN or self.may_follow(before, token)):
                    last = token
        new = (*ways, ROOT << ID_BITS | last)
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        return number, last

    def _way_to(self, end: int, last: list[int]) -> list[int]:
        """Where the tokens end that lead to a place, the last one first."""
        ends = []
        while end > 0:
            ends.append(end)
            end -= len(self.tokens[last[end - 1]])
        return ends

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one piece of text. A piece that is a token as a whole is that token."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(self.states) > MAX_STATES:
            self._forget()
        ids, last, step, steps = [], [], 0, self.steps
        for first in range(0, len(word), LOOK_AHEAD):
            for byte in word[first: first + LOOK_AHEAD]:
                step = steps[step & STATE | byte]
                last.append(step >> STATE_BITS)
            certain = self._way_to(len(last), last)
            if first + LOOK_AHEAD < len(word):
                # Tokens are certain up to the last place that all ways still open have in common.
                for way in self.states[(step & STATE) >> 8]:
                    other = set(self._way_to(len(last) - self.depth[way >> ID_BITS], last))
                    certain = [end for end in certain if end in other]
            ids += [last[end - 1] for end in reversed(certain)]
            del last[: certain[0] if certain else 0]
        return ids


class KnownWords(dict):
    """Ids of the pieces met so far, as 32-bit integers; a new piece is encoded when it is asked for."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids


class Encoder:
    """Encodes whole texts and remembers the ids of pieces it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.split = regex.compile(pattern).findall
        self.known = KnownWords(Transducer(ranks))

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit integers; a null is an empty text."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.split(text or "")))


def decode(ids: np.ndarray, tokens: list[bytes]) -> Iterator[str]:
    """The text of token ids, piece by piece.

    A character may be spread over several tokens: the decoder keeps the bytes of an
    unfinished one until the rest arrives. Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for first in range(0, len(ids), IDS_PER_STEP):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[first: first + IDS_PER_STEP].tolist())))
    yield machine.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a line for each: the token in base64, a space, its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


@lru_cache(maxsize=2)
def _encoder(name: str, pattern: str) -> Encoder:
    return Encoder(read_ranks(SparkFiles.get(name)), pattern)


@lru_cache(maxsize=2)
def _tokens(name: str) -> list[bytes]:
    ranks = read_ranks(SparkFiles.get(name))
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _ship(spark: SparkSession, ranks_path: str) -> str:
    """Give every executor the rank file; returns the name they find it by."""
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    bounds = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All rows and columns of `docs`, and `token_ids`: array<int>, the ids of the whole text.

    Special tokens' strings are ordinary text. Null and empty texts have an empty list. A
    column already called `token_ids` is replaced. Rows are neither moved nor dropped.
    """
    name = _ship(docs.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(name, pattern)
        return _id_lists([encoder.encode(text.as_py()) for text in texts])

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text_col)))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """All rows and columns of `docs`, and `decoded`: the text that the ids stand for; a null list is an empty text.

    A column already called `decoded` is replaced.
    """
    name = _ship(docs.sparkSession, ranks_path)

    def decode_lists(lists: pa.Array) -> pa.Array:
        tokens = _tokens(name)
        return pa.array(["".join(decode(np.asarray(ids.values if ids.is_valid else [], dtype=np.int64), tokens)) for ids in lists], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(decode_lists, "string").asNondeterministic()(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All rows and columns of `docs`, the `token_ids` of `encode_texts`, and `decoded`, the text that those ids stand for.

    Each text passes one Python worker once, so this takes less memory than `decode_ids` after `encode_texts`.
    """
    name = _ship(docs.sparkSession, ranks_path)

    def both(texts: pa.Array) -> pa.Array:
        encoder, tokens = _encoder(name, pattern), _tokens(name)
        ids = [encoder.encode(text.as_py()) for text in texts]
        decoded = pa.array(("".join(decode(np.frombuffer(x, dtype="<i4"), tokens)) for x in ids), pa.string())
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], ["token_ids", "decoded"])

    found = F.arrow_udf(both, "struct<token_ids:array<int>,decoded:string>").asNondeterministic()
    docs = docs.withColumn("token_ids", found(F.col(text_col)))
    return docs.withColumns({"token_ids": F.col("token_ids.token_ids"), "decoded": F.col("token_ids.decoded")})


def encode_and_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
