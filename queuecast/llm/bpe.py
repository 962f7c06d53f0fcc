"""Byte-level BPE encoding with a transducer built on demand, and streaming decoding.

The merge ranks are compiled, one transition at a time and only where texts
lead, into a deterministic finite-state transducer.  Its states are small and
shared by all pieces; the tokens that it has found, but that later bytes may still
change, stay outside.  No token to come can start further back than the state
reaches, so tokens are given out after a bounded wait, and a piece of
any length is encoded in time proportional to it.
"""

from __future__ import annotations

import base64
import codecs
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.bytetext import release_unused
from queuecast.llm.stages import read_documents

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where a text can be cut in two that are split as the whole one is.
CUT_PATTERN = r"(?<=\S)\s|(?<=\p{L})\P{L}"
OTHER, LETTER, NUMBER, SPACE = range(4)

#: Slots for answers about pairs of tokens, 8 MB, and encoded pieces that a process keeps before it starts anew, about 30 MB.
ANSWERS = 1 << 20
MAX_PIECES = 200_000
#: Bytes from which a piece is encoded by itself.
LONG_PIECE = 512
#: Texts are encoded together up to so many characters.
RUN_CHARS = 1 << 20
#: Stands for the token before a piece.
NO_TOKEN = (1 << 24) - 1
#: Longer pieces are not kept.
MAX_KEPT_PIECE = 64
DECODE_CHUNK = 1 << 16


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character that ``SPLIT_PATTERN`` tells apart."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for first, end in ((0, 0xD800), (0xE000, 0x110000)):  # surrogates are no characters
        chars = "".join(map(chr, range(first, end)))
        for kind, those in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for found in regex.finditer(those, chars):
                kinds[first + found.start(): first + found.end()] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    kind = _kinds()[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead] & (0x7F >> size)
    for k in (1, 2, 3):
        longer = size > k
        point[longer] = point[longer] << 6 | data[lead[longer] + k] & 0x3F
    for k in range(4):
        kind[lead[size > k] + k] = _kinds()[point[size > k]]
    return kind


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where ``SPLIT_PATTERN`` starts a piece, in the UTF-8 bytes of texts that lie between ``bounds``.

    Runs of one kind are pieces, but the last white space before something else
    stands alone or, if it is a blank, with what follows; and a
    piece that begins like ``'s`` ends there.
    """
    n, kind = len(data), _byte_kinds(data)
    border, new = np.zeros((2, n + 3), bool)
    border[bounds] = border[n:] = True
    new[1:n] = kind[1:] != kind[:-1]
    after = np.flatnonzero(new[1:n] & (kind[:-1] == SPACE) & ~border[1:n]) + 1
    last = after - 1
    new[after[data[last] == ord(" ")]] = False
    for _ in range(2):  # white space has three bytes at most
        last -= data[last] & 0xC0 == 0x80
    new[last] = True
    new |= border
    quote = np.flatnonzero((data == ord("'")) & new[:n])
    quote = quote[~border[quote + 1]]
    one, two = data[quote + 1], np.where(border[quote + 2], 0, data[np.minimum(quote + 2, n - 1)])
    short = np.isin(one, list(b"stmd"))
    long = np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    new[quote[short | long] + 1] = False
    new[quote[short] + 2] = new[quote[long] + 3] = True
    return np.flatnonzero(new[:n])


class Transducer:
    """Encodes pieces, many at a time.

    A state is the longest end of the bytes read that begins some token, so there
    are no more states than beginnings of tokens.  Its output are the
    tokens that may end there.  Exactly one of them can stand behind the token
    that ends where it starts; it is the last token of the encoding up to this byte.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.texts = ranks, {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.texts) + 1, np.int32)
        self.sizes[list(self.texts)] = [*map(len, self.texts.values())]
        self.beginnings = {start for token in ranks for start in (token[:n] for n in range(len(token) + 1))}
        self.known_edges = {}  # no cache around a method: it would keep the whole transducer until cycles are collected
        self.states, self.ends, self.next = {}, [], np.full((256, 256), -1, np.int32)
        self.outputs = np.full((256, max(self.sizes)), -1, np.int32)
        self._state(b"")
        #: Answers of :meth:`_follows`, each in a slot that its pair's hash names; a new one replaces what is there.
        self.answers = np.full(ANSWERS, -1, np.int64)

    def merged(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """``data`` by the definition: join the neighbours of lowest rank, leftmost first, until ``parts_left`` or none can be."""
        parts = [data[i: i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 256), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if parts[at] + parts[at + 1] not in self.ranks:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (-1) edge of ``token`` while it is merged, and the rank that ends it.

        Empty if no merges lead to the token.
        """
        found = self.known_edges.get((token, side))
        if found is None:
            found = self.known_edges[token, side] = self._edges(token, side)
        return found

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        if len(token) == 1:
            return [(token, math.inf)]
        parts = self.merged(token, 2)
        if len(parts) > 2:
            return []
        part = parts[side]
        return [*self.edges(part, side)[:-1], (part, self.ranks[token]), (token, math.inf)]

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` stays whole after ``last``; encodings are exactly the chains of such pairs.

        Merges run in the order of their ranks, as a merged token always ranks
        behind its parts.  So the border between the two holds if no pair of
        edges that meet there could be joined before one of them has grown.
        """
        if last == NO_TOKEN:
            return True
        left, right, i, j = self.edges(self.texts[last], -1), self.edges(self.texts[token], 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            joined = self.ranks.get(a + b, math.inf)
            if joined < a_ends and joined <= b_ends:
                return False
            if a_ends == b_ends == math.inf:
                return True
            i, j = i + (a_ends <= b_ends), j + (b_ends < a_ends)

    def _all_follow(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        pair = last.astype(np.int64) << 24 | token
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) % ANSWERS
        held = self.answers[slot]
        new = held >> 1 != pair
        if new.any():
            pairs, at = np.unique(pair[new], return_inverse=True)
            found = pairs << 1 | np.array([self._follows(x >> 24, x & 0xFFFFFF) for x in pairs.tolist()])
            held[new] = self.answers[slot[new]] = found[at]
        return (held & 1).astype(bool)

    def _next_end(self, end: bytes, byte: int) -> bytes:
        end += bytes([byte])
        while end not in self.beginnings:
            end = end[1:]
        return end

    def _outputs(self, end: bytes) -> list[int]:
        return [self.ranks[x] for x in (end[i:] for i in range(len(end))) if x in self.ranks and self.edges(x, 0)]

    def _state(self, end: bytes) -> int:
        """Number of the state of an end; a new one gets a row in both tables."""
        if end not in self.states:
            number = self.states[end] = len(self.ends)
            self.ends.append(end)
            if number == len(self.next):
                self.next, self.outputs = (np.concatenate([x, np.full_like(x, -1)]) for x in (self.next, self.outputs))
            tokens = self._outputs(end)
            self.outputs[number, :len(tokens)] = tokens
        return self.states[end]

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        found = self.next[state, byte]
        for at in np.flatnonzero(found < 0).tolist():
            reached = self._state(self._next_end(self.ends[state[at]], int(byte[at])))
            found[at] = self.next[state[at], byte[at]] = reached
        return found

    def _settled(self, last: list[int], reach: int) -> int:
        """The latest border that the encoding keeps whatever follows: all tokens to come start within ``reach`` bytes."""
        borders = set(range(len(last) - 1 - reach, len(last)))
        while len(borders) > 1:
            border = max(borders)
            borders.remove(border)
            borders.add(border - int(self.sizes[last[border]]) if border else 0)
        return borders.pop()

    def encode_long(self, piece: bytes, wait: int = 4096) -> Iterator[bytes]:
        """Packed ids of a piece of any length, given out in parts as soon as no later byte can change them."""
        follow, outputs, step = lru_cache(1 << 16)(self._follows), lru_cache(1 << 14)(self._outputs), lru_cache(1 << 16)(self._next_end)
        end, last, sizes = b"", [NO_TOKEN], self.sizes.tolist()  # the last token up to each byte, from the last part's border on
        for n, byte in enumerate(piece, 1):
            end = step(end, byte)
            last.append(next(x for x in outputs(end) if follow(last[-sizes[x]], x)))
            if n == len(piece) or not n % wait:
                border = at = len(last) - 1 if n == len(piece) else self._settled(last, len(end))
                part = []
                while at:
                    part.append(last[at])
                    at -= sizes[last[at]]
                yield np.array(part[::-1], "<u4").tobytes()
                del last[:border]

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece; a piece that is itself a token is that token.

        All pieces take their next byte together; very long ones don't keep the others waiting.
        """
        long = {x: b"".join(self.encode_long(x)) for x in pieces if len(x) > LONG_PIECE}
        whole, pieces = pieces, [b"" if x in long else x for x in pieces]
        sizes = np.array([*map(len, pieces)], np.int64)
        order = np.argsort(-sizes, kind="stable")
        base = np.cumsum(sizes + 1) - sizes - 1  # each piece has a place before its first byte
        data, last = np.frombuffer(b"\0" + b"\0".join(pieces), np.uint8), np.full(sizes.sum() + len(sizes), NO_TOKEN, np.int32)
        state, waiting = np.zeros(len(sizes), np.int32), np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        for n, live in enumerate(waiting.tolist(), 1):
            at = base[order[:live]] + n
            state = self._step(state[:live], data[at])
            for output in range(self.outputs.shape[1]):
                token = self.outputs[state, output]
                open_ = np.flatnonzero(last[at] == NO_TOKEN)
                if not len(open_):
                    break
                token, here = token[open_], at[open_]
                fits = self._all_follow(last[here - self.sizes[token]], token)
                last[here[fits]] = token[fits]
        final, end = np.zeros(len(last), bool), base + sizes
        left = np.flatnonzero(sizes)
        while len(left):
            final[end[left]] = True
            end[left] -= self.sizes[last[end[left]]]
            left = left[end[left] > base[left]]
        ids, borders = last[final].astype("<u4").tobytes(), 4 * np.append(0, np.cumsum(final)[base + sizes])
        return [self.ranks[piece].to_bytes(4, "little") if piece in self.ranks else long.get(piece, ids[a:b])
                for piece, a, b in zip(whole, borders.tolist(), borders[1:].tolist(), strict=False)]


class Codec:
    """Encodes and decodes whole texts with one rank table."""

    def __init__(self, lines: bytes):
        ranks = parse_ranks(lines)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.cut = regex.compile(CUT_PATTERN)
        self.transducer, self.pieces = Transducer(ranks), {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of distinct pieces; what is new among these is encoded together."""
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        new = [x for x in pieces if x not in self.pieces]
        self.pieces.update(zip(new, self.transducer.encode(new), strict=True))
        packed = [*map(self.pieces.__getitem__, pieces)]
        for piece in new:
            if len(piece) > MAX_KEPT_PIECE:
                del self.pieces[piece]
        return packed

    def _packed(self, texts: list[str]) -> list[bytes]:
        """Packed ids of texts, each distinct piece looked up once."""
        encoded = [x.encode() for x in texts]
        data, bounds = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        if not data:
            return encoded
        starts = piece_starts(np.frombuffer(data, np.uint8), bounds)
        borders = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, borders, pa.py_buffer(data)]).dictionary_encode()
        which, packed = pieces.indices.to_numpy(), self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([*map(len, packed)]) // 4
        ends, count = np.cumsum(sizes), sizes[which]
        upto = np.append(0, np.cumsum(count))
        ids = np.frombuffer(b"".join(packed), "<u4")[np.repeat((ends - sizes)[which] - upto[:-1], count) + np.arange(upto[-1])]
        at = upto[np.searchsorted(starts, bounds)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts that can be encoded one by one."""
        start = 0
        while start < len(text):
            cut = self.cut.search(text, start + RUN_CHARS)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            if len(text) > RUN_CHARS:
                yield from self._packed(held)
                held, size = [], 0
                yield b"".join(x for part in self._parts(text) for x in self._packed([part]))
                continue
            held.append(text)
            size += len(text)
            if size > RUN_CHARS:
                yield from self._packed(held)
                held, size = [], 0
        yield from self._packed(held)

    def chunks(self, packed: bytes) -> Iterator[bytes]:
        for start in range(0, len(packed), 4 * DECODE_CHUNK):
            ids = np.frombuffer(packed[start: start + 4 * DECODE_CHUNK], "<u4").tolist()
            yield b"".join(map(self.tokens.__getitem__, ids))


def stream_text(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text as its bytes arrive; a character split between two chunks waits for its last byte."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield decoder.decode(chunk)
    yield decoder.decode(b"", final=True)


#: Codecs of this process.  One goes with its broadcast, which a worker drops when it turns to a job without it.
_codecs: WeakKeyDictionary[Broadcast, Codec] = WeakKeyDictionary()


def _codec(ranks: Broadcast) -> Codec:
    """This process's codec, built once from the broadcast rank file."""
    if ranks not in _codecs:
        _codecs[ranks] = Codec(ranks.value)
    return _codecs[ranks]


def broadcast_ranks(df: DataFrame, path: str) -> Broadcast:
    """Sends a rank file, a few megabytes at most, from the driver's ``path`` to the executors."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks: Broadcast, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Adds the packed token ids of every whole text; a null text counts as empty.

    Ids are stored as little-endian unsigned 32-bit integers in one binary
    value (``octet_length(token_ids) / 4`` of them); :func:`id_array` gives an
    array.  Control strings in a text are ordinary text.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        found = pa.array(codec.encode(x.as_py() or "" for x in texts), pa.binary())
        release_unused()
        return found

    return docs.withColumn(out, ids(F.col(text)))


def decode(tokens: DataFrame, ranks: Broadcast, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds the text of packed token ids, decoded chunk by chunk; null ids give an empty text.

    Bytes that are no valid UTF-8 become U+FFFD, as a cut token sequence may have them.
    """

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        found = pa.array(("".join(stream_text(codec.chunks(x.as_py() or b""))) for x in packed), pa.string())
        release_unused()
        return found

    return tokens.withColumn(out, texts(F.col(ids)))


def id_array(packed: Column) -> Column:
    """Packed ids as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def unpacked(values: pa.Array) -> pa.Array:
        return pa.array([None if x is None else np.frombuffer(x, "<u4").astype("i4") for x in values.to_pylist()],
                        pa.list_(pa.int32()))

    return unpacked(packed)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    ranks = broadcast_ranks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
