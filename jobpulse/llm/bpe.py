"""Byte-pair encoding and decoding as streaming transducers.

The encoding of a text's first ``n`` bytes ends with one certain token, and what
comes before that token is the encoding of the bytes before it. So the encoder
reads byte by byte and notes the last token of each prefix; a token can follow
another if merging their bytes gives these two again. Any later token begins
within the longest token's length of the end: that is the merge list's
sufficient lookahead. Tokens on which all positions within it agree are stable
and are emitted, and what is kept stays of constant size.

The decoder turns tokens into bytes and these into text as characters complete.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from jobpulse.llm.byte_text import SLICE_BYTES, portions

# How byte-level tokenizers cut a text before merging; white space as Unicode defines it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

MEMORY_BYTES = 80 << 20  # of what a worker remembers about pieces it has met
ENTRY_BYTES = 150  # of an entry with its key and value, on average
KNOWN_LENGTH = 64
NO_RANK = 1 << 60
STREAM_STEP = 4096  # bytes between two looks for stable tokens
PIECES_AT_ONCE = 100_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> dict:
    """Tables of a byte-level BPE tokenizer file (JSON), as plain values that can be broadcast."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = byte_characters()
    as_bytes = lambda token: bytes(byte_of[c] for c in token)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
    made = {a + b for a, b in ranks} | {bytes([b]) for b in range(256)}
    return {
        "ids": {t: i for t, i in ids.items() if t in made},
        "tails": {t[i:] for t in made for i in range(len(t))},
        "ranks": ranks,
        "special": special,
        "text": {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()},
        "lookahead": max(map(len, made)),
        "memory": {"known": {}, "lasts": {}, "fits": {}},
    }


class Encoder:
    def __init__(self, tables: dict) -> None:
        self.ids, self.tails, self.ranks, self.special = tables["ids"], tables["tails"], tables["ranks"], tables["special"]
        self.lookahead, self.memory = tables["lookahead"], tables["memory"]
        self.known, self.lasts, self.fits = self.memory.values()
        self.pieces = regex.compile(PIECES)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def merged(self, data: bytes) -> list[bytes]:
        """Apply the merges to a short string, always the first-ranked pair from the left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [self.ranks.get(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = self.ranks.get((parts[i], parts[i + 1]), NO_RANK)
        return parts

    def follows(self, before: bytes, token: bytes) -> bool:
        fits = self.fits.get((before, token))
        if fits is None:
            fits = self.fits[before, token] = self.merged(before + token) == [before, token]
        return fits

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of one piece, each as soon as no further byte can change it."""
        ends: list[bytes] = [b""]  # the last token of each prefix, from the first unstable position on
        base = 0
        for end in range(1, len(data) + 1):
            size, options = 1, []
            while size <= end and (tail := data[end - size : end]) in self.tails:
                if tail in self.ids and end - size >= base:
                    options.append(tail)
                size += 1
            for token in reversed(options):
                before = ends[end - len(token) - base]
                if not before or self.follows(before, token):
                    ends.append(token)
                    break
            if end % STREAM_STEP == 0 and end < len(data):
                stable = self._agreed(ends)
                yield from self._path(ends, stable)
                # keep the stable token itself as what later ones have to follow
                ends, base = ends[stable:], base + stable
        yield from self._path(ends, len(ends) - 1)

    def _agreed(self, ends: list[bytes]) -> int:
        """The last position through which the tokens of all prefixes within the lookahead pass."""
        heads = set(range(max(0, len(ends) - self.lookahead), len(ends)))
        while len(heads) > 1:
            latest = max(heads)
            heads.remove(latest)
            heads.add(max(0, latest - len(ends[latest])))
        return heads.pop()

    def _path(self, ends: list[bytes], at: int) -> list[int]:
        path = []
        while at > 0:
            path.append(self.ids[ends[at]])
            at -= len(ends[at])
        return path[::-1]

    def last(self, data: bytes) -> int:
        """Length of the last token of a short piece. Words share beginnings, so those are remembered."""
        found = self.lasts.get(data)
        if found is None:
            first = len(data) - 1
            while first and data[first - 1 :] in self.tails:
                first -= 1
            while (token := data[first:]) not in self.ids or (first and not self.follows(data[first - self.last(data[:first]) : first], token)):
                first += 1
            found = self.lasts[data] = len(data) - first
        return found

    def short(self, data: bytes) -> tuple[int, ...]:
        ids, end = [], len(data)
        while end:
            first = end - self.last(data[:end])
            ids.append(self.ids[data[first:end]])
            end = first
        return tuple(reversed(ids))

    def learn(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if len(data) > KNOWN_LENGTH:
            return tuple(self.stream(data))
        if (len(self.known) + len(self.lasts) + len(self.fits)) * ENTRY_BYTES > MEMORY_BYTES:
            self.known.clear()
            self.lasts.clear()
            if len(self.fits) * ENTRY_BYTES > MEMORY_BYTES // 2:
                self.fits.clear()
        found = self.known[piece] = self.short(data)
        return found

    def _pieces(self, part: str) -> Iterator[list[str]]:
        if len(part) <= PIECES_AT_ONCE:
            yield self.pieces.findall(part)
            return
        found = (match[0] for match in self.pieces.finditer(part))
        while some := list(islice(found, PIECES_AT_ONCE)):
            yield some

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of a text. Special tokens written out in it become their own ids."""
        parts = self.marks.split(text) if self.marks and any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                yield self.special[part]
                continue
            for pieces in self._pieces(part):
                found = list(map(self.known.get, pieces))
                if None in found:
                    found = [self.learn(p) if f is None else f for p, f in zip(pieces, found)]
                yield from chain.from_iterable(found)


class Decoder:
    """Text of token ids, given in any portions; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, tables: dict) -> None:
        self.bytes_of = tables["text"]
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)), last)


def token_round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text", kept: list[Column | str] = ()) -> DataFrame:
    """``kept`` columns of ``docs`` with ``token_ids`` and ``decoded``, the text that these ids give.

    One row per input row; null counts as empty and has no token. The tokenizer
    file is read once, by the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = docs.select(*kept, docs[text_col].alias("_text"))
    names = texts.columns[:-1]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in portions(batches, len(names)):
            first, size, ids, decoded = 0, 0, [], []
            for row in range(batch.num_rows):
                text = batch.column(len(names))[row].as_py() or ""
                found = list(encoder.encode(text))
                ids.append(pa.array(found, pa.int32()))
                decoded.append(Decoder(shared.value).feed(found, last=True))
                size += len(text)
                if size >= SLICE_BYTES or row == batch.num_rows - 1:
                    offsets = pa.array([0, *map(len, ids)], pa.int32()).to_numpy().cumsum(dtype="int32")
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(ids))
                    own = [c.slice(first, row + 1 - first) for c in batch.columns[: len(names)]]
                    yield pa.RecordBatch.from_arrays([*own, lists, pa.array(decoded, pa.string())], names=[*names, "token_ids", "decoded"])
                    first, size, ids, decoded = row + 1, 0, [], []

    schema = T.StructType([*texts.schema.fields[:-1], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return texts.mapInArrow(convert, schema)
