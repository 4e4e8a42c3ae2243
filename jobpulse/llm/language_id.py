"""Language identification by cross-parsing: how few phrases of a language make up a text.

For each language a suffix automaton of labelled texts knows every substring of
them. A new text is parsed from left to right into the longest phrases that the
automaton knows, across words; the fewer phrases, the closer the language. The
language with the fewest phrases for the text wins, each normalised by what one
phrase costs in that language: the logarithm of the places it may come from and of the bytes that may follow.

Texts are compared by their letters: lower-cased, with one space for whatever stands between. Many texts are parsed side by side, one
byte of each at a time, so a long text is cut into pieces that are parsed on their own and added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobpulse.llm.byte_text import buffers, portions

TRAINING_ROWS = 400  # labelled rows drawn for a language, at most about
TRAINING_CHARACTERS = 30_000  # of the drawn rows, those that fit in whole are learned
PIECE = 1024  # bytes of a text that are parsed in one go
UNDETERMINED = "und"

SPACE = 0x20
LETTERS = np.full(256, SPACE, dtype=np.uint8)  # bytes of lower-cased text as they are compared
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x61, 0x7B), *range(0x80, 0x100)]


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of lower-cased texts, with one space for each run of ASCII characters that are no letters."""
    data, offsets = buffers(pc.utf8_lower(column))
    data = LETTERS[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != SPACE) | (data[:-1] != SPACE)
    before = np.zeros(len(data) + 1, dtype=np.int32)  # Arrow's strings hold less than 2 GB together
    np.cumsum(kept, out=before[1:])
    return data[kept], before[offsets].astype(np.int64)


class SuffixAutomaton:
    """All substrings of a text, in a number of states linear in its length.

    ``next`` has for each state the symbols that lead on from it.
    """

    def __init__(self, next: list[dict[int, int]]) -> None:
        self.next = next

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        self = cls([{}])
        link, length, last = [-1], [0], 0
        for symbol in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = new
                at = link[at]
            if at >= 0:
                to = self.next[at][symbol]
                if length[at] + 1 == length[to]:
                    link[new] = to
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and self.next[at].get(symbol) == to:
                        self.next[at][symbol] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        return self

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """The automaton as ``column`` of each byte and ``table`` of where each state leads with each column.

        An entry is twice the place of the next state's row, plus 1 if a new phrase begins with the byte.
        Bytes that the text lacks share column 0 and lead back to the start.
        """
        symbols = sorted(self.next[0])
        column = np.zeros(256, dtype=np.uint8)  # letters are fewer than 256 bytes, so one more fits
        column[symbols] = np.arange(1, len(symbols) + 1)
        width = len(symbols) + 1
        begin = np.zeros(width, dtype=np.int32)
        begin[column[symbols]] = [self.next[0][c] * width * 2 for c in symbols]
        table = np.tile(begin + 1, (len(self.next), 1))
        ways = np.array([(state, symbol, to) for state, step in enumerate(self.next) if state for symbol, to in step.items()], dtype=np.int32).reshape(-1, 3)
        table[ways[:, 0], column[ways[:, 1]]] = ways[:, 2] * width * 2
        return column, table.ravel()


def count_phrases(data: np.ndarray, offsets: np.ndarray, column: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of longest matches that make up each text, an unknown byte being one of its own."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    row = np.repeat(np.arange(len(sizes)), pieces)
    within = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    length = np.minimum(sizes[row] - within, PIECE)
    longest = np.argsort(-length, kind="stable")
    starts, length = (offsets[row] + within)[longest], length[longest]
    symbols = column[data]
    state, count = np.zeros(len(row), np.int32), np.zeros(len(row), np.int32)
    going = np.searchsorted(-length, -np.arange(length.max(initial=0)))  # pieces longer than each number of bytes
    for at, n in enumerate(going):
        found = table.take(state[:n] + symbols.take(starts[:n] + at))
        count[:n] += found & 1
        state = found >> 1
    return np.bincount(row[longest], count, len(sizes)).astype(np.int64)


class LanguageModel:
    """The languages, the automaton of each as a table of steps, and what one of its phrases costs."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.languages = sorted(texts)
        learned = [letters(pa.array([" ".join(texts[name])], pa.large_string()))[0].tobytes() for name in self.languages]
        self.steps = [SuffixAutomaton.of(text).steps() for text in learned]
        self.cost = [math.log(256 * (len(text) + 1)) for text in learned]

    def predict(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Language of each text and a score from 0 (a tie) to 1; undetermined where no letter is."""
        told = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(self.languages)
        if not told.any():
            return pa.array([UNDETERMINED] * len(column), pa.string()), pa.array(np.zeros(len(column)))
        data, offsets = letters(column)
        costs = np.stack([cost * count_phrases(data, offsets, *steps) for steps, cost in zip(self.steps, self.cost)])
        best = costs.argmin(axis=0)
        first, second = np.sort(costs, axis=0)[:2] if len(costs) > 1 else (np.zeros(len(column)), np.ones(len(column)))
        score = np.where(told, 1 - first / np.maximum(second, 1), 0.0)
        return pa.array(np.where(told, np.array(self.languages, dtype=object)[best], UNDETERMINED), pa.string()), pa.array(score)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Model of the languages named in ``lang_col``, from whole texts of about ``TRAINING_ROWS`` rows of each.

    Rows are drawn by a hash of their text; those without text or label are left out, and copies count once. Of the
    drawn texts those are learned that fit into ``TRAINING_CHARACTERS`` together, long ones last, but at least one.
    """
    rows = labelled.select(F.col(text_col).alias("body"), F.col(lang_col).alias("lang")).where("body is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("body"), F.col("count")) < TRAINING_ROWS).select("lang", "body").distinct()
    order = Window.partitionBy("lang").orderBy(F.length("body") * 10 > TRAINING_CHARACTERS, F.xxhash64("body"), "body")
    sized = drawn.withColumn("place", F.row_number().over(order)).withColumn("until", F.sum(F.length("body")).over(order))
    texts: dict[str, list[str]] = {}
    for row in sized.where((F.col("until") <= TRAINING_CHARACTERS) | (F.col("place") == 1)).orderBy("lang", "place").collect():
        texts.setdefault(row["lang"], []).append(row["body"])
    return LanguageModel(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", kept: list[Column | str] = ()) -> DataFrame:
    """``kept`` columns of ``docs`` with ``lang_pred`` and ``score``, one row per input row.

    Null and empty texts, and those without any letter, are undetermined (``und``) with
    score 0. Of languages with equal costs the first by name wins. Prediction reads the text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(*kept, F.col(text_col).alias("_text"))
    kept_names = texts.columns[:-1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, len(kept_names)):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *shared.value.predict(batch.column(len(kept_names)))], names=[*kept_names, "lang_pred", "score"])

    schema = texts.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(predict, schema)
