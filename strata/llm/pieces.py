"""SentencePiece encoding and decoding with merge-type (BPE) models.

A merge-type encoder joins the best-scored pair of neighbouring symbols until
no pair is a piece.  Two facts make that a table lookup instead:

* every beginning of a text has exactly one last token, whatever follows;
* tokens form an encoding if and only if each pair of neighbours does.

So the table of a word stores one token per prefix: of the pieces that end
there (found by an Aho-Corasick automaton), the one that is compatible with the
last token of what stands before it.  The ids are then read off backwards.  The
work is linear in the word's length, however long it is.

Texts are cut where no piece can reach across, before white space, and every
distinct word is encoded once per worker.  Normalising and decoding are the
library's own.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from strata.llm.words import text_slices

SPACE = "▁"  # stands for a space in pieces
_NEVER = float("-inf")
_CACHED_WORDS, _CACHED_PAIRS = 250_000, 1_000_000  # about 75 and 50 MB
_CHUNK = 1 << 20

# Made up: what each encoder must encode like the library before it is used.
_PROBES = ["", " ", "Hello,  world!   x", "a\tb\n\n c ▁d", "été 日本語 \U0001f600\U0001f600", "aaaaaaaaa 1234567 ....",
           "<s> </s> <unk> <0x41>"]


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with the same model, without sampling."""

    def __init__(self, model_file: str):
        self.model = _model(model_file)
        reserved = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        self.ids = {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size())
                    if not any(is_kind(i) for is_kind in reserved)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece), {}))  # with what is known of the tokens before it
        self.automaton.make_automaton()
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(".+" if crossed else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.break_at = None if crossed else re.compile(f"(?<!{SPACE}){SPACE}")
        self.word_ids = lru_cache(maxsize=_CACHED_WORDS)(self._encode_word)
        self.merges = lru_cache(maxsize=None)(self._merges)  # at most one entry per piece and character
        self.known_pairs = 0
        for probe in _PROBES:
            if self.encode(probe).tolist() != self.model.encode(probe):
                raise ValueError(f"{model_file} is no merge-type model without user-defined symbols")

    def _merges(self, token: str) -> list[tuple[float, str, str]] | None:
        """(score, first symbol, last symbol) after each merge that builds the token; None if merging ends elsewhere."""
        symbols, steps = list(token), []
        while len(symbols) > 1:
            score, at = max((self.scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == _NEVER:
                return None
            symbols[-at:2 - at] = [symbols[-at] + symbols[1 - at]]
            steps.append((score, symbols[0], symbols[-1]))
        return steps

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both tokens gives just these two.

        Replays both tokens' own merges by score, the left one first in a tie,
        until a merge across their border would come first or none is left.
        """
        mine, other = self.merges(left), self.merges(right)
        if mine is None or other is None:
            return False
        if not left:
            return True
        tail, head, i, j = left[-1], right[0], 0, 0
        while True:
            across = self.scores.get(tail + head, _NEVER)
            score_left = mine[i][0] if i < len(mine) else _NEVER
            score_right = other[j][0] if j < len(other) else _NEVER
            if across > score_left and across >= score_right:
                return False
            if score_left == score_right == _NEVER:
                return True
            if score_left >= score_right:
                tail, i = mine[i][2], i + 1
            else:
                head, j = other[j][1], j + 1

    def _encode_word(self, word: str) -> bytes:
        last = ["", *word]  # a character without a piece of its own is a symbol all the same
        found_at = -1
        for end, (token, length, known) in self.automaton.iter(word):
            if end != found_at:
                previous = last[end + 1 - length]
                fits = known.get(previous)
                if fits is None:
                    fits = known[previous] = self._compatible(previous, token)
                    self.known_pairs += 1
                if fits:
                    last[end + 1], found_at = token, end
        if self.known_pairs > _CACHED_PAIRS:
            self.known_pairs = 0
            for _, _, known in self.automaton.values():
                known.clear()
        ids, at = [], len(word)
        while at:
            token = last[at]
            found = self.ids.get(token)
            ids += [found] if found is not None else self._fallback(token)
            at -= len(token)
        return array("i", ids[::-1]).tobytes()

    def _fallback(self, character: str) -> list[int]:
        """Ids, last one first, of a character that the model has no piece for."""
        return [i for i in self.model.encode_as_ids(character) if self.model.is_byte(i) or self.model.is_unknown(i)][::-1]

    def _chunks(self, text: str):
        """The text in pieces of about a million characters, so that the words of an endless one never exist at once."""
        at = 0
        while at < len(text):
            found = self.break_at.search(text, at + _CHUNK) if self.break_at else None
            end = found.start() if found else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end ids."""
        ids = []
        for chunk in self._chunks(self.model.normalize(text)):
            ids += map(self.word_ids, self.words.findall(chunk))
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(maxsize=1)
def _model(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encoded(text: str | Column, model_file: str) -> Column:
    """The ids of each text and the model's end id; a NULL or empty text is the end id alone.

    ``model_file`` must be readable on every executor.
    """
    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model_file)
        end = np.array([encoder.model.eos_id()], np.int32)
        for batch in batches:
            for texts in text_slices(pa.RecordBatch.from_arrays([batch], ["text"]), 0):
                ids = [part for text in texts.column(0).to_pylist() for part in (encoder.encode(text or ""), end)]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)).reshape(-1, 2).sum(axis=1)
                yield pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(np.concatenate(ids)))
    # Keeps the planner from running it again for each use of the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: str | Column, model_file: str) -> Column:
    """The text of each array of ids; begin and end ids add nothing, and NULL gives an empty text."""
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                arrays = batch.slice(at, 256).fill_null([])
                flat, ends = arrays.flatten().to_numpy(), np.cumsum(arrays.value_lengths().to_numpy())
                yield pa.array([model.decode(part.tolist()) for part in np.split(flat, ends)[:-1]], pa.string())
    return decode(ids)
