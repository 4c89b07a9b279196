"""SentencePiece BPE encoding and decoding through a table of last tokens.

Merging the best-scored pair again and again gives every prefix of a text exactly one last token,
and two tokens can stand side by side exactly if their joined text is encoded as the two.  So a text
is encoded from left to right without any merging: an automaton lists the pieces that end at a
character, and the one that can follow the last token of the prefix before it is the last token here.
The ids are then read backwards.  The time is linear in the length of the text.

Pieces hold white space only at their start, so words with the space before them are encoded
apart and each distinct one once.  Neither direction shuffles anything.
"""

from __future__ import annotations

import codecs
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.llm.words import list_slices, text_slices

SPACE = "▁"  # stands for a space within pieces
KNOWN_CHARS = 1 << 20  # characters of encoded words that a worker remembers
KNOWN_STATES = 1 << 18
DECODED_IDS = 256 << 10  # ids decoded at once
_stretches = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

# A broken sequence of bytes is shown as one replacement character for each of its bytes.
codecs.register_error("replace-each", lambda error: ("�" * (error.end - error.start), error.end))


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id, with the scores of those that merges may give.

    ``kinds`` has for each id: ``normal``, ``byte``, ``control`` or ``unknown``.  Ids of the 256 single
    bytes are needed, since characters that are no piece are written with them.
    """

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[str]
    begin: int
    end: int

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """The vocabulary of a sentencepiece BPE model that leaves texts as they are."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        kinds = ["byte" if model.is_byte(i) else "control" if model.is_control(i) else "unknown" if model.is_unknown(i) else "normal" for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], kinds, model.bos_id(), model.eos_id())

    @cached_property
    def encoder(self) -> "PrefixEncoder":
        """An encoder that serves all tasks of a Python worker."""
        return PrefixEncoder(self)


class PrefixEncoder:
    """Encodes words; what it learns about pairs, states and words is kept for later ones.

    A state of the automaton is the longest end of the text read so far that starts a piece.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.costs = {p: -s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k == "normal"}
        self.byte_ids = [i for i, k in enumerate(model.kinds) if k == "byte"]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        if any(SPACE in p.lstrip(SPACE) for p in self.costs):
            raise ValueError("a piece holds white space after other characters")
        if any(c not in self.costs for p in self.costs for c in p):
            raise ValueError("a character of a piece is no piece itself")
        # Pieces that don't come out of merges never stand in an encoded text.
        self.tokens = {p: i for i, p in enumerate(model.pieces) if p in self.costs and self.merged(p) == [p]}
        self.starts = {p[:n] for p in self.tokens for n in range(len(p) + 1)}
        self.states: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.pairs: dict[int, dict[int, bool]] = {}
        self.words: dict[str, list[int]] = {}
        self.learnt = 0

    def merged(self, text: str) -> list[str]:
        """The definition, for short texts: join the best-scored pair, of equal ones the first."""
        cost, parts = self.costs.get, list(text)
        open_ = [cost(joined, math.inf) for joined in map(str.__add__, parts, parts[1:])]
        while open_ and (best := min(open_)) < math.inf:
            at = open_.index(best)
            parts[at] += parts.pop(at + 1)
            open_.pop(at)
            if at < len(open_):
                open_[at] = cost(parts[at] + parts[at + 1], math.inf)
            if at:
                open_[at - 1] = cost(parts[at - 1] + parts[at], math.inf)
        return parts

    def advance(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """The state after a state and one more character, and the tokens that end there with their lengths."""
        state = next(read[i:] for i in range(len(read) + 1) if read[i:] in self.starts)
        ends = [(self.tokens[state[i:]], len(state) - i) for i in range(len(state)) if state[i:] in self.tokens]
        if len(self.states) >= KNOWN_STATES:
            self.states.clear()
        self.states[read] = state, ends
        return state, ends

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side."""
        both = [self.model.pieces[left], self.model.pieces[right]]
        fits = self.pairs.setdefault(left, {})[right] = self.merged("".join(both)) == both
        return fits

    def learn(self, words: Iterable[str]) -> None:
        """Encode words of any length.  In sorted order each starts from the table of the one before it."""
        states, pairs, byte_ids, pieces = self.states, self.pairs, self.byte_ids, self.model.pieces
        last = [-1]  # last token of each prefix; -1 for none, or for a character that is no piece
        reached, before = [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], reached[shared + 1:]
            state, before = reached[shared], word
            for char in word[shared:]:
                read = state + char
                state, ends = states.get(read) or self.advance(read)
                reached.append(state)
                for token, length in ends:
                    left = last[-length]
                    if left >= 0:
                        fits = pairs[left].get(token) if left in pairs else None
                        if not (self.can_follow(left, token) if fits is None else fits):
                            continue
                    last.append(token)
                    break
                else:
                    last.append(-1)
            ids, at = [], len(word)
            while at:
                token = last[at]
                if token < 0:
                    ids += [byte_ids[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
                    at -= 1
                else:
                    ids.append(token)
                    at -= len(pieces[token])
            ids.reverse()
            self.words[word] = ids
            self.learnt += len(word)

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each text between the begin and end ids; a text that isn't empty gets a space before it."""
        split = [_stretches(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.learnt > KNOWN_CHARS:
            self.words.clear()
            self.learnt = 0
        self.learn(set(chain.from_iterable(split)).difference(self.words))
        for words in split:
            yield [self.model.begin, *chain.from_iterable(map(self.words.__getitem__, words)), self.model.end]


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the begin id, the text's ids and the end id.

    A null or empty text has just the two.  Text that looks like a control piece is ordinary text.
    Every row is encoded for itself, repeats too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in text_slices(batches, "text", 1 << 20):
            lists = [np.array(ids, np.int32) for ids in encoder.encode(t or "" for t in batch.column("text").to_pylist())]
            ends = np.cumsum([0, *map(len, lists)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(to_ids, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(ids: Sequence[int], model: PieceModel, surfaces: Sequence[bytes]) -> str:
    """The text behind the ids: without control pieces and without the space put before the text."""
    text = b"".join([surfaces[i] for i in ids]).decode("utf-8", "replace-each")
    first = next((i for i in ids if model.kinds[i] != "control"), None)
    starts_spaced = first is not None and model.kinds[first] == "normal" and model.pieces[first].startswith(SPACE)
    return text[1:] if starts_spaced else text


def surfaces(model: PieceModel) -> list[bytes]:
    """The bytes that each id adds to a text."""
    shown = {"control": lambda p: b"", "unknown": lambda p: " ⁇ ".encode(), "byte": lambda p: bytes([int(p[3:5], 16)]),
             "normal": lambda p: p.replace(SPACE, " ").encode()}
    return [shown[k](p) for p, k in zip(model.pieces, model.kinds)]


def decode(encoded: DataFrame, model: PieceModel, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the text that the ids stand for; null ids give an empty text.

    Bytes that are no UTF-8 become replacement characters.  An id outside the model raises an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((model, surfaces(model)))
    at = encoded.columns.index(ids_col)

    def to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in list_slices(batches, at, DECODED_IDS):
            lists = batch.column(at)
            texts = [decode_ids(lists[i].values.to_numpy().tolist() if lists[i].is_valid else (), *shared.value) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(to_text, f"{fields}, `{out_col}` string")
