"""Token counts under a unigram piece vocabulary, sharing work between words with equal prefixes.

A unigram tokenizer cuts every word into the pieces with the highest total log probability.  The
best score of a prefix does not depend on what follows it, so the distinct words of a batch are
inserted in a trie and the forward score of each trie node is computed once, however many words
pass through it.  The count at a word's terminal node serves all of its occurrences.

The trie is walked depth first, which is the sorted order of the words, so memory holds one path
and the terminal counts.  Counting needs no shuffle: each task handles its own documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchmart.llm.words import split_words, text_slices

WORD_START = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with log probabilities.  A character that is no piece costs one token per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_score: float

    @classmethod
    def from_ranked(cls, pieces: Iterable[str], offset: float = 2.7) -> "PieceVocabulary":
        """Give pieces, most frequent first, Zipf-Mandelbrot probabilities ~ 1 / (rank + offset)."""
        ranked = list(dict.fromkeys(pieces))
        total = math.log(math.fsum(1 / (r + offset) for r in range(1, len(ranked) + 2)))
        scores = {p: -math.log(r + offset) - total for r, p in enumerate(ranked, 1)}
        return cls(scores, -math.log(len(ranked) + 1 + offset) - total)

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "PieceVocabulary":
        """The normal pieces of a sentencepiece model, ranked by the scores it stores."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.vocab_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids.sort(key=lambda i: (-model.get_score(i), i))
        return cls.from_ranked(model.id_to_piece(i) for i in ids)

    def trie(self) -> dict:
        """Nested dictionaries by character; a piece's score stands under the empty string."""
        root: dict = {}
        for piece, score in self.scores.items():
            node = root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        return root


def terminal_counts(words: Iterable[str], pieces: dict, byte_score: float) -> Iterator[int]:
    """Tokens in the best cut of each word; ``words`` must be sorted.  Ties take fewer tokens.

    ``pieces`` is a vocabulary's trie.  Every node on the path keeps its forward score, its
    negated token count and the pieces still open there, each with the forward values at its start.
    """
    path = ""
    nodes: list[tuple[float, int, list]] = [(0.0, 0, [])]
    for word in words:
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del nodes[shared + 1:]
        score, count, opened = nodes[-1]
        for char in word[shared:]:
            single = pieces.get(char)
            if single is None or "" not in single:
                n_bytes = len(char.encode("utf-8", "surrogatepass"))
                best, fewest = score + n_bytes * byte_score, count - n_bytes
            else:
                best, fewest = score + single[""], count - 1
            still = []
            for node, start_score, start_count in opened:
                node = node.get(char)
                if node is not None:
                    still.append((node, start_score, start_count))
                    if "" in node:
                        here = start_score + node[""]
                        if here > best or here == best and start_count - 1 > fewest:
                            best, fewest = here, start_count - 1
            if single is not None:
                still.append((single, score, count))
            score, count, opened = best, fewest, still
            nodes.append((score, count, opened))
        path = word
        yield -count


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``n_tokens``.

    Words are separated by white space and start with the word-start piece.  Null and empty texts
    have no words and no tokens.  Repeated rows are counted each for itself; null ids are kept;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.trie()
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            order = pc.sort_indices(words.vocabulary)
            distinct = pc.binary_join_element_wise(WORD_START, words.vocabulary.take(order), "").to_pylist()
            found = terminal_counts(distinct, pieces, shared.value.byte_score)
            counts = np.zeros(len(distinct), np.int64)
            counts[order.to_numpy()] = np.fromiter(found, np.int64, len(distinct))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.lengths), pa.array(words.sums(counts[words.codes]))],
                ["id", "n_words", "n_tokens"],
            )

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
