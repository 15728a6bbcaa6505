"""Token counts through a finite-state transducer compiled from a tokenizer's vocabulary.

The vocabulary is a byte-fallback BPE of word pieces.  Reading a word character by
character, the transducer's state holds the text that a piece may still extend and where
tokens end in it; each transition is annotated with the change in the number of tokens.
States and transitions are compiled when a text first needs them.

A space always leads back to the start state, so a chunk that starts at a space maps every
state to the same one and contributes a constant count.  Whole words thereby act as single
transitions, chunk maps compose by addition, and the counts of all texts of a batch are
differences of one prefix sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space in the vocabulary
#: Words and transitions that a worker remembers.
REMEMBERED = 300_000
#: Characters of the longest word that is remembered; text without spaces is one long word.
LONGEST = 64
NEVER = float("-inf")


class State(dict):
    """Transitions by character: the next state and the change in the number of tokens."""

    __slots__ = ("text", "ends")

    def __init__(self, text: str, ends: tuple):
        super().__init__()
        self.text = text  # what a longer piece may still extend
        self.ends = ends  # for each position in it, the token that ends there and the count so far


class Transducer(dict):
    """Maps a word, led by a space that is left out, to its number of tokens."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.open = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.pair_stands = lru_cache(REMEMBERED)(self._pair_stands)
        self.states: dict[tuple, State] = {}
        self.start = State("", ((None, 0),))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by definition: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        joint = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joint and (best := max(joint)) > NEVER:
            i = joint.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = scores.get(parts[i - 1] + parts[i], NEVER)
            if i < len(joint):
                joint[i] = scores.get(parts[i] + parts[i + 1], NEVER)
        return parts

    def _pair_stands(self, left: str | None, right: str) -> bool:
        """Whether ``right`` follows ``left`` as a token: nothing merges across or splits them."""
        return self.merged((left or "") + right) == ([left, right] if left else [right])

    def compile(self, state: State, char: str) -> tuple[State, int]:
        text, ends = state.text + char, state.ends
        last = len(text) - 1
        for i in range(len(text)):
            piece = text[i:]
            if (i == last or piece in self.scores) and ends[i] and self.pair_stands(ends[i][0], piece):
                break
        count = ends[i][1] + (1 if piece in self.scores else len(piece.encode("utf-8", "surrogatepass")))
        keep = next((k for k in range(len(text)) if text[k:] in self.open), len(text))
        # only where a longer piece may start does the token before it matter
        ends = (*((end[0], end[1] - count) if end and text[k:] in self.open else None for k, end in enumerate(ends[keep:], keep)), (piece, 0))
        key = (text[keep:], ends)
        return self.states.setdefault(key, State(*key)), count

    def __missing__(self, word: str) -> int:
        if len(self.states) > REMEMBERED:
            self.states.clear()
            self.start = State("", ((None, 0),))
        state, count = self.start, 0
        for char in MARK + word.replace(" ", MARK):
            step = state.get(char)
            if step is None:
                step = state[char] = self.compile(state, char)
            state, change = step
            count += change
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = count
        return count

    def words(self, text: str) -> list[str]:
        """``text``, led by a space, cut before each run of spaces and without its first space."""
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ") if text else []

    def counts(self, texts: list[str]) -> np.ndarray:
        cut = [self.words(t) for t in texts]
        ends = np.cumsum([len(words) for words in cut])
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1] if len(ends) else 0))])
        return sums[ends] - sums[np.concatenate([[0], ends[:-1]])] if len(ends) else sums[:0]


@lru_cache(2)
def transducer(model: bytes) -> Transducer:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return Transducer({pieces.id_to_piece(i): pieces.get_score(i) for i in range(pieces.get_piece_size())
                       if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))})


def count_tokens(spark: SparkSession, model_file: str, text: Column) -> Column:
    """The number of tokens of ``text`` under the SentencePiece BPE model in ``model_file``.

    The file is read on the driver.  Null and empty texts have no tokens.
    """
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = transducer(model.value)
        for texts in batches:
            yield pd.Series(tokens.counts(texts.tolist()))

    return count(F.coalesce(text, F.lit("")))
