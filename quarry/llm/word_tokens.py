"""Tokenising a batch of texts through its distinct words, each encoded once.

A byte-level BPE starts a new token at every single space before other text, so a text's
tokens are those of its words one after another.  Texts where that may not hold, as with
several spaces in a row, count as one word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How the byte-level pre-tokeniser cuts a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space after a space, or at the end: its tokens may depend on what surrounds it.
UNEVEN = r" [\s\v\p{Z}\x{85}\x{1c}-\x{1f}]| \z"


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, of ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def parts(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class Words:
    """Texts as indices of distinct words.

    ``spaced`` are the words that follow a space, ``alone`` those that start a text and the
    texts that can't be cut.  Text ``order[i]`` is ``index[starts[i]:starts[i + 1]]``, where
    numbers from ``len(spaced)`` on mean ``alone``.
    """

    def __init__(self, texts: pa.StringArray, special: str = ""):
        uneven = pc.match_substring_regex(texts, f"{UNEVEN}|{special}" if special else UNEVEN)
        cut, whole = texts.filter(pc.invert(uneven)), texts.filter(uneven)
        lists = pc.split_pattern(cut, " ")
        offsets = lists.offsets.to_numpy()
        offsets, words = offsets - offsets[0], lists.flatten()
        leads = np.zeros(len(words), bool)
        leads[offsets[:-1]] = True
        spaced = words.filter(pa.array(~leads)).dictionary_encode()
        alone = pa.concat_arrays([words.filter(pa.array(leads)), whole]).dictionary_encode()
        at = np.full(len(words) + len(whole), -1, np.int64)
        at[:len(words)][~leads] = spaced.indices.to_numpy()
        at[at < 0] = alone.indices.to_numpy() + len(spaced.dictionary)
        self.index, self.spaced, self.alone = at, spaced.dictionary, alone.dictionary
        self.starts = np.concatenate([offsets, offsets[-1] + 1 + np.arange(len(whole))])
        uneven = uneven.to_numpy(zero_copy_only=False)
        self.order = np.concatenate([np.flatnonzero(~uneven), np.flatnonzero(uneven)])


class ByteLevelBpe:
    """A byte-level BPE in the JSON format of the tokenizers library.

    Without ``special``, the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special: bool = True):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = not special
        spec = json.loads(tokenizer_json)
        self.special = "|".join(re.escape(t["content"]) for t in spec["added_tokens"]) if special else ""
        # printable bytes stand for themselves; the others follow from 256 on, in order
        letters = sorted(ByteLevel.alphabet())
        values = {c: ord(c) for c in letters if ord(c) < 256}
        values |= zip((c for c in letters if ord(c) > 255), (b for b in range(256) if chr(b) not in values))
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(values[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in added}
        self.bytes_of = np.zeros(max(ranks.values()) + 2, np.int64)
        for piece, i in ranks.items():
            self.bytes_of[i] = len(piece)
        self.joined = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all distinct words, and how many each has."""
        spaced = np.empty(0, np.uint32)
        lengths = np.empty(0, np.int64)
        if len(words.spaced):
            spaced = self.joined.encode_to_numpy(" " + " ".join(words.spaced.to_pylist()))
            ends = np.cumsum(pc.binary_length(words.spaced).to_numpy().astype(np.int64) + 1)
            lengths = np.diff(np.searchsorted(np.cumsum(self.bytes_of[spaced]), ends), prepend=-1)
        alone = [e.ids for e in self.library.encode_batch_fast(words.alone.to_pylist(), add_special_tokens=False)]
        return (np.concatenate([spaced, *(np.array(ids, np.uint32) for ids in alone)]),
                np.concatenate([lengths, np.array([len(ids) for ids in alone], np.int64)]))
