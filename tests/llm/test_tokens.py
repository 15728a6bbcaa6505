"""Token counts and packing against the tokenizer libraries."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.packing import pack, token_ids
from quarry.llm.token_counts import count_tokens, transducer
from quarry.llm.word_tokens import ByteLevelBpe


def made_up(seed, letters):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(3000)]


def test_transducer_counts_like_the_library(tokenizers):
    import sentencepiece

    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = made_up(1, "abcdeghinorst ▁  日\n.,!0129😀THEéин") + ["<s> </s> <unk> <0x0A>", " " * 41 + "x", "x" * 300]
    assert transducer(model).counts(texts).tolist() == [len(library.encode(t)) for t in texts]


def test_counts_of_odd_rows(spark, docs, tokenizers):
    counted = docs.select("text", count_tokens(spark, os.path.join(tokenizers, "piece_bpe_32k.model"), F.col("text")).alias("n")).collect()
    assert all((r.n == 0) == (not r.text) for r in counted)


def test_words_give_the_library_ids(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        bpe = ByteLevelBpe(f.read())
    texts = made_up(2, "abcdeghinorst'  \n\t.,!0129😀THEéин\xa0\x1f\x85") + ["it's <|endoftext|> here", "a\n b", "a \nb", "a  b", "end ", ""]
    found = {}
    for order, tokens, ids in token_ids(bpe, pa.array(texts), 0):
        found |= zip(order.tolist(), (part.tolist() for part in np.split(ids, np.cumsum(tokens)[:-1])))
    want = bpe.library.encode_batch(texts, add_special_tokens=False)
    assert [found[i] for i in range(len(texts))] == [e.ids + [0] for e in want]


def test_pieces_cover_every_token_once(docs, no_docs, tokenizers):
    file, length = os.path.join(tokenizers, "byte_bpe_50k.json"), 64
    pieces = pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), file, length).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    with open(file, encoding="utf-8") as f:
        tokenizer = ByteLevelBpe(f.read()).library
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    assert set(by_doc) == set(texts)
    for doc_id, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    last = max(by_sequence)
    for sequence, spans in by_sequence.items():
        at = 0
        for offset, size in sorted(spans):
            assert offset == at
            at += size
        assert at == length or sequence == last
    assert pack(no_docs, file).count() == 0
