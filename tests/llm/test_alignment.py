"""Token alignment against a plain walk over both tokenizers' bytes."""

import os
from collections import Counter, defaultdict

from quarry.llm import alignment


def plain_alignment(text, bpe, pieces, alphabet):
    """(a ids, b ids, groups as text, links) by comparing every two tokens."""
    full = (" " + text).encode()
    a = bpe.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    spelt_a = [bytes(alphabet[c] for c in bpe.id_to_token(i)) for i in a]
    spelt_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not text or b"".join(spelt_a) != full or b"".join(spelt_b) != full:
        return [], [], "", []
    spans = lambda spelt: [(sum(map(len, spelt[:i])), sum(map(len, spelt[:i + 1]))) for i in range(len(spelt))]
    spans_a, spans_b = spans(spelt_a), spans(spelt_b)
    cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    inside = lambda ids, spans, lo, hi: ",".join(str(i) for i, (s, _) in zip(ids, spans) if lo <= s < hi)
    groups = ";".join(f"{inside(a, spans_a, lo, hi)}|{inside(b, spans_b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
    links = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
    return a, b, groups, links


def test_alignment_equals_a_plain_walk(spark, docs, no_docs, tokenizers, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    files = [os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    alphabet = {_letter(b): b for b in range(256)}
    assert set(alphabet) == set(ByteLevel.alphabet())
    odd = [(900 + i, t) for i, t in enumerate(["<|endoftext|> </s> x", "a▁b c", "a  b ", "a\n b\n", "tab\tword", "\x00 nul", "<0x0A> <unk>", "été ﬁn ½", "a b\x1f c"])]
    mixed = docs.where("length(text) < 6000 OR text IS NULL").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = mixed.collect()
    want = {t: plain_alignment(t or "", bpe, pieces, alphabet) for t in {r.text for r in rows}}
    counts = Counter(pair for r in rows for pair in set(want[r.text][3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = Counter((r.doc_id, len(a), len(b), groups.count(";") + bool(groups), groups, len(links),
                        sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
                       for r in rows for a, b, groups, links in [want[r.text]])
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert Counter(map(tuple, alignment.with_link_counts(alignment.align(mixed, *files)).select(columns).collect())) == expected
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert Counter(map(tuple, alignment.with_link_counts(alignment.align(mixed, *files)).select(columns).collect())) == expected
    assert alignment.with_link_counts(alignment.align(no_docs, *files)).count() == 0


def _letter(byte):
    """The character that stands for a byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte if byte in plain else 256 + [b for b in range(256) if b not in plain].index(byte))
