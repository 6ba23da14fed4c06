"""The alignment of two tokenizers against one that encodes each whole text and compares all tokens."""

import bisect
import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from quarry.llm import token_alignment

DIGITS = {f"<0x{k:02X}>": bytes([k]) for k in range(256)}


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return open(os.path.join(folder, "byte_bpe_50k.json")).read(), open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read()


def plain(texts, byte_bpe, pieces):
    """(text number, n_a, n_b, n_groups, n_links, n_best, count_sum, digest) by comparing whole texts token by token."""
    a, b = tokenizers.Tokenizer.from_str(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    shown = {chr(c): bytes([c]) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    shown |= {chr(256 + k): bytes([c]) for k, c in enumerate(c for c in range(256) if chr(c) not in shown)}
    rows, pairs = [], Counter()
    for text in texts:
        first = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(i, b"".join(shown[c] for c in t)) for i, t in zip(first.ids, first.tokens)]
        right = [(i, DIGITS.get(p, p.replace("▁", " ").encode())) for i, p in zip(b.encode(text or ""), b.encode(text or "", return_type=str))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
            rows.append((0, 0, 0, [], ""))
            continue
        spans = []
        for side in (left, right):
            at, placed = 0, []
            for i, token in side:
                placed.append((i, at, at + len(token)))
                at += len(token)
            spans.append(placed)
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        members = [[[] for _ in common] for _ in spans]
        for side, found in zip(spans, members):
            for i, _, end in side:
                found[bisect.bisect_left(common, end)].append(str(i))
        groups = ["|".join(",".join(ids) for ids in group) for group in zip(*members)]
        links, k = [], 0
        for i, start, end in spans[0]:
            while spans[1][k][2] <= start:
                k += 1
            j = k
            while j < len(spans[1]) and spans[1][j][1] < end:
                links.append((i, spans[1][j][0]))
                j += 1
        pairs.update(links)
        rows.append((len(left), len(right), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = Counter()
    for (_, j), n in pairs.items():
        highest[j] = max(highest[j], n)
    return [(k, na, nb, ng, len(links), sum(pairs[p] == highest[p[1]] for p in links), sum(pairs[p] for p in links), digest)
            for k, (na, nb, ng, links, digest) in enumerate(rows)]


ODD = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b  ", "\ta\n b \n", "é 日本語 text", "𝄞𝄞 clef", "x   y", "   z", "don't we'll  'tis",
       "end<|endoftext|> here", "<s> </s> <unk> <0x41>", "a▁b", "▁", "ﬁ ligature é", "🏳️‍🌈 flags 👩‍👩‍👧", "tab\x1c control \x00 zero", "12345 6,789.0", "\r\n\r\n  x",
       "word " * 3000, "日本" * 2000, "a", "a"]


@pytest.mark.parametrize("broadcast", [token_alignment.BROADCAST_PAIRS, -1])
def test_alignment_matches_token_by_token_comparison(spark, files, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    rows = [(k, t, 7) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk int").repartition(3)
    got = sorted(tuple(r) for r in token_alignment.align_tokens(docs, *files).collect())
    assert got == plain(ODD, *files)


def test_alignment_matches_on_documents(spark, files):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    want = plain([r["text"] for r in rows], *files)
    got = sorted(tuple(r) for r in token_alignment.align_tokens(docs, *files).collect())
    assert got == sorted((rows[k]["doc_id"], *rest) for k, *rest in want)


def test_empty_table_and_null_ids(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *files).count() == 0
    got = token_alignment.align_tokens(spark.createDataFrame([(None, "one"), (None, None)], "doc_id long, text string"), *files).collect()
    assert sorted(r["n_groups"] for r in got) == [0, 1]


def test_known_stretches_are_not_tokenized_again(files, monkeypatch):
    pair, nothing = token_alignment.TokenizerPair(*files), token_alignment._STRETCH.empty_table()
    texts, ids = pa.array(["one two  three", "é one", " ", None, "two"]), pa.array(range(5))
    want, known = token_alignment.chunk_links(pair, nothing, ids, texts)
    asked, align = [], pair.align
    monkeypatch.setattr(pair, "align", lambda some: asked.extend(some) or align(some))
    again, _ = token_alignment.chunk_links(pair, known, ids, texts)
    more, _ = token_alignment.chunk_links(pair, known, pa.array([5]), pa.array(["one four"]))
    assert asked == ["four"]
    assert {k: list(map(str, v)) for k, v in again.items()} == {k: list(map(str, v)) for k, v in want.items()}
    assert more["n_a"][0] == len(pair.a.encode(" one four", add_special_tokens=False).ids)
