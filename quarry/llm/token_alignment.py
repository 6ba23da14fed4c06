"""How the tokens of two tokenizers line up, in bytes, over a whole corpus.

A byte-level BPE tokenizer (A) and a sentencepiece model (B) cut the same text. Where both spell
its bytes exactly, the sizes of the tokens in bytes give their ends. Both tokenizers cut before a
space that follows another character, so each different stretch between such spaces is tokenized
once per chunk of texts, many stretches in one call, and the texts are put together from the stretches.
A task keeps the results of recent stretches for its next chunks.
Only id pairs and their counts leave a chunk; their corpus-wide counts are broadcast while they
are few, and joined to the chunks otherwise.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored

#: Texts are handled in chunks of about so many characters (a longer text is a chunk of its own), stretches in batches.
CHUNK_CHARS, BATCH = 1_000_000, 5_000
#: Up to so many stretches stay known from chunk to chunk, otherwise those of the last chunk.
KNOWN = 300_000
#: So many stretches are joined to one text for the tokenizers.
RUN = 100
#: Up to so many different id pairs (17 bytes each) are broadcast.
BROADCAST_PAIRS = 2_000_000
_GLUED = re.compile(r"^ |\s | \Z")
_CUT = re.compile(r"(?<=\S) (?!\Z)")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: Results of a stretch. ``ok``: it decodes to itself; ``links``: id pairs; ``groups``: its groups of ids, each after a ``;``.
_STRETCH = pa.schema([("stretch", pa.string()), *((c, pa.int64()) for c in COUNTS), ("ok", pa.bool_()), ("links", pa.list_(pa.int64())), ("groups", pa.large_binary())])


def stretches(text: str) -> list[str]:
    """The text cut at (and without) every space that follows a character other than white space; a last space stays."""
    return _CUT.split(text) if _GLUED.search(text) else text.split(" ")


def _runs(texts: list[str]) -> list[tuple[int, int]]:
    """First and last+1 place of texts that may be joined by spaces: only a run's last text may be empty or end in white space."""
    closed = [k + 1 for k, t in enumerate(texts) if not t or t[-1].isspace()]
    edges = sorted({0, len(texts), *closed, *range(0, len(texts), RUN)})
    return list(zip(edges, edges[1:]))


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers and the bytes of all their tokens, from the files' contents."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, size = _byte_level(), self.a.get_vocab_size()
        as_bytes = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        a_bytes = {k: as_bytes(token) for token, k in self.a.get_vocab().items()}
        self.a_bytes = [a_bytes.get(k, b"") for k in range(size)]
        piece = lambda k: bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
        self.b_bytes = [piece(k) for k in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        digits = np.array([str(k).encode() for k in range(max(len(self.a_bytes), len(self.b_bytes)))])
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)

    def align(self, texts: list[str]) -> pa.Table:
        """Tokens of each text by A and B lined up, as rows of ``_STRETCH``."""
        runs = _runs(texts)
        a_ids, b_ids, raw, good = self._encode(texts, runs)
        if not good.all():  # find the texts that are not given back
            runs = [r for (low, high), fine in zip(runs, good) for r in ([(low, high)] if fine else [(k, k + 1) for k in range(low, high)])]
            a_ids, b_ids, raw, good = self._encode(texts, runs)
        ok = np.repeat(good, [high - low for low, high in runs])
        use, used = np.flatnonzero(good), np.flatnonzero(ok)

        # all texts on one axis of bytes, with marks where tokens end
        content = np.frombuffer(b"".join(raw[k] for k in use), np.uint8)
        byte_of = np.append(np.flatnonzero((content & 0xC0) != 0x80), len(content))
        limits = byte_of[np.cumsum([1 + len(texts[k]) for k in used], dtype=np.int64)]
        a, b = _flat(a_ids[k] for k in use), _flat(b_ids[k] for k in use)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        in_a, in_b = np.zeros(len(content) + 1, bool), np.zeros(len(content) + 1, bool)
        in_a[a_ends], in_b[b_ends] = True, True
        either, both = np.cumsum(in_a | in_b), np.cumsum(in_a & in_b)
        # between neighbouring ends of either kind lies one token of each
        cuts = np.flatnonzero(in_a | in_b)
        links = a[(np.cumsum(in_a) - in_a)[cuts]] * len(self.b_bytes) + b[(np.cumsum(in_b) - in_b)[cuts]]
        counts = {c: np.zeros(len(texts), np.int64) for c in COUNTS}
        for c, ends in zip(COUNTS, (np.cumsum(in_a), np.cumsum(in_b), both, either)):
            counts[c][used] = np.diff(ends[limits], prepend=0)

        group = (both - (in_a & in_b))[np.concatenate([a_ends, b_ends])]
        kind = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + kind, kind="stable")
        group, kind = group[order], kind[order]
        new_group, new_kind = np.diff(group, prepend=-1) > 0, np.diff(kind, prepend=1) != 0
        letters = np.empty((len(order), 1 + self.digits.shape[1]), np.uint8)
        letters[:, 0] = np.where(new_group, ord(";"), np.where(new_kind, ord("|"), ord(",")))
        letters[:, 1:] = self.digits[np.concatenate([a, b])[order]]
        letters_before = np.append(0, np.cumsum((letters != 0).sum(axis=1)))
        after = lambda sizes: np.append(0, np.cumsum(sizes))
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(letters_before[after(counts["n_a"] + counts["n_b"])].astype(np.int64)), pa.py_buffer(letters[letters != 0])])
        return pa.table([pa.array(texts, pa.string()), *counts.values(), ok, pa.ListArray.from_arrays(pa.array(after(counts["n_links"]), pa.int32()), links), groups], _STRETCH)

    def _encode(self, texts: list[str], runs: list[tuple[int, int]]) -> tuple[list, list, list[bytes], np.ndarray]:
        """Each run's ids by A and by B, its bytes after a space, and whether both give them back."""
        joined = [" ".join(texts[low:high]) for low, high in runs]
        spaced = [" " + t for t in joined]
        a_ids = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b_ids, raw = self.b.encode(joined, num_threads=1), [t.encode("utf-8", "surrogatepass") for t in spaced]
        return a_ids, b_ids, raw, _given_back(a_ids, self.a_bytes, self.a_sizes, raw) & _given_back(b_ids, self.b_bytes, self.b_sizes, raw)


def _flat(ids: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64)


def _given_back(ids: list[list[int]], table: list[bytes], sizes: np.ndarray, raw: list[bytes]) -> np.ndarray:
    """Which texts the tokens' bytes spell exactly; all at once if they do for all texts, else one by one."""
    ends = np.append(0, np.cumsum(sizes[_flat(ids)]))[np.cumsum([len(i) for i in ids])]
    if np.array_equal(ends, np.cumsum([len(r) for r in raw])) and b"".join(map(table.__getitem__, chain.from_iterable(ids))) == b"".join(raw):
        return np.ones(len(raw), bool)
    return np.array([b"".join(map(table.__getitem__, i)) == r for i, r in zip(ids, raw)], bool)


def cut_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Order in which the texts are cut, stretches in each, the number of each stretch, and the different stretches."""
    # most texts can be cut at every space, by Arrow; null and empty ones have no stretch
    special = np.array([not t or bool(_GLUED.search(t)) for t in texts.to_pylist()], bool)
    plain = pc.split_pattern(texts.filter(pa.array(~special)), " ")
    others = [stretches(t) if t else [] for t in texts.filter(pa.array(special)).to_pylist()]
    sizes = np.concatenate([pc.list_value_length(plain).to_numpy(), [len(p) for p in others]]).astype(np.int64)
    coded = pa.chunked_array([plain.flatten(), pa.array([w for p in others for w in p], pa.string())]).dictionary_encode().combine_chunks()
    return np.argsort(special, kind="stable"), sizes, coded.indices.to_numpy(), coded.dictionary


def look_up_stretches(pair: TokenizerPair, known: pa.Table, different: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Results of each of the ``different`` stretches, and what is known for the next ones."""
    place = pc.index_in(different, known["stretch"].combine_chunks())
    missing = different.filter(place.is_null())
    every = pa.concat_tables([known, *(pair.align(missing[k : k + BATCH].to_pylist()) for k in range(0, len(missing), BATCH))]).combine_chunks()
    rows = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    rows[rows < 0] = len(known) + np.arange(len(missing))
    found = every.take(pa.array(rows)).combine_chunks()
    return found, every if len(every) <= KNOWN else found


def chunk_links(pair: TokenizerPair, known: pa.Table, doc_ids: pa.Array, texts: pa.Array) -> tuple[dict, pa.Table]:
    """Results of a chunk of texts, but for the corpus-wide counts, and the stretches known for the next chunk.

    ``words`` numbers the stretches of each text, ``links`` the id pairs of each stretch, ``pairs``
    lists the different id pairs and ``n`` how often the chunk links them.
    """
    order, sizes, words, different = cut_texts(texts)
    found, known = look_up_stretches(pair, known, different)
    counts = {c: found[c].to_numpy() for c in [*COUNTS, "ok"]}

    owner = np.repeat(np.arange(len(texts)), sizes)
    good = sizes > 0
    good[owner[~counts["ok"][words]]] = False
    per_text = {c: np.bincount(owner, counts[c][words], len(texts)).astype(np.int64) * good for c in COUNTS}
    groups = found["groups"].combine_chunks().take(pa.array(words))
    ends = np.frombuffer(groups.buffers()[1], np.int64, len(words) + 1)[np.append(0, np.cumsum(sizes))]
    listed = memoryview(groups.buffers()[2] or b"")
    digests = [hashlib.sha256(listed[low + 1 : high]).hexdigest() if ok else "" for low, high, ok in zip(ends, ends[1:], good)]
    words = words[good[owner]]
    pairs, place = np.unique(found["links"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    link_counts = counts["n_links"]
    uses = np.repeat(np.bincount(words, minlength=len(different)), link_counts)
    return {"doc_ids": doc_ids.take(pa.array(order)), **per_text, "groups_sha256": digests, "sizes": sizes * good, "words": words, "link_counts": link_counts,
            "links": place, "pairs": pairs, "n": np.bincount(place, uses, len(pairs)).astype(np.int64)}, known


_CHUNK = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in COUNTS),
                    ("groups_sha256", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()),
                    ("link_counts", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
_SQL_TYPES = {pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>"}


def pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers after their size in bytes; as arrays, the longest columns of a chunk would fill an executor's heap."""
    raw = numbers.astype(np.int32).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd"), np.int32)


def _as_row(found: dict) -> pa.RecordBatch:
    """Results of a chunk as one row of ``_CHUNK``."""
    one = lambda value, kind: (pa.array([value], kind) if pa.types.is_int64(kind) else pa.array([pack(value)], kind) if pa.types.is_binary(kind)
                               else pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value, kind.value_type)))
    return pa.RecordBatch.from_arrays([one(found[f.name], f.type) for f in _CHUNK], schema=_CHUNK)


def _value(held: pa.Scalar) -> pa.Array | np.ndarray:
    return unpack(held.as_py()) if pa.types.is_binary(held.type) else held.values


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line up the tokens of every whole text.

    ``byte_bpe`` is the content of a ``tokenizers`` JSON file, ``pieces`` that of a sentencepiece
    model. Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between
    common ends), ``n_links`` (overlapping tokens), ``n_best`` (links whose id pair is the most
    frequent one of its B id in the corpus), ``count_sum`` (corpus-wide counts over all links) and
    ``groups_sha256``. Null and empty texts, and texts that a tokenizer does not give back
    unchanged, have no tokens: zeros and ''. Repeated rows count each. An empty table gives an
    empty result.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_bpe, pieces))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, known, number = None, _STRETCH.empty_table(), TaskContext.get().partitionId() << 32
        for batch in batches:
            pair = pair or TokenizerPair(*files.value)
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_CHARS)) + 1), len(sizes)]
            for low, high in zip(edges, edges[1:]):
                if high > low:
                    part = batch.slice(low, high - low)
                    found, known = chunk_links(pair, known, part["doc_id"], part["text"])
                    yield _as_row({"chunk": number, **found})
                    number += 1

    kinds = ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _CHUNK)
    chunks = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(link, kinds), "token-links")
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "held")).select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.n").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("total"))
    b_id = (F.col("pair") % len(TokenizerPair(byte_bpe, pieces).b_bytes)).alias("b_id")
    totals = stored(totals.where("total > 0").select(b_id, "pair", "total"), "token-pairs")
    highest = totals.groupBy("b_id").agg(F.max("total").alias("highest"))
    totals = stored(totals.join(highest, "b_id").select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), "token-pair-totals")

    def finish(row: dict[str, pa.Array | np.ndarray], total: np.ndarray, best: np.ndarray) -> dict[str, pa.Array]:
        """Results of a chunk's texts, given the corpus-wide counts of its pairs."""
        at, links, words = np.append(0, np.cumsum(row["link_counts"], dtype=np.int64)), row["links"], row["words"]
        stops = np.cumsum(row["sizes"].to_numpy())

        def per_text(values: np.ndarray) -> np.ndarray:
            of_stretch = np.diff(np.append(0, np.cumsum(values[links]))[at])
            return np.diff(np.append(0, np.cumsum(of_stretch[words]))[np.append(0, stops)])

        return {"doc_id": row["doc_ids"], **{c: row[c] for c in COUNTS}, "n_best": pa.array(per_text(best)), "count_sum": pa.array(per_text(total)),
                "groups_sha256": row["groups_sha256"]}

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    if totals.count() <= BROADCAST_PAIRS:
        few = totals.orderBy("pair").toArrow()
        known = docs.sparkSession.sparkContext.broadcast([few[c].to_numpy().astype(np.int64) for c in ("pair", "total", "best")])

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, total, best = (np.append(column, 0) for column in known.value)
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: _value(batch[name][k]) for name in batch.schema.names}
                    # a pair of unused stretches only has no total, and no text asks for it
                    place = np.searchsorted(pairs[:-1], row["pairs"].to_numpy())
                    yield pa.RecordBatch.from_pydict(finish(row, total[place], best[place]))

        return chunks.drop("chunk", "n").mapInArrow(look_up, result)

    def look_up_joined(key, left: pa.Table, right: pa.Table) -> pa.Table:
        row = {name: _value(left[name][0]) for name in left.column_names if name != "chunk"}
        total, best = np.zeros(len(row["pairs"]), np.int64), np.zeros(len(row["pairs"]), np.int64)
        place = right["place"].to_numpy()
        total[place], best[place] = right["total"].to_numpy(), right["best"].to_numpy()
        return pa.table(finish(row, total, best))

    found = held.join(totals, "pair").select(F.col("chunk").alias("of_chunk"), "place", "total", "best")
    return chunks.groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInArrow(look_up_joined, result)


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Line up two public tokenizers over all documents; their files are in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return align_tokens(read(spark, data_dir, "documents"), a.read(), b.read())
