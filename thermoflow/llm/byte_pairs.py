"""Byte-level BPE encoding and decoding over contiguous rank arrays.

A word is an array of parts with the merge rank of each adjacent pair beside it. The
lowest rank is found by a scan, its boundary is deleted, and the ranks of the two
neighbouring pairs are refreshed, until no pair can merge. Words of similar length are
merged side by side in one numpy matrix; words too long for repeated scans use a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import once, portions, worker_state
from thermoflow.llm.word_encoding import WordEncoder, byte_letters

#: Unicode white space, and the split pattern of the vocabulary written with it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_MERGE = np.iinfo(np.int32).max
LONG_WORD = 256


class BytePairs:
    """Encoder and decoder for the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, spec: str):
        told = json.loads(spec)
        vocabulary, letters = told["model"]["vocab"], byte_letters()
        self.specials = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.token_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in vocabulary.items() if t not in self.specials}
        self.token_bytes |= {i: t.encode() for t, i in self.specials.items()}
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.cut_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; ``NO_MERGE`` where none is, or a side is -1."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of up to ``LONG_WORD`` bytes, merged side by side."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        parts = np.full((len(words), width + 1), -1, dtype=np.int64)  # the last column stays empty
        parts[:, :-1][filled] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        done = np.full((len(words), width), -1, dtype=np.int64)
        alive = np.arange(len(words))
        while True:
            best = ranks.argmin(axis=1)
            lowest = np.take_along_axis(ranks, best[:, None], 1)[:, 0]
            if (ended := lowest == NO_MERGE).any():
                done[alive[ended], : parts.shape[1] - 1] = parts[ended, :-1]
                alive, parts, ranks, best, lowest = (x[~ended] for x in (alive, parts, ranks, best, lowest))
            if not alive.size:
                break
            rows, columns = np.arange(alive.size), np.arange(parts.shape[1] - 1)
            parts[rows, best] = self.merged[lowest]
            parts = np.take_along_axis(parts, columns + (columns > best[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= best[:, None]), 1)
            ranks[rows, best] = self.ranks(parts[rows, best], parts[rows, best + 1])
            inside = best > 0
            at = best[inside]
            ranks[rows[inside], at - 1] = self.ranks(parts[rows[inside], at - 1], parts[rows[inside], at])
        kept = done >= 0
        ids, ends = done[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, with a heap of candidate pairs over linked parts."""
        parts = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        ranks = self.ranks(parts[:-1], parts[1:])
        heap = [(int(r), i, int(parts[i]), int(parts[i + 1])) for i, r in enumerate(ranks) if r != NO_MERGE]
        heapq.heapify(heap)
        ids, n = parts.tolist(), len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        table = self.rank_table()
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one side has merged meanwhile
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := table.get((ids[a] << 32) + ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return array("I", [x for x in ids if x >= 0]).tobytes()

    def rank_table(self) -> dict[int, int]:
        if not hasattr(self, "_table"):
            self._table = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))
        return self._table

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids of each string: special tokens first, then words by the split pattern, then merges."""
        cut = self.cut_specials
        words = [
            [w for part in cut.split(t) for w in ([part] if part in self.specials else WORDS.findall(part))]
            if cut and cut.search(t) else WORDS.findall(t) for t in texts
        ]
        if len(self.known) > 200_000:
            self.known = {}
        self.known.update({t: array("I", [i]).tobytes() for t, i in self.specials.items()})
        new = sorted(set(chain.from_iterable(words)) - self.known.keys(), key=len)
        coded = [w.encode() for w in new]
        short = [i for i, w in enumerate(coded) if len(w) <= LONG_WORD]
        for at in range(0, len(short), 4096):
            some = short[at : at + 4096]
            self.known.update(zip((new[i] for i in some), self.merge_short([coded[i] for i in some]), strict=True))
        self.known.update({new[i]: self.merge_long(w) for i, w in enumerate(coded) if len(w) > LONG_WORD})
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encoder(self) -> WordEncoder:
        return WordEncoder(self.encode_words, list(self.specials))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_and_decode(documents: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                      digests: bool = False) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns the id column, ``n_tokens``, ``ids`` and ``decoded``; with ``digests`` the
    last two are replaced by ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``. Null texts count as empty and have no ids. Rows with null or
    repeated ids are handled like any other; other columns are left out.
    """
    state = worker_state(documents.sparkSession, spec=spec)
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    kinds = [pa.string(), pa.string()] if digests else [pa.list_(pa.int32()), pa.string()]

    def code(batches):
        pairs = once(state, "pairs", lambda s: BytePairs(s["spec"]))
        encoder = once(state, "encoder", lambda s: pairs.encoder())
        decimal = once(state, "decimal", lambda s: {i: str(i) for i in pairs.token_bytes})
        for part, texts in portions(batches, "text"):
            rows = []
            for coded in encoder.encode(texts):
                ids = array("I", coded).tolist()
                text = pairs.decode(ids)
                if digests:
                    listed = ",".join(map(decimal.__getitem__, ids))
                    rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, text))))
                else:
                    rows.append((len(ids), ids, text))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), *kinds], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_col, "n_tokens", *names])

    docs = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    outputs = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.mapInArrow(code, f"`{id_col}` {id_type}, n_tokens long, {outputs}")
