"""Packing, token archives and byte-pair coding against the tokenizers library and plain rules."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermoflow.llm import byte_pairs, packing, token_archive
from thermoflow.llm.jobs import BYTE_BPE, WORD_BPE
from thermoflow.llm.tasks import tokenizer_spec
from thermoflow.llm.word_encoding import library_encoder
from thermoflow.session import job_folder

# Made-up texts with white space, special tokens, scripts and lengths that tokenizers treat differently.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "it's  two   spaces \n\n\n end  ", "tab\t\t x\r\n y", "\x00nul\x1c \x1d sep", "<|endoftext|>",
    "so <|endoftext|> it goes<|startoftext|>", "É́ Ångström ΑΣ ΌΣΟΣ", "数字１２３ ๓๔ Ⅷ ½", "👩‍👩‍👧   x", "don't I'LL we've'",
    "x" * 3000, "ab " * 5000, " a\u0085b", "zz 12345 6.7e8 $$$ ***", "same", "same",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 7 else None, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(3, "again", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def library_ids(name, texts):
    tokenizer = Tokenizer.from_str(tokenizer_spec(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_pieces_hold_all_ids_and_pack_without_gaps(spark, odd):
    capacity = 64
    pieces = packing.token_pieces(odd, tokenizer_spec(WORD_BPE), capacity)
    rows = packing.pack(pieces.withColumn("offset", pieces["piece"]), capacity).collect()
    want = defaultdict(list)
    for row in odd.collect():
        ids = [*library_ids(WORD_BPE, [row.text])[0], 1]
        for k in range(0, len(ids), capacity):
            want[row.doc_id].append((k // capacity, k, len(ids[k : k + capacity]), crc(ids[k : k + capacity])))
    got, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        bins[r.sequence_id].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(bins) <= -(-sum(r.length for r in rows) // capacity) + 1


def one_by_one(counts, capacity):
    """The same method without repeated layouts: one bin at a time over single pieces."""
    left = sorted((s for s, n in counts.items() for _ in range(n)), reverse=True)
    bins = 0
    while left:
        room, items = capacity, []
        for s in list(left):
            if s <= room:
                items.append(s)
                left.remove(s)
                room -= s
        if room and len(items) > 1:
            pairs = [(a + b, min(a, b)) for i, a in enumerate(left) for b in left[i + 1 :] if items[-1] < a + b <= room + items[-1]]
            if pairs:
                total, small = max(pairs)
                left.remove(small)
                left.remove(total - small)
                left = sorted([*left, items[-1]], reverse=True)
        bins += 1
    return bins


@pytest.mark.parametrize("seed", range(6))
def test_repeated_layouts_equal_packing_bin_by_bin(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 40): draw.randint(1, 9) for _ in range(15)}
    layouts = packing.plan_bins(counts, 40)
    used = defaultdict(int)
    for copies, items in layouts:
        assert sum(items) <= 40
        for s in items:
            used[s] += copies
    assert dict(used) == counts
    assert abs(sum(c for c, _ in layouts) - one_by_one(counts, 40)) <= 1


def test_archive_reads_back_in_id_order(spark, odd, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(token_archive, "SECTION_TOKENS", 1024)
    path = job_folder(spark, "archive-test")
    token_archive.write_archive(odd, path, tokenizer_spec(BYTE_BPE), end_id=2)
    rows = sorted(token_archive.read_archive(spark, path).collect(), key=lambda r: r.start)
    source = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for got, want in zip(rows, source, strict=True):
        ids = [*library_ids(BYTE_BPE, [want.text])[0], 2]
        assert (got.doc_id, got.start, got.n_tokens, got.ids) == (want.doc_id, start, len(ids), ids)
        start += len(ids)


def test_coder_sections_decode_alone():
    draw = np.random.default_rng(5)
    ids = np.minimum(draw.geometric(0.01, size=token_archive.SECTION_TOKENS + 777), 900)
    tokens, counts = np.unique(ids, return_counts=True)
    coder = token_archive.RangeCoder(token_archive.scale_frequencies(dict(zip(tokens.tolist(), counts.tolist(), strict=True))))
    words, states, places = coder.encode(ids)
    second = coder.decode(words, states[1], int(places[1]), 777)
    assert (second == ids[token_archive.SECTION_TOKENS :]).all()
    shares = counts / len(ids)
    assert len(words) * 32 < 1.02 * len(ids) * -(shares * np.log2(shares)).sum() + 64 * token_archive.LANES


def test_byte_pairs_equal_the_library(spark, odd):
    rows = byte_pairs.encode_and_decode(odd, tokenizer_spec(BYTE_BPE)).collect()
    tokenizer = Tokenizer.from_str(tokenizer_spec(BYTE_BPE))
    want = sorted((r.doc_id or -1, ids, tokenizer.decode(ids, skip_special_tokens=False))
                  for r, ids in ((r, library_ids(BYTE_BPE, [r.text])[0]) for r in odd.collect()))
    assert sorted((r.doc_id or -1, r.ids, r.decoded) for r in rows) == want
    digests = byte_pairs.encode_and_decode(odd.where("doc_id = 5"), tokenizer_spec(BYTE_BPE), digests=True).first()
    listed = ",".join(map(str, library_ids(BYTE_BPE, [ODD_TEXTS[5]])[0]))
    assert digests.ids_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert digests.decoded_sha256 == hashlib.sha256(ODD_TEXTS[5].encode()).hexdigest()


def test_every_letter_splits_like_the_library():
    pairs = byte_pairs.BytePairs(tokenizer_spec(BYTE_BPE))
    letters = [chr(c) for c in range(0x3400) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c} {c}b {c}{c}1" for c in letters]
    coded = [np.frombuffer(x, "<u4").tolist() for x in pairs.encoder().encode(texts)]
    wrong = [hex(ord(c)) for c, ids, want in zip(letters, coded, library_ids(BYTE_BPE, texts), strict=True) if ids != want]
    assert not wrong


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_words_encode_like_whole_texts(name):
    letters = [chr(c) for c in range(1, 0x3400) if not 0xD800 <= c < 0xE000]
    texts = [f"Ab{c}, {c}b{c}. X{c} {c}" for c in letters] + [" ".join(letters[i : i + 50]) for i in range(0, len(letters), 50)]
    coded = [np.frombuffer(x, "<u4").tolist() for x in library_encoder(tokenizer_spec(name)).encode(texts)]
    assert [t for t, ids, want in zip(texts, coded, library_ids(name, texts), strict=True) if ids != want] == []


def test_empty_tables(spark, odd):
    none = odd.where("doc_id = -1")
    assert packing.pack(packing.token_pieces(none, tokenizer_spec(WORD_BPE))).count() == 0
    assert byte_pairs.encode_and_decode(none, tokenizer_spec(BYTE_BPE)).count() == 0
    path = job_folder(spark, "archive-test")
    token_archive.write_archive(none, path, tokenizer_spec(BYTE_BPE))
    assert token_archive.read_archive(spark, path).count() == 0
