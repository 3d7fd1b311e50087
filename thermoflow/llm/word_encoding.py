"""Encode texts with a BPE of the tokenizers library, one distinct word at a time.

A BPE never merges across the words its split pattern makes, so a text's ids are the ids
of its words. Words repeat a lot: each worker keeps the ids of the words it has met and
hands only new ones to the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

#: Three white-space characters in a row, or two at the end, form tokens across our cuts.
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: A run of Latin letters (that stay letters when normalized and lower-cased), perhaps after a space, and marks
#: that never merge with the letter before them.
PLAIN = re.compile(r"""( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*)""")


def cut_words(text: str) -> list[str]:
    """Cut before every space and around every line end; the pieces joined give the text back."""
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class WordEncoder:
    """Texts to little-endian unsigned 32-bit ids, equal to encoding each text whole.

    ``encode_words`` turns a list of strings into their ids as bytes; ``encode_plain`` does so for runs of
    Latin letters, with a space before them or not, if there is a faster way. Texts that hold a string of ``whole`` (special
    tokens), a NUL or a long run of white space are not cut.
    When the cache holds ``limit`` words, those met in one portion only are forgotten, and
    all if that is not enough; this bounds its memory.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], whole: list[str], limit: int = 500_000,
                 encode_plain: Callable[[list[str]], list[bytes]] | None = None):
        self.encode_words, self.encode_plain = encode_words, encode_plain or encode_words
        self.whole = ["\0", *whole]
        self.limit = limit
        self.known: dict[str, bytes] = {"": b""}
        self.met_once: set[str] = set()

    def learn(self, words: list[str]) -> None:
        """Encode new words. Marks after a word do not change its ids, so "word," reuses "word"."""
        known, match = self.known, PLAIN.fullmatch
        cut = {w: m.groups() for w in words if (m := match(w))}
        stems = list({stem for stem, _ in cut.values() if stem not in known})
        others = list({w for w in words if w not in cut}.union(marks for _, marks in cut.values() if marks not in known))
        for i in range(0, len(others), 10_000):
            known.update(zip(others[i : i + 10_000], self.encode_words(others[i : i + 10_000]), strict=True))
        plain = dict(zip(stems, self.encode_plain(stems), strict=True))
        for word, (stem, marks) in cut.items():
            known[word] = (plain[stem] if stem in plain else known[stem]) + known[marks]

    def can_cut(self, text: str) -> bool:
        return not (any(w in text for w in self.whole) or LONG_SPACE.search(text))

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [cut_words(t) if self.can_cut(t) else [t] for t in texts]
        if len(self.known) > self.limit:
            kept = {} if 2 * len(self.met_once) < self.limit else self.known
            for word in self.met_once if kept else ():
                del kept[word]
            self.known, self.met_once = kept, set()
            self.known[""] = b""
        distinct = set().union(*words)
        self.met_once -= distinct
        new = [w for w in distinct if w not in self.known]
        self.met_once.update(new)
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for w in words:
            if len(w) == 1 and w[0] in self.met_once:  # a whole text does not come back
                del self.known[w[0]]
                self.met_once.remove(w[0])
        return ids


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def library_encoder(spec: str) -> WordEncoder:
    """An encoder over a byte-level BPE of the tokenizers library, without added special tokens, truncation and padding.

    A run of Latin letters is one word to the split pattern, so the normalizer and the BPE model alone
    give its ids. A vocabulary that marks the ends of words drops the spaces between them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    told = json.loads(spec)
    drops_spaces = bool(told["model"].get("end_of_word_suffix"))
    letters = {byte: letter for letter, byte in byte_letters().items()}
    tokenize, normalizer = tokenizer.model.tokenize, tokenizer.normalizer

    def encode_plain(words: list[str]) -> list[bytes]:
        joined = "\0".join([w.lstrip(" ") for w in words] if drops_spaces else words)
        joined = normalizer.normalize_str(joined) if normalizer else joined
        spelled = joined.encode().decode("latin-1").translate(letters).split(letters[0]) if words else []
        ids = {w: array("I", [t.id for t in tokenize(w)]).tobytes() for w in set(spelled)}
        return [ids[w] for w in spelled]

    def encode_words(words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return WordEncoder(encode_words, [t["content"] for t in told["added_tokens"]], encode_plain=encode_plain)
