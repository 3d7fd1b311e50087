"""Licence notices in texts, matched against templates with optional and replaceable parts.

A template is compiled into an automaton over words. ``[[ ... ]]`` marks wording that may be
left out, ``{n}`` a place where up to n other words may stand; all other words must follow
each other exactly. ``{!a b}`` at the end bars the words that would make it another
licence's name. A phrase search finds short mentions that are no full notice.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from thermoflow.llm.tasks import portions

#: Words are runs of letters, digits and everything outside ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Short mentions and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {20} BE LIABLE
    FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in
    all copies or substantial portions of the Software. """ + AS_IS
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
    commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of
    this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
    benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt
    act of relinquishment in perpetuity of all present and future rights to this software under copyright law. """ + AS_IS
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {1} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. {1} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
NO_ENDORSEMENT = """{1} Neither the name {20} nor the names of its contributors may be used to endorse or promote products derived
    from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {20} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {20} BE
    LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
    ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Creative Commons licences: label and name; "Share Alike" and "Non-Commercial" may be one word or two.
COMMONS = [
    (label, name)
    for label, full in {
        "cc-by": "Attribution", "cc-by-sa": "Attribution-Share-Alike", "cc-by-nd": "Attribution-No-Derivatives",
        "cc-by-nc": "Attribution-Non-Commercial", "cc-by-nc-sa": "Attribution-Non-Commercial-Share-Alike",
        "cc-by-nc-nd": "Attribution-Non-Commercial-No-Derivatives",
    }.items()
    for first in [full, full.replace("Non-C", "NonC")]
    for name in [first, first.replace("Share-A", "ShareA").replace("No-D", "NoD")]
]

#: Notices and their labels.
TEMPLATES = [
    ("mit", MIT),
    ("mit", MIT.replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
    ("mit", "[[This {6} is]] released under the [[terms of the]] MIT license"),
    ("apache", "Licensed under the Apache License, Version 2.0 [[(the \"License\")]]"),
    ("gpl", "licensed under the [[terms of the]] GNU General Public License[[, version 3]]"),
    *((label, f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public
        License as published by the Free Software Foundation, either version {{2}} of the License, or (at your option)
        any later version.""") for label, name in [("gpl", ""), ("lgpl", "Lesser"), ("agpl", "Affero")]),
    ("isc", """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {20} WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {20} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("bsd-2-clause", BSD + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD + NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at {2} mozilla.org/MPL/2.0"""),
    ("mpl", """The contents of this file are subject to the Mozilla Public License Version {2} (the "License"); you may not use
        this file except in compliance with the License."""),
    ("mpl", "licensed under the [[terms of the]] Mozilla Public License"),
    ("unlicense", UNLICENSE),
    ("unlicense", UNLICENSE.replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
    *((label, f"licensed under [[a]] [[the]] {label.replace('-', ' ')} {{!nc nd sa}}")
      for label in dict.fromkeys(label for label, _ in COMMONS)),
    *((label, f"licensed under [[a]] [[the]] Creative Commons {name} [[{{1}} 0 {{2}}]] [[2.5 {{2}}]] License") for label, name in COMMONS),
]


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Template:
    """The automaton of one template: per state the words it takes and the state each leads to."""

    def __init__(self, markup: str):
        self.steps: list[tuple[bytes | None, int]] = []  # the word that a state takes (None: any) and the next state
        self.skips: dict[int, set[int]] = {}  # states reached without a word
        barred = re.search(r"\{!([^}]*)\}\s*$", markup)
        self.barred = set(words_of(barred[1])) if barred else set()  # words that may not follow
        markup = markup[: barred.start()] if barred else markup
        mandatory, opened = [], []
        for mark, gap, close, plain in re.findall(r"(\[\[)|\{(\d+)\}|(\]\])|((?:(?!\[\[|\{|\]\]).)+)", markup, re.DOTALL):
            if mark:
                opened.append(len(self.steps))
            elif close:
                self.skips.setdefault(opened.pop(), set()).add(len(self.steps))
            elif gap:
                first, end = len(self.steps), len(self.steps) + int(gap)
                for state in range(first, end):
                    self.steps.append((None, state + 1))
                    self.skips.setdefault(state, set()).add(end)
            else:
                for word in words_of(plain):
                    self.steps.append((word, len(self.steps) + 1))
                    if not opened:
                        mandatory.append(word)
        self.end = len(self.steps)
        self.anchor = max(mandatory, key=len)  # texts without this word cannot match

    def reach(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), set()) - found:
                found.add(state)
                todo.append(state)
        return found

    def matches(self, words: list[bytes]) -> bool:
        """Whether the template's wording stands anywhere in the words, in one forward pass."""
        start = self.reach({0})
        states: set[int] = set()
        for word, after in zip(words, [*words[1:], b""], strict=True):
            states = {self.steps[s][1] for s in states | start if s < self.end and self.steps[s][0] in (None, word)}
            states = self.reach(states)
            if self.end in states and after not in self.barred:
                return True
        return False


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words follow each other."""
    places = []
    for phrase, label in phrases.items():
        wanted = phrase.encode().split()
        at = -1
        while True:
            try:
                at = words.index(wanted[0], at + 1)
            except ValueError:
                break
            if words[at : at + len(wanted)] == wanted:
                places.append((at, label))
    return sorted(places)


def scan_licenses(documents: DataFrame, keep: list[str], text_col: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """The columns ``keep`` of every row with what licence wording its whole text holds.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the phrases
    (count, first and last place, null without one); ``labels`` of phrases and templates;
    ``score``: 1 for a full notice, 0.5 for a mere mention, 0 for neither. Null texts count
    as empty.
    """

    def scan(batches):
        automata = [(label, Template(markup)) for label, markup in templates]
        rare = [max(p.split(), key=len).encode() for p in phrases]
        for part, texts in portions(batches, text_col):
            rows = []
            for text in texts:
                data = text.encode().translate(WORD_BYTES)
                words = data.split()
                places = phrase_places(words, phrases) if any(r in data for r in rare) else []
                notices = {label for label, t in automata if t.anchor in data and t.matches(words)}
                base = {label for _, label in places}
                rows.append((len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                             ",".join(sorted(base)), ",".join(sorted(base | notices)),
                             1.0 if notices else 0.5 if places else 0.0))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *columns], [*keep, *names])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return documents.select(*dict.fromkeys([*keep, text_col])).mapInArrow(
        scan, f"{fields}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
