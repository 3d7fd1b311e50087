"""Find and replace personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the well-formed cases. A character tagger (bidirectional LSTM with CRF
transitions), trained on what the patterns find and on common ways to write the same
without their marks or with the marks spelled out, adds others. It reads overlapping windows; where windows
disagree, the set of spans with the highest total score over the whole text is taken.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tagger import Tagger, encode
from thermoflow.llm.tasks import once, portions, worker_state

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The look-behind starts each search at a whole number, which finds the same and keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS, DIGITS_RUN = re.compile(r"[0-9]"), re.compile(r"[0-9]+")
#: At and dot signs that are spelled out, bracketed or set apart: "anna (at) example dot com", "10[.]0[.]0[.]1".
AT = re.compile(r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| at | ?@ ?", re.IGNORECASE)
DOT = re.compile(r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot | \. ", re.IGNORECASE)
def address(at: str) -> re.Pattern:
    """A whole e-mail address whose at sign is written as in ``at``."""
    dot = rf"(?:{DOT.pattern}|\.)"
    return re.compile(rf"[A-Z0-9_%+-]+(?:{dot}[A-Z0-9_%+-]+)*(?:{at})[A-Z0-9-]+(?:{dot}[A-Z0-9-]+)+", re.IGNORECASE | re.ASCII)


#: For other addresses the tagger tells that one is there, and this where it starts and ends.
ADDRESS = address(AT.pattern)
#: An at sign that needs no tagger, and an address with it.
SURE = re.compile(r" ?[\[({<] ?(?:at|@) ?[\])}>] ?|(?<=[A-Z0-9])@(?=[A-Z0-9])", re.IGNORECASE | re.ASCII)
SURE_ADDRESS = address(SURE.pattern)
#: Every span holds one of these. A bare "at" is none: "more at example.com" names a site.
MARKS = re.compile(r"[0-9@]|[\[({<] ?[Aa][Tt] ?[\])}>]|[\[({< ][Dd][Oo][Tt][\])}> ]|[\[({<]\.[\])}>]")
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([ .-])(?:(?:19|20)[0-9]{2}|[01]?[0-9]\1[0-3]?[0-9])|[0-3]?[0-9]([ .-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")
PART_BEFORE, PART_AFTER = re.compile(r"\w$|[0-9][-.]$"), re.compile(r"\w|[-.][0-9]")
WINDOW, STRIDE = 96, 48
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if not DIGITS.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n) < 4 and int(n or 0) < 256 for n in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = "".join(DIGITS.findall(m[0]))
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m[0])) <= 15]
    return spans


def phone_shaped(value: str) -> bool:
    """Whether digits are grouped as in phone numbers, not as in ISBNs, dates and lists of small numbers."""
    groups = DIGITS_RUN.findall(value)
    digits = "".join(groups)
    pairs = all(len(g) <= 2 for g in groups)
    return (
        8 <= len(digits) <= 15 and 1 < len(groups) and len(groups[-1]) > 1 and max(map(len, groups)) <= 8
        and re.fullmatch(r"[(0-9][ ().0-9-]+[0-9]", value) is not None and not DATE.match(value)
        and (not pairs or value.startswith(("0", "(0"))) and not (len(digits) == 13 and digits.startswith(("978", "979")))
    )


def plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a tagged string can be of its kind at all; only these are added."""
    value = text[start:end]
    if kind in ("card", "phone") and (PART_BEFORE.search(text[max(0, start - 2) : start]) or PART_AFTER.match(text, end)):
        return False  # a part of a longer number or code
    if kind == "card":
        digits = "".join(DIGITS.findall(value))
        return re.fullmatch(r"[0-9]+(?:[ .-][0-9]+)*", value) is not None and 13 <= len(digits) <= 19 and passes_luhn(digits) and digits.strip("0") != ""
    if kind == "phone":
        return phone_shaped(value)
    plain = DOT.sub(".", AT.sub("@", value) if kind == "email" else value)
    return MARKS.search(value) is not None and (kind, 0, len(plain)) in base_spans(plain)


def allowed_moves() -> np.ndarray:
    """Tag 0 is outside; each kind has a first tag and an inner tag, which follows only these two."""
    tags = 2 * len(KINDS) + 1
    allowed = np.ones((tags, tags), dtype=bool)
    for inner in range(2, tags, 2):
        allowed[:, inner] = False
        allowed[[inner - 1, inner], inner] = True
    return allowed


def other_writings(text: str, span: Span, draw: random.Random) -> list[tuple[str, Span | None]]:
    """A labelled window written in other ways, and counterexamples: dates, amounts and numbers in the span's place."""
    kind, start, end = span
    value, made = text[start:end], []

    def put(new: str, label: str | None) -> None:
        made.append((text[:start] + new + text[end:], (label, start, start + len(new)) if label else None))

    if kind == "phone":
        local = re.sub(r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", "", value)
        if not local.isdigit():  # without any mark it is a number like others
            put(local, "phone")
            put(re.sub(r"[() ]+", draw.choice("-. "), local).strip("-. "), "phone")
        groups = draw.choice([(3, 3, 3), (3, 2, 2, 2), (2, 3, 2, 2), (4, 4), (4, 4), (2, 2, 2, 2, 2), (3, 3, 4)])
        first = "0" if groups[0] == 2 else ""
        put(first + draw.choice("  -.").join(str(draw.randrange(10 ** (g - 1), 10**g)) for g in groups)[len(first) :], "phone")
    if kind == "email":
        for _ in range(2):
            name, domain = value.split("@")
            if draw.random() < 0.7:
                name = draw.choice([name.rstrip("0123456789._%+-") or name, *re.findall("[A-Za-z]{3,12}", text[:start] + " " + text[end:])])
            if draw.random() < 0.6 and domain.count(".") > 1:
                domain = domain.split(".", 1)[1]
            at, dot = draw.choice([(" at ", " dot "), (" at ", " dot "), (" AT ", " DOT "), (" @ ", ".")])
            put(name.replace(".", dot) + at + domain.replace(".", dot), "email")
        put(draw.choice(["look at the dot com", "a dot at the end", "at one dot", "the dot", "(at) home", "at home [.]", "@ home"]), None)
    if kind == "ip":
        put(value.replace(".", draw.choice(["[.]", "[.]", "(.)", " dot ", "[dot]", "(dot)", " . "])), "ip")
    if kind == "card":
        digits = "".join(DIGITS.findall(value))
        put(draw.choice(" -").join(digits[i : i + 4] for i in range(0, len(digits), 4)), "card")
    n = draw.randint
    put(draw.choice([f"{n(1990, 2030)}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}", f"{n(1, 99)},{n(100, 999)}.{n(10, 99)}",
                     str(n(10**4, 10**12)), f"{n(1900, 1990)}-{n(1990, 2030)}", f"{n(1, 28)}.{n(1, 12)}.{n(1990, 2030)}", f"v{n(0, 9)}.{n(0, 30)}.{n(0, 9)}",
                     f"{n(1, 9)} {n(10, 99)} {n(1, 9)} {n(100, 999)}", f"{n(100, 999)}-{n(1000, 9999)}-{n(10, 99)}-{n(1, 9)}"]), None)
    return made


def train_tagger(windows: list[tuple[str, list[Span]]], seed: int = 7) -> Tagger | None:
    """Fit a tagger on texts of at most ``WINDOW`` characters with their spans; None without any span."""
    draw, examples = random.Random(seed), []
    for text, spans in windows:
        examples.append((text, spans))
        if len(spans) == 1:
            examples += [(t, [s] if s else []) for t, s in other_writings(text, spans[0], draw)]
    if not any(spans for _, spans in examples):
        return None
    tags = np.zeros((len(examples), WINDOW), dtype=np.int64)
    for row, (_, spans) in zip(tags, examples, strict=True):
        for kind, start, end in spans:
            first = 2 * KINDS.index(kind) + 1
            row[start:end] = first + 1
            row[start : start + 1] = first
    tagger = Tagger(2 * len(KINDS) + 1, allowed_moves())
    tagger.train(encode([t for t, _ in examples], WINDOW), tags)
    return tagger


def reconcile(found: list[tuple[float, Span]], taken: list[Span]) -> list[Span]:
    """Of scored spans from all windows, those without overlap whose scores add up highest; none overlaps ``taken``."""
    free = sorted({(s[2], s[1], s[0]): w for w, s in sorted(found)
                   if all(s[2] <= a or s[1] >= b for _, a, b in taken)}.items())
    best: list[tuple[float, int]] = [(0.0, 0)]  # highest total with the first n spans, and how many come before its last
    ends = [end for (end, _, _), _ in free]
    for n, ((_, start, _), weight) in enumerate(free):
        before = int(np.searchsorted(ends[:n], start, side="right"))
        best.append(max((best[n][0], -1), (best[before][0] + weight, before)))
    kept, n = [], len(free)
    while n:
        if best[n][1] < 0:
            n -= 1
        else:
            end, start, kind = free[n - 1][0]
            kept.append((kind, start, end))
            n = best[n][1]
    return kept[::-1]


def add_spans(texts: list[str], base: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Base spans with those the tagger adds, by kind and place.

    Every span holds one of ``MARKS``, so windows without any have none and are not run.
    """
    places, windows = [], []
    for n, text in enumerate(texts):
        last = -1
        for m in MARKS.finditer(text):
            for k in range(max(0, (m.start() - WINDOW) // STRIDE + 1), m.start() // STRIDE + 1):
                if k > last:
                    last = k
                    places.append((n, k * STRIDE))
                    windows.append(text[k * STRIDE : k * STRIDE + WINDOW])
    found: dict[int, list] = {}
    for at in range(0, len(windows), 512):
        tags, lead = tagger.tag(encode(windows[at : at + 512], WINDOW))
        for (n, offset), window in zip(places[at : at + 512], windows[at : at + 512], strict=True):
            for m in SURE_ADDRESS.finditer(window) if SURE.search(window) else ():
                cut = m.start() == 0 and offset > 0 or m.end() == WINDOW and offset + WINDOW < len(texts[n])
                if not cut and plausible("email", window, *m.span()):
                    found.setdefault(n, []).append((100.0, ("email", offset + m.start(), offset + m.end())))
        firsts = np.argwhere((tags % 2 == 1))
        for row, start in firsts.tolist():
            n, offset = places[at + row]
            window, inner = windows[at + row], tags[row, start] + 1
            end = start + 1
            while end < len(window) and tags[row, end] == inner:
                end += 1
            kind = KINDS[(inner - 2) // 2]
            if kind == "email":
                start, end = next((m.span() for m in ADDRESS.finditer(window) if m.start() < end and start < m.end()), (start, end))
            cut = start == 0 and offset > 0 or end == WINDOW and offset + WINDOW < len(texts[n])
            if not cut and plausible(kind, texts[n], offset + start, offset + end):
                found.setdefault(n, []).append((float(max(lead[row, start:end].mean(), 1e-3)), (kind, offset + start, offset + end)))
    order = KINDS.index
    return [sorted(b + reconcile(found[n], b), key=lambda s: (order(s[0]), s[1])) if n in found else b for n, b in enumerate(base)]


def learn_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = 20_000,
                        windows: int = 1500) -> Tagger | None:
    """Train the tagger on windows around what the patterns find in about ``texts`` documents drawn by a
    hash of the id, at most ``windows`` of them; None where they find nothing."""
    total = documents.count()
    share = max(1, int(1e6 * min(1.0, texts / max(1, total))))
    drawn = documents.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share).where(F.col(text_col).rlike("[0-9@]"))

    def cut(batches):
        for part, whole in portions(batches, "text"):
            rows = []
            for text in whole:
                spans = base_spans(text)
                for _, start, end in spans[:3]:
                    first = max(0, start - (WINDOW - (end - start)) * (hash_place(text, start) % 5 + 1) // 6)
                    inside = [(k, a - first, b - first) for k, a, b in spans if a >= first and b <= first + WINDOW]
                    if end - start < WINDOW and all(b <= first or a >= first + WINDOW or a >= first and b <= first + WINDOW for _, a, b in spans):
                        rows.append((text[first : first + WINDOW], ",".join(f"{k}:{a}:{b}" for k, a, b in inside)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(2)], ["window", "spans"])

    found = drawn.select(F.col(text_col).alias("text")).mapInArrow(cut, "window string, spans string").distinct()
    rows = found.orderBy(F.xxhash64("window"), "window", "spans").limit(windows).collect()
    return train_tagger([(r.window, [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r.spans.split(","))]) for r in rows])


def hash_place(text: str, start: int) -> int:
    """A number from the span's surroundings, to vary where in its window a span stands."""
    return sum(map(ord, text[start : start + 8])) + start


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def find_personal_data(documents: DataFrame, tagger: Tagger | None, keep: list[str], text_col: str = "text",
                       redacted: bool = False) -> DataFrame:
    """The columns ``keep`` of every row with the personal data in its whole text.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` (of the list as in
    ``spans``) tell what the patterns find; ``spans`` lists all as ``kind:start:end`` in code points, by kind and place.
    With ``redacted`` there is only that column instead: the text with placeholders, null
    where it was null. Null texts count as empty.
    """
    state = worker_state(documents.sparkSession, weights=tagger and tagger.weights)

    def load(values: dict) -> Tagger:
        made = Tagger(2 * len(KINDS) + 1, allowed_moves())
        made.weights = values["weights"]
        return made

    def find(batches):
        known = once(state, "tagger", load) if state.value["weights"] else None
        for part, texts in portions(batches, text_col):
            base = [base_spans(t) for t in texts]
            spans = add_spans(texts, base, known) if known else base
            if redacted:
                missing = part.column(text_col).is_null().to_pylist()
                columns = [pa.array([None if m else redact(t, s) if s else t for m, t, s in zip(missing, texts, spans, strict=True)], pa.string())]
            else:
                columns = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in KINDS]
                columns.append(pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base], pa.string()))
                columns.append(pa.array([listed(s) for s in spans], pa.string()))
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *columns], [*keep, *names])

    names = ["redacted"] if redacted else [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]
    outputs = ["redacted string"] if redacted else [*(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"]
    return documents.select(*dict.fromkeys([*keep, text_col])).mapInArrow(find, ", ".join(fields + outputs))
