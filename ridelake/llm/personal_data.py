"""Personal data in texts: e-mail and network addresses, payment cards and telephone numbers.

Patterns find the plain forms. A character tagger, trained on labelled spans, adds other written forms,
such as an address with "(at)" or a number without a plus sign.
"""

from __future__ import annotations

import bisect
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shared import named
from ridelake.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: Characters that the tagger reads at once; windows overlap by half.
WINDOW = 96
#: A span's surroundings that the tagger sees at least.
MARGIN = 24
#: Windows that are read together.
TOGETHER = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Runs of digits are taken whole, so that long ones cost no second look.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAME_AND_SIGN = re.compile(r"[^\s(\[@]+ ?(?:@|[(\[] ?[aA][tT] ?[)\]])")
#: Every form that the tagger knows holds one of these.
_MARK = re.compile(r"[0-9]+|@|[(\[] ?[aA][tT] ?[)\]]")

Span = tuple[int, int, int]  # kind, start, end


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plausible(kind: int, text: str) -> bool:
    """Whether a span of the right form can be what it seems."""
    if kind == IP:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in parts)
    if kind == CARD:
        number = digits(text)
        return 13 <= len(number) <= 19 and passes_luhn(number)
    if kind == PHONE:
        return 9 <= len(digits(text)) <= 15
    return re.search(r"(@|[(\[] ?at ?[)\]]).*?\w.*?(\.|[(\[] ?dot ?[)\]]).*\w", text, re.I | re.S) is not None


def shapes(text: str) -> Iterator[Span]:
    """Matches of the plain patterns, leftmost first and apart from each other within a kind."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield EMAIL, start, done
        at = text.find("@", max(at + 1, done))
    for kind, pattern in ((IP, _IP), (CARD, _CARD), (PHONE, _PHONE)):
        for found in pattern.finditer(text):
            yield kind, found.start(), found.end()


def plain_spans(text: str) -> list[Span]:
    """Personal data in plain form, by kind and place. A match that can't be right is left out whole."""
    return [span for span in shapes(text) if plausible(span[0], text[span[1]:span[2]])]


def _number(pick: random.Random, n: int) -> str:
    return "".join(pick.choice("0123456789") for _ in range(n))


def _name(pick: random.Random, least: int, most: int) -> str:
    return "".join(pick.choice("abcdefghijklmnoprstuvwyz") for _ in range(pick.randint(least, most)))


def made_up(pick: random.Random) -> tuple[str, int | None]:
    """An invented value in some written form, and its kind; None for numbers that only look alike."""
    kind = pick.choice([EMAIL, IP, CARD, PHONE, None])
    if kind == EMAIL:
        at = pick.choice(["@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] "])
        dot = pick.choice([".", ".", ".", " . ", "(dot)", " [dot] "])
        user = _name(pick, 2, 9) + pick.choice(["", "", "." + _name(pick, 2, 8), _number(pick, 2), "." + _number(pick, 2)])
        host = [_name(pick, 2, 9) + pick.choice(["", _number(pick, 1)]) for _ in range(pick.randint(1, 2))]
        return user + at + dot.join([*host, pick.choice(["com", "org", "net", "de", "fr", "es", "info"])]), kind
    if kind == IP:
        return pick.choice([".", ".", " . ", "[.]", "(.)"]).join(str(pick.randrange(256)) for _ in range(4)), kind
    if kind == CARD:
        sizes = pick.choice([[4, 4, 4, 4], [4, 4, 4, 4], [4, 6, 5], [16], [13], [4, 4, 4, 4, 3]])
        return pick.choice([" ", "-", "", ".", "  ", " - ", "/"]).join(_number(pick, n) for n in sizes), kind
    if kind == PHONE:
        area, rest = _number(pick, 3), [_number(pick, 3), _number(pick, 4)]
        mark = pick.choice(["-", " ", "."])
        lead = pick.choice(["+1 ", "+" + _number(pick, 2) + " ", "00" + _number(pick, 2) + " ", "", ""])
        return lead + pick.choice([f"({area}) ", area + mark]) + mark.join(rest), kind
    return pick.choice([
        f'"{pick.getrandbits(160):040x}"', f"{pick.getrandbits(64):016x}",
        f"{_number(pick, 4)}-{pick.randint(10, 12)}-{pick.randint(10, 28)}", f"{pick.randint(10, 23)}:{_number(pick, 2)}",
        f"{_number(pick, 1)},{_number(pick, 3)}.{_number(pick, 2)}", _number(pick, pick.randint(1, 12)),
        f"{_number(pick, 1)}.{_number(pick, 1)}.{_number(pick, 1)}", f"{_number(pick, 4)}-{_number(pick, 4)}",
        f"({_number(pick, pick.randint(1, 4))})", " ".join(_number(pick, 2) for _ in range(pick.randint(2, 8))),
        f"978-{_number(pick, 1)}-{_number(pick, 2)}-{_number(pick, 6)}-{_number(pick, 1)}", "@" + _name(pick, 3, 9),
        f"#{_number(pick, 4)}", f"{_number(pick, 2)}%", f"{_name(pick, 2, 6)}{_number(pick, 3)}"]), None


def labelled(pieces: list[str], n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text pieces and their tags, as (time, windows).

    Plain matches in the pieces are labelled, whether plausible or not, as the tagger learns forms.
    Most windows get one or two invented values of known kind.
    """
    pick = random.Random(seed)
    read, tags = np.zeros((WINDOW, n), np.uint8), np.zeros((WINDOW, n), np.int64)
    for row in range(n):
        text = pick.choice(pieces) if pieces else ""
        spans = [span for span in shapes(text) if span[0] != CARD or 13 <= len(digits(text[span[1]:span[2]])) <= 19]
        for _ in range(pick.choice([0, 1, 1, 2])):
            value, kind = made_up(pick)
            breaks = [i for i, c in enumerate(text) if c == " " and not any(s <= i < e for _, s, e in spans)]
            at = pick.choice(breaks) + 1 if breaks else len(text)
            before = "" if at == 0 or text[at - 1].isspace() else " "
            after = pick.choice([" ", " ", " ", ". ", ", ", "!!", "###"])
            added = len(before) + len(value) + len(after)
            text = text[:at] + before + value + after + text[at:]
            spans = [(k, s + added * (s >= at), e + added * (s >= at)) for k, s, e in spans]
            if kind is not None:
                spans.append((kind, at + len(before), at + len(before) + len(value)))
        first = pick.randint(0, max(len(text) - WINDOW, 0))
        shown = symbols(text[first:first + WINDOW])
        read[:len(shown), row] = shown
        for kind, start, end in sorted(spans, reverse=True):
            start, end = start - first, end - first
            # A span cut by the window's edge has no sure form.
            if start >= 0 and end <= WINDOW:
                tags[start, row], tags[start + 1:end, row] = 2 * kind + 1, 2 * kind + 2
    return read, tags


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that may hold personal data, with their surroundings."""
    first = last = None
    for mark in _MARK.finditer(text):
        if first is None:
            first = max(mark.start() - MARGIN, 0)
        elif mark.start() - MARGIN > last:
            yield first, min(last, len(text))
            first = mark.start() - MARGIN
        last = mark.end() + MARGIN
    if first is not None:
        yield first, min(last, len(text))


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Overlapping windows over a text's regions."""
    for first, last in regions(text):
        yield first, min(first + WINDOW, last)
        for start in range(first + WINDOW // 2, last - WINDOW // 2, WINDOW // 2):
            yield start, min(start + WINDOW, last)


def tagged(tags: np.ndarray, gain: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """Kind, start, end and gain of each span in one window's tags."""
    for start in np.flatnonzero(tags % 2 == 1):
        end = start + 1
        while end < len(tags) and tags[end] == tags[start] + 1:
            end += 1
        yield int(tags[start]) // 2, int(start), int(end), float(gain[start:end].sum())


def reconciled(found: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans of greatest total gain that don't overlap, of all that the windows of a text found."""
    found = sorted(set(found), key=lambda span: (span[2], span[1], span[0]))
    ends = [span[2] for span in found]
    best: list[tuple[float, int, tuple | None]] = [(0.0, 0, None)]
    for i, span in enumerate(found):
        before = bisect.bisect_right(ends, span[1], 0, i)
        taken = (best[before][0] + span[3], before, span)
        best.append(taken if taken[0] > best[i][0] else (best[i][0], i, None))
    spans, at = [], len(found)
    while at:
        _, before, span = best[at]
        if span:
            spans.append(span[:3])
        at = before
    return spans[::-1]


def from_name(kind: int, text: str, start: int, end: int) -> int:
    """Where a found span begins, as the name in an e-mail address is one word."""
    name = _NAME_AND_SIGN.search(text, start, end) if kind == EMAIL else None
    return name.start() if name else start


def whole(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit goes on beyond a span's ends."""
    return not ((start > 0 and text[start - 1].isalnum() and text[start].isalnum())
                or (end < len(text) and text[end].isalnum() and text[end - 1].isalnum()))


def added_spans(texts: list[str], plain: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text besides its plain spans."""
    places = [(i, first, last) for i, text in enumerate(texts) for first, last in windows(text)]
    found: list[list[tuple]] = [[] for _ in texts]
    for at in range(0, len(places), TOGETHER):
        part = places[at:at + TOGETHER]
        read = np.zeros((WINDOW, len(part)), np.uint8)
        for row, (i, first, last) in enumerate(part):
            read[:last - first, row] = symbols(texts[i][first:last])
        tags, gain = tagger.tags(read)
        for row in np.flatnonzero(tags.any(0)):
            i, first, last = part[row]
            for kind, start, end, sure in tagged(tags[:last - first, row], gain[:, row]):
                # What an inner edge may have cut is whole in the next window.
                if (start or not first) and (end < last - first or last == len(texts[i])):
                    found[i].append((kind, first + start, first + end, sure))
    results = []
    for text, own, spans in zip(texts, plain, found, strict=True):
        spans = [(kind, from_name(kind, text, start, end), end) for kind, start, end in reconciled(spans)]
        results.append([
            (kind, start, end) for kind, start, end in spans
            if plausible(kind, text[start:end]) and whole(text, start, end)
            and not any(s < end and start < e for _, s, e in own)])
    return results


def sample_pieces(docs: DataFrame, documents: int) -> list[str]:
    """Pieces of up to WINDOW characters, at most eight from each of so many documents.

    The ids' hashes choose the documents; pieces around marks come first.
    """
    kind = dict(docs.dtypes)["doc_id"]
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                text = text.as_py() or ""
                starts = [first for first, _ in regions(text)][:6]
                starts += [len(text) // 3, len(text) * 2 // 3][:8 - len(starts)]
                cut = [text[s:s + WINDOW] for s in starts if text[s:s + WINDOW].strip()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(cut), key.type), pa.array(cut, pa.string())], ["doc_id", "piece"])

    found = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text")
             .mapInArrow(pieces, f"doc_id {kind}, piece string"))
    return [r.piece for r in found.orderBy("doc_id", "piece").limit(8 * documents).collect()]


def trained_tagger(pieces: list[str], examples: int = 6000, steps: int = 500, cells: int = 16,
                   seed: int = 7) -> Tagger:
    """A tagger fitted to labelled windows that are made of the pieces."""
    tagger = Tagger.new(len(KINDS), cells, seed)
    tagger.fit(*labelled(pieces, examples, seed), steps=steps, batch=64, seed=seed)
    return tagger


def personal_data(docs: DataFrame, sampled_documents: int = 1000, tagger: Tagger | None = None) -> DataFrame:
    """The personal data in every whole text.

    ``docs`` needs doc_id and text. Returns doc_id and spans, an array of (kind, start, end, plain) by
    kind and start, in code points with the end left out. Plain spans match the patterns; the tagger
    adds further ones that overlap none of these. Unless given, it is trained on pieces of
    ``sampled_documents`` documents with labelled and invented values. A null, empty or clean text has
    an empty array; equal rows get equal results; an empty table gives an empty one.
    """
    docs = named(docs, "doc_id", "text").select("doc_id", "text")
    if tagger is None:
        tagger = trained_tagger(sample_pieces(docs, sampled_documents))
    kind = dict(docs.dtypes)["doc_id"]
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                 ("plain", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            size = first = 0

            def found(texts: list[str], ids: pa.Array) -> pa.RecordBatch:
                plain = [plain_spans(text) for text in texts]
                rows = [sorted([(*s, True) for s in own] + [(*s, False) for s in more])
                        for own, more in zip(plain, added_spans(texts, plain, tagger), strict=True)]
                spans = [[{"kind": KINDS[k], "start": s, "end": e, "plain": p} for k, s, e, p in row] for row in rows]
                return pa.RecordBatch.from_arrays([ids, pa.array(spans, fields)], ["doc_id", "spans"])

            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > 1 << 23 or i == len(batch) - 1:
                    yield found(texts, batch.column("doc_id").slice(first, i + 1 - first))
                    texts, size, first = [], 0, i + 1

    return docs.mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind string, start bigint, end bigint, plain boolean>>")
