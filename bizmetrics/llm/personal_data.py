"""Personal data in texts: patterns, and a trained tagger for what is written otherwise."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.frames import thinned
from bizmetrics.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An at sign and dots written as words, in brackets or between spaces.
SPELLED_AT = re.compile(r" ?[(\[{] ?at ?[)\]}] ?| at ", re.I)
SPELLED_DOMAIN = re.compile(r"[A-Z0-9-]+(?:(?:\.| ?[(\[{] ?dot ?[)\]}] ?| dot )[A-Z0-9-]+)+", re.I)
#: Without brackets, only these endings tell an address from a sentence.
SPELLED_END = re.compile(r" dot (?:com|org|net|edu|gov|info|de|uk|fr|eu)$", re.I)
DOMAIN_REST = re.compile(r"[A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*")
#: Every other kind holds a digit or an at sign, so the tagger looks only around these.
ANCHORS = re.compile("[0-9@]+")
WORD_REST = re.compile(r"\S*")
WINDOW, STRIDE = 64, 32
#: Characters that are scored together, or one longer stretch.
TOGETHER = 1 << 14

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    """16 to 19 digits whose Luhn checksum holds."""
    digits = [int(c) for c in reversed(_digits(text))]
    return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their at signs so that long words are read only once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def by_pattern(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    if not ANCHORS.search(text):
        return []
    out = list(_emails(text))
    for kind, pattern, passes in (("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if passes(m[0])]
    return out


def _spelled(text: str) -> list[Span]:
    """Addresses such as ``name (at) host (dot) com`` and ``name at host dot com``."""
    out, last = [], 0
    for m in SPELLED_AT.finditer(text):
        start = m.start()
        if start <= last or text[start - 1] not in LOCAL:
            continue
        domain = SPELLED_DOMAIN.match(text, m.end())
        if domain and (m[0].lower() != " at " or SPELLED_END.search(domain[0])):
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            last = domain.end()
            out.append(("email", start, last))
    return out


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of ``text`` within a stride of a digit or at sign, without overlaps."""
    start = end = None
    for m in ANCHORS.finditer(text):
        if end is None or m.start() - STRIDE > end:
            if end is not None:
                yield start, end
            start = max(0, m.start() - STRIDE)
        end = m.end() + STRIDE
    if end is not None:
        yield start, min(end, len(text))


def _whole_words(text: str) -> Iterator[tuple[int, int]]:
    """The stretches widened to the whole words at their edges, and joined where these meet."""
    start = end = None
    for a, b in _stretches(text):
        if end is None or a > end:
            if end is not None:
                yield start, end
            start = end = a
            while start and not text[start - 1].isspace():
                start -= 1
        if b > end:
            end = WORD_REST.match(text, b).end()
    if end is not None:
        yield start, end


def _rewritten(kind: str, value: str, random: np.random.Generator) -> str:
    """The same piece of personal data in a form that the patterns miss."""
    if kind == "email":
        return value.replace("@", str(random.choice([" @ ", "@ ", "(@)", "[@]"])))
    if kind == "ip":
        return value.replace(".", str(random.choice([" . ", "-", ". "])))
    if kind == "card":
        return str(random.choice([".", "/", " - "])).join(re.findall(".{1,4}", _digits(value)))
    return str(random.choice(["00", "tel ", "(0)"])) + value[1:]


def training_windows(texts: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows around the spans in ``texts`` as found and rewritten, with a tag per character."""
    random = np.random.default_rng(seed)
    codes, tags = [], []
    for text in texts:
        for kind, start, end in by_pattern(text):
            for value in (text[start:end], _rewritten(kind, text[start:end], random)):
                lead = int(random.integers(4, STRIDE))
                before, after = text[max(0, start - lead) : start], text[end : end + WINDOW]
                window = Tagger.codes((before + value + after)[:WINDOW].ljust(WINDOW))
                tag = np.zeros(WINDOW, np.int64)
                tag[len(before) : len(before) + len(value)] = KINDS.index(kind) + 1
                codes.append(window)
                tags.append(tag)
        for start, end in list(_stretches(text))[:2]:
            near = [s for s in by_pattern(text[start:end]) if s[1] < WINDOW]
            if not near:
                codes.append(Tagger.codes(text[start:end][:WINDOW].ljust(WINDOW)))
                tags.append(np.zeros(WINDOW, np.int64))
    return np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def _groups(texts: list[str]) -> Iterator[list[tuple[int, int, int]]]:
    """Stretches of all texts (text, start, end), taken together until they are long enough."""
    group, size = [], 0
    for n, text in enumerate(texts):
        for start, end in _whole_words(text):
            group.append((n, start, end))
            size += end - start
            if size >= TOGETHER:
                yield group
                group, size = [], 0
    if group:
        yield group


def _merged_scores(stretches: list[str], tagger: Tagger) -> Iterator[np.ndarray]:
    """Scores (character, tag) of each stretch, merged from its windows.

    Windows overlap by half, and those in whose middle a character is count most for it.
    """
    step = np.arange(WINDOW)
    weight = np.minimum(step + 1, WINDOW - step).astype(np.float32)[:, None]
    sizes = [max(WINDOW, -(-len(s) // STRIDE) * STRIDE) for s in stretches]
    first = np.cumsum([0, *sizes])
    codes = Tagger.codes("".join(s.ljust(size) for s, size in zip(stretches, sizes))).astype(np.uint8)
    windows = np.concatenate([np.arange(a, a + size - WINDOW + 1, STRIDE) for a, size in zip(first, sizes)])
    total, share = np.zeros((len(codes), len(KINDS) + 1), np.float32), np.zeros((len(codes), 1), np.float32)
    for i in range(0, len(windows), 1024):
        at = windows[i : i + 1024, None] + step
        scores = tagger.scores(codes[at]) * weight
        # Every other window is clear of the one before.
        for odd in (0, 1):
            total[at[odd::2]] += scores[odd::2]
            share[at[odd::2]] += weight
    for a, s in zip(first, stretches):
        yield total[a : a + len(s)] / share[a : a + len(s)]


def _tag(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text; each stretch is decoded as a whole."""
    out: list[list[Span]] = [[] for _ in texts]
    for group in _groups(texts):
        for (n, start, _), scores in zip(group, _merged_scores([texts[n][a:b] for n, a, b in group], tagger)):
            tags = tagger.decode(scores)
            edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
            for a, b in zip(edges, edges[1:]):
                if tags[a]:
                    value = texts[n][start + a : start + b]
                    lead = len(value) - len(value.lstrip())
                    out[n].append((KINDS[tags[a] - 1], start + a + lead, start + a + len(value.rstrip())))
    return out


#: What a tagged span must hold to be believed.
CHECKS = {
    "email": lambda v: re.fullmatch(r"[A-Za-z0-9._%+-]+\W{0,3}@\W{0,3}[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", v) is not None,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}


def spans_of(texts: list[str], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """All spans (kind, start, end, whether a pattern found it) of each text, by kind and start.

    Addresses written in words count with what the tagger adds. Its own addresses are
    completed to the whole name and domain.
    """
    out = []
    tagged = _tag(texts, tagger) if tagger else [[] for _ in texts]
    for text, more in zip(texts, tagged):
        spans = [(*s, True) for s in by_pattern(text)]
        for found, tagged_here in ((_spelled(text), False), (more, True)):
            taken = sorted((a, b) for _, a, b, _ in spans) if found else []
            starts = np.array([a for a, _ in taken])
            reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
            last = 0
            for kind, a, b in found:
                before = int(np.searchsorted(starts, b)) - 1
                free = max(last, int(reach[before])) if before >= 0 else last
                if not b > a >= free or (tagged_here and not CHECKS[kind](text[a:b])):
                    continue
                if tagged_here and kind == "email":
                    while a > free and text[a - 1] in LOCAL:
                        a -= 1
                    b = DOMAIN_REST.match(text, b, int(starts[before + 1]) if before + 1 < len(starts) else len(text)).end()
                spans.append((kind, a, b, False))
                last = b
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def fit_tagger(docs: DataFrame, text_col: str = "text", sample: int = 600, longest: int = 20_000) -> Tagger | None:
    """A tagger fitted on the driver to the spans in at most ``sample`` texts.

    Of about thirty times as many texts, drawn by a hash of the text, those of at most
    ``longest`` bytes with digits or an at sign are taken. Without any personal data in them
    there is nothing to learn, and no tagger.
    """
    text = F.col("text")
    useful = thinned(docs.select(F.col(text_col).alias("text")), "text", 30 * sample).filter((F.octet_length(text) <= longest) & text.rlike("[0-9]{2}|@"))
    drawn = useful.orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    codes, tags = training_windows([r.text for r in drawn])
    return Tagger(len(KINDS) + 1).fit(codes, tags) if tags.any() else None


def _spans_in_blocks(texts: pa.Array, parameters: dict | None) -> Iterator[tuple[str | None, list]]:
    """Each text with its spans; a null text has none."""
    tagger = None
    if parameters:
        tagger = Tagger(len(KINDS) + 1)
        tagger.p = parameters
    for i in range(0, len(texts), 512):
        rows = texts[i : i + 512].to_pylist()
        yield from zip(rows, spans_of([t or "" for t in rows], tagger))


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """Array of (kind, start, end, by_pattern) for each text, in code points, end exclusive.

    What patterns find always stays; the tagger adds spans that overlap none of these and
    pass the same checks of digits. Null and empty texts have no spans.
    """
    parameters = tagger.p if tagger else None

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_pattern": pa.bool_()}))
        names = ("kind", "start", "end", "by_pattern")
        return pa.array([[dict(zip(names, s)) for s in row] for _, row in _spans_in_blocks(texts, parameters)], kind)

    return spans(text)


def _mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with its spans replaced; of spans that overlap, the first names what replaces them all."""
    out, last = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def masked(text: Column, tagger: Tagger | None) -> Column:
    """Each text with its personal data replaced by the kind in brackets, such as ``[email]``.

    A null stays null.
    """
    parameters = tagger.p if tagger else None

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([t and _mask(t, s) for t, s in _spans_in_blocks(texts, parameters)], pa.string())

    return replaced(text)
