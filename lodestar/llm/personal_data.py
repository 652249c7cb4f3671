"""Personal data in texts: fixed patterns, and a linear-chain field over word shapes.

The patterns find e-mail addresses, IP addresses, card and phone numbers of the usual
form. The field is trained from a small labelled table on the shapes of words and
their neighbours, and adds spans that the patterns miss, as well as secrets such as keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrow_text import filled, text_slices
from lodestar.llm.chain_crf import ChainCrf, fit_chain, runs

KINDS = ("email", "ip", "card", "phone", "secret")

#: The fixed patterns find these kinds, the model can add all.
PATTERN_KINDS = KINDS[:4]
SECRET = KINDS.index("secret")

#: Invented texts with their personal data in brackets, kind first. They show the model
#: forms that the patterns leave out, secrets, and numbers that are no personal data.
LABELLED = """
Write to [email:jane.roe@mail.example.org] or call [phone:+1 (212) 555-0143] today.
Call [phone:(212) 555-0143] or [phone:(646) 555-0199], not after 18:30.
Phone [phone:212-555-0143], fax [phone:646-555-0199].
Our number is [phone:555-0143] and the old one was [phone:555-0110].
Reach me at [phone:+44 20 7946 0018] or [phone:020 7946 0018] at noon.
Mobile [phone:07700 900123], office [phone:+49 30 123456] since 2019.
The card [card:4111 1111 1111 1111] was used on 2021-03-04.
Pay with [card:5500-0000-0000-0004] or [card:4111111111111111] by Friday.
Account paid by card [card:4111111111111111], order 20394 of May 2021.
The host [ip:192.0.2.17] and then [ip:198.51.100.4] failed 3 times.
Server [ip:203.0.113.250] answered after 12.5 seconds.
Mail [email:someone@localhost] or [email:root@server] for help.
Ask [email:admin@printer] about 3 pages, then write to [email:ops@cluster].
In 2020 the list went to [email:office@intern], which nobody reads.
Contact [email:a.b+c@sub.example.co] and <[email:info@example.com]> now.
Version 10.2.1 replaced 9.14 in 2018 and costs 1,299.00 or 15%.
In 1998 about 350 people paid 20 each, 7000 in all, on page 12.
From 9:00 to 17:30 on 24.12.2020 there were 1500 visits, up 3.5 percent.
Section 4.2.1 of 2004 lists 12 items, 3 tables and 1,000,000 rows.
The card [card:4111.1111.1111.1111] or [card:5500/0000/0000/0004] is charged at noon.
Parcel 4111111111111112 left, parcel 5500000000000005 and 9876543210123456 did not.
Item 4111 1111 1111 1112 and item 5500-0000-0000-0005 are sold out.
Measured 1234567890123456 ticks in run 7300115520983341 of that day.
The key [secret:AKIA0EXAMPLE1234] and password = "[secret:a1b2c3d4e5f6a7b8]" were leaked.
Set token = "[secret:00112233445566778899aabbccddeeff00112233]" in the file.
Use api_key: [secret:0f1e2d3c4b5a69788796a5b4c3d2e1f0] or secret = '[secret:9f8e7d6c5b4a39281706f5e4d3c2b1a0]' there.
With token="[secret:deadbeef00112233445566778899aabbccddeeff]" it works in 3 steps.
The commit 00112233445566778899aabbccddeeff00112233 fixed 12 bugs in version 2b.
File 0f1e2d3c4b5a69788796a5b4c3d2e1f0.png has 1024x768 pixels, see b2a and x86.
Order 8831290 of 12/05/2017 weighs 2.5 kg, see figure 3 and note 14.
The scores were 3-2, 1-0 and 10-12 in the seasons 1997-98 and 2001.
Rooms 101 to 118 hold 2 beds; 30 are free.
"""

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGITS = re.compile(r"[0-9]+")

#: Digits in the manner of card numbers, with any usual separator.
LONG_NUMBER = re.compile(r"[0-9](?:[\x20./-]?[0-9]){12,}")

#: Letters and digits mixed as in keys, and the names that such keys are given to.
ALPHANUMERIC = re.compile(r"[A-Za-z0-9]{12,}")
SECRET_NAME = re.compile(r"token|secret|passw|pwd|key|credential", re.IGNORECASE)
EDGES = ".,;:!?\"'<>[]"

#: A text can hold personal data of these kinds only with one of these characters.
TELLING = "[0-9@]"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the usual address pattern, found from each ``@`` outwards in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the fixed patterns find, by kind, then start."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            spans.append((3, *m.span()))
    return spans


def _keys(text: str) -> list[tuple[int, int]]:
    """Where long runs of letters and digits hold both."""
    return [m.span() for m in ALPHANUMERIC.finditer(text)
            if DIGITS.search(m[0]) and not DIGITS.fullmatch(m[0])]


def _shape(word: str) -> str:
    """Letters become ``a``, digits their number, other characters stay; keys and their names are told apart."""
    if not re.search(TELLING, word):
        return "name" if SECRET_NAME.search(word) else "=" if word in ("=", ":", ":=") else "word"
    if _keys(word):
        return "named mixed" if SECRET_NAME.search(word) else "mixed"
    return DIGITS.sub(lambda m: f"{len(m[0])}d", re.sub(r"[^\W\d_]+", "a", word.strip(EDGES)))


def _words(text: str) -> list[Span]:
    """(start, end, check) of each word. Check: 1 or 2 in a long number that fails or passes the card checksum."""
    checks = [(*m.span(), 1 + (len(digits) <= 19 and _passes_luhn(digits)))
              for m in LONG_NUMBER.finditer(text) for digits in ["".join(DIGITS.findall(m[0]))]]
    out, at = [], 0
    for m in WORD.finditer(text):
        while at < len(checks) and checks[at][1] <= m.start():
            at += 1
        out.append((*m.span(), checks[at][2] if at < len(checks) and checks[at][0] < m.end() else 0))
    return out


class ShapeTagger:
    """The field with its known shapes.

    Each word is described by its shape, those of both neighbours and the one before, and
    by whether it belongs to a long number with a right or wrong checksum.
    """

    def __init__(self, labelled: str = LABELLED):
        texts, spans = zip(*map(_read_markup, labelled.strip().split("\n")))
        words = [_words(text) for text in texts]
        self.shapes = {s: i + 1 for i, s in enumerate(sorted(
            {_shape(text[a:b]) for text, own in zip(texts, words) for a, b, _ in own}))}
        states = [next((kind + 1 for kind, start, end in own if a < end and start < b), 0)
                  for own, at in zip(spans, words) for a, b, _ in at]
        lengths = np.array([len(own) for own in words])
        self.crf: ChainCrf = fit_chain(
            self._features(texts, words), np.array(states), lengths, 4 * (len(self.shapes) + 1) + 3, len(KINDS) + 1)

    def _features(self, texts: list[str], words: list[list[Span]]) -> np.ndarray:
        size = len(self.shapes) + 1
        rows = []
        for text, own in zip(texts, words):
            coded = [self.shapes.get(_shape(text[a:b]), 0) for a, b, _ in own]
            rows += zip(coded, (size + c for c in [0, *coded[:-1]]), (2 * size + c for c in [*coded[1:], 0]),
                        (3 * size + c for c in [0, 0, *coded[:-2]]), (4 * size + check for *_, check in own))
        return np.array(rows, np.int64).reshape(-1, 5)

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Spans of the most likely tags, without punctuation at their ends."""
        words = [_words(text) for text in texts]
        lengths = np.array([len(own) for own in words], np.int64)
        out: list[list[Span]] = [[] for _ in texts]
        for i, first, last, state in runs(self.crf.best_states(self._features(texts, words), lengths), lengths):
            start, end = words[i][first][0], words[i][last][1]
            if state - 1 == SECRET:
                # A secret is the key alone, without the name that it is given to.
                out[i] += [(SECRET, start + a, start + b) for a, b in _keys(texts[i][start:end])]
                continue
            found = texts[i][start:end]
            start += len(found) - len(found.lstrip(EDGES))
            end -= len(found) - len(found.rstrip(EDGES))
            # Only stretches with a telling character can be personal data.
            if re.search(TELLING, texts[i][start:end]):
                out[i].append((state - 1, start, end))
        return out


def _read_markup(line: str) -> tuple[str, list[Span]]:
    text, spans, at = "", [], 0
    for m in re.finditer(r"\[(\w+):([^\]]+)\]", line):
        text += line[at:m.start()]
        spans.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
        text += m[2]
        at = m.end()
    return text + line[at:], spans


def find_personal_data(docs: DataFrame, labelled: str = LABELLED) -> DataFrame:
    """Per row: ``doc_id``, and the spans ``found`` by patterns and ``added`` by the model.

    Spans have a kind, a start and an end in characters, sorted by kind (e-mail, IP
    address, card, phone, secret), then start. Added spans overlap no found one. Texts without a
    digit or ``@`` have none, nor have null and empty texts. Repeated rows give equal
    rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ShapeTagger(labelled))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = filled(batch.column("text"))
            found, added = ([[] for _ in range(len(texts))] for _ in range(2))
            telling = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, TELLING), dtype=bool))
            chosen = texts.take(pa.array(telling)).to_pylist()
            for i, text, tagged in zip(telling.tolist(), chosen, shared.value.tag(chosen) if chosen else ()):
                own = pattern_spans(text)
                found[i] = named(own)
                added[i] = named(s for s in tagged if not any(s[1] < end and start < s[2] for _, start, end in own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, span), pa.array(added, span)],
                names=["doc_id", "found", "added"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, found {spans}, added {spans}")


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; counts are those of the patterns."""
    rows = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    order = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    every = F.array_sort(F.concat("found", "added"), lambda a, b: F.when(
        order(a) == order(b), a["start"] - b["start"]).otherwise((order(a) - order(b)).cast("int")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(joined(F.col("found")), 256).alias("base_sha256"), joined(every).alias("spans"))
