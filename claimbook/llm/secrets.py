"""Secret scanning: fixed credential patterns, and a guess-cost model for values in credential context.

The patterns find key assignments, cloud access keys and long hexadecimal
runs.  Passwords that people choose fit no pattern, so every value that
stands after a credential word is rated by how many guesses an attacker
needs: a dynamic program cuts the value into dictionary words, dates,
repeats, keyboard walks and brute-force characters so that the sum of the
pieces' costs (in bits) is least.  Values above a threshold are secrets too.
The dictionary is that of the corpus itself: its most frequent words, after the
frequent passwords, so that prose after a credential word is no secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import map_batches

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A credential word, a separator, and the value: quoted, or up to white space or a closing mark.
CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|credential|api_?key|access_?key|private_?key)["']?\x20*[:=]\x20*"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;<>|]+))""",
    re.IGNORECASE | re.ASCII,
)
#: The same for text in small letters, as Spark's expressions take it.
VALUE = (
    r"""(?:password|passwd|passphrase|pwd|secret|token|credential|api_?key|access_?key|private_?key)["']?\x20*[:=]\x20*"""
    r"""(?:"[^"\n]+"|'[^'\n]+'|[^\s"',;<>|]+)"""
)
#: One of these stands in every match of ASSIGN or CONTEXT; a plain substring test skips most texts.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

KINDS = ("assign", "access", "hex", "credential")

#: Frequent passwords and the words people build them from, most frequent first.
WORDS = (
    "password pass admin welcome qwerty login master dragon monkey letmein football baseball sunshine princess "
    "shadow superman batman michael jordan hunter summer winter spring autumn love secret test user root guest "
    "access hello freedom whatever trustno charlie computer internet service server system database backup "
    "changeme default example demo temp public private company office home money happy flower cheese coffee "
    "orange purple silver golden ginger pepper cookie buster soccer hockey tigger thomas robert daniel andrew "
    "joshua jessica jennifer michelle ashley london berlin paris google apple windows linux oracle token key the "
    "and you my your is new old big red blue green black white cat dog star sun moon fire water rock king queen"
).split()

ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("@431!05$7", "aaeiiosst")
DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d"
)
PIECE_BITS = 1.0  # what each further piece adds, for the order of the pieces is unknown to the guesser


def _neighbours() -> set[str]:
    """Adjacent keys: side by side in a row, or in the next row straight or aslant below."""
    found = set()
    for r, row in enumerate(ROWS):
        for c, key in enumerate(row):
            for other in (row[c + 1 : c + 2], *(ROWS[r + 1][c - 1 : c + 1] if r + 1 < len(ROWS) and c else "")):
                if other:
                    found |= {key + other, other + key}
    return found


ADJACENT = _neighbours()


#: Small letters, capitals, digits and marks: how many characters each class has, and what one costs in every union of classes.
SMALL, CAPITAL, DIGIT, MARK = 1, 2, 4, 8
ALPHABETS = {
    union: math.log2(sum(n for kind, n in ((SMALL, 26), (CAPITAL, 26), (DIGIT, 10), (MARK, 33)) if union & kind)) for union in range(1, 16)
}
OTHER_BITS = 12.0  # a character outside ASCII
#: What eight random small letters cost, a little less; eight characters from a larger alphabet cost more.
MIN_BITS = 37.5


def _character_class(ch: str) -> int:
    """The class of an ASCII character, 0 for others."""
    if not ch.isascii():
        return 0
    return DIGIT if ch.isdigit() else MARK if not ch.isalpha() else SMALL if ch.islower() else CAPITAL


def _random_bits(text: str) -> float:
    """The cost of guessing every character from the smallest alphabet that has them all."""
    kinds = [_character_class(ch) for ch in text]
    drawn = sum(kind > 0 for kind in kinds)
    return (drawn * ALPHABETS[sum(set(kinds))] if drawn else 0.0) + OTHER_BITS * (len(text) - drawn)


#: The most words that are learned from a corpus, and the longest of them; the list travels to every task.
LEARNED_WORDS, LONGEST_WORD = 20_000, 24


class Dictionary:
    """Words in the order in which they are guessed; a word's cost follows from its rank."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self.ranks: dict[str, int] = {}
        for word in (*WORDS, *words):
            self.ranks.setdefault(word, len(self.ranks) + 1)
        self.longest = max(map(len, self.ranks))


PASSWORDS = Dictionary()


def learn_words(docs: DataFrame, limit: int = LEARNED_WORDS) -> Dictionary:
    """The `limit` most frequent words of all texts, in small letters and of any script.

    What stands after a credential word and its separator is left out, or a
    password in many copies would count as a word.
    """
    prose = F.regexp_replace(F.lower(F.col("text").cast("string")), VALUE, " ")
    words = docs.select(F.explode(F.split(prose, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, LONGEST_WORD))
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    return Dictionary(row.word for row in counted.collect())


@lru_cache(maxsize=50_000)
def guess_bits(value: str, words: Dictionary = PASSWORDS) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of `value` needs.

    `best[j]` is the least cost of the first j characters.  Every piece ending
    anywhere is relaxed from its start, so the work grows with the value's
    length times the longest word.  Characters between pieces are guessed from
    one alphabet for the whole span, `spans` having the least cost for each.
    """
    n, plain = len(value), value.lower()
    plain = plain if len(plain) == n else value  # a few letters change length in lower case
    unleet = plain.translate(LEET)
    ranks, longest = words.ranks, words.longest
    dates = {}
    for i in range(n):
        if value[i].isdigit() and (m := DATE.match(value, i)):
            dates[i] = m.end()
    best = [0.0] + [math.inf] * n
    after_piece = best[:]
    spans = dict.fromkeys(ALPHABETS, math.inf)

    def relax(i: int, j: int, bits: float) -> None:
        after_piece[j] = min(after_piece[j], best[i] + bits + (PIECE_BITS if i else 0.0))
        best[j] = min(best[j], after_piece[j])

    walk = period_end = 0
    for i in range(n):
        kind = _character_class(value[i])
        for union, bits in ALPHABETS.items():
            if not kind or union & kind:
                spans[union] = min(spans[union], after_piece[i]) + (bits if kind else OTHER_BITS)
            elif kind == CAPITAL and union & SMALL:  # a capital in front only is a common habit
                spans[union] = after_piece[i] + 1.0 + bits
            else:
                spans[union] = math.inf
        best[i + 1] = min(best[i + 1], *spans.values())
        for j in range(i + 3, min(n, i + longest) + 1):
            for text, leet in ((plain[i:j], 0.0), (unleet[i:j], 1.5)):
                if text in ranks:
                    part = value[i:j]
                    case = 0.0 if part == part.lower() else 1.0 if part[1:] == part[1:].lower() or part.isupper() else 3.0
                    relax(i, j, math.log2(ranks[text] + 1) + case + leet)
                    break
        if i in dates:
            relax(i, dates[i], math.log2(120 * (366 if dates[i] - i > 4 else 1)))
        if i >= walk:  # a walk or a sequence is taken from its start only
            walk, turns, last = i + 1, 0, None
            while walk < n and (
                (pair := plain[walk - 1] + plain[walk]) in ADJACENT or abs(ord(pair[1]) - ord(pair[0])) == 1
            ):
                step = ord(pair[1]) - ord(pair[0])
                turns, last, walk = turns + (last is not None and (step > 0) != (last > 0)), step, walk + 1
            if walk - i >= 3:
                relax(i, walk, math.log2(47 * (walk - i)) + 2 * turns)
        if i >= period_end:
            for period in range(1, 9):
                end = i + period
                while end < n and value[end] == value[end - period]:
                    end += 1
                if (times := (end - i) // period) >= 2 and end - i >= 3:
                    relax(i, i + times * period, _random_bits(value[i : i + period]) + math.log2(times))
                    period_end = max(period_end, end - period)
    return best[n]


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None


def find_secrets(text: str | None, min_bits: float = MIN_BITS, words: Dictionary = PASSWORDS) -> list[Secret]:
    """All secrets of a whole text, by start and then kind; offsets count code points.

    Patterns match leftmost and without overlap per kind.  A value in
    credential context that no assignment covers whole counts from `min_bits` on.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        taken = {}
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                found.append(Secret("assign", m.start(), m.end(), m.start(2), guess_bits(m[2], words)))
                taken[m.start(2)] = m.end()
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if end > taken.get(start, 0) and (bits := guess_bits(text[start:end], words)) >= min_bits:
                found.append(Secret("credential", start, end, start, bits))
    if "AKIA" in text:
        found += [Secret("access", m.start(), m.end(), m.start(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [Secret("hex", m.start(), m.end(), m.start(), None) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact_text(text: str | None, mark: str = "[SECRET]", min_bits: float = MIN_BITS, words: Dictionary = PASSWORDS) -> str | None:
    """The text with every secret value replaced by `mark`; overlapping secrets make one mark."""
    if not text or not (found := find_secrets(text, min_bits, words)):
        return text
    parts, at = [], 0
    for s in sorted(found, key=lambda s: s.value_start):
        if s.value_start >= at:
            parts += [text[at : s.value_start], mark]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


SPANS_SCHEMA = (
    "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
    "n_credential bigint, weakest_bits double"
)


def scan_documents(docs: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
    """One row per input row with its secrets as `kind:start:end` lists and counts.

    A null or empty text has no secrets; repeated rows each give a row; a null
    doc_id stays null; other columns of `docs` are not read.  `weakest_bits` is
    the guess cost of the weakest value in credential context.
    """

    words = learn_words(docs)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            found = find_secrets(text, min_bits, words)
            names = [f"{s.kind}:{s.start}:{s.end}" for s in found]
            base = ",".join(x for x in names if not x.startswith("credential"))
            count = [sum(s.kind == kind for s in found) for kind in KINDS]
            weakest = min((s.bits for s in found if s.bits is not None), default=None)
            rows.append((*count[:3], hashlib.sha256(base.encode()).hexdigest(), ",".join(names), count[3], weakest))
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.float64()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_credential", "weakest_bits"],
        )

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(narrow, convert, SPANS_SCHEMA)


def redacted(text: Column, words: Dictionary = PASSWORDS) -> Column:
    """The column's texts with secret values replaced; nulls stay null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(t, words=words) for t in texts.to_pylist()], pa.string())

    return replace(text)
