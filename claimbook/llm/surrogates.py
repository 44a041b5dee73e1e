"""Personal data replaced by keyed surrogates of the same kind and form.

Mail and IP addresses, phone, card and social-security numbers, account numbers
and personal names are found in every text.  Equal values get equal surrogates
everywhere, so that texts still refer to the same person, however a number, card
or address is written; each place keeps its own way of writing.  Different values
get different surrogates: surrogates are checked against each other and against all
real values of the corpus, and drawn again until none clash.  Given names are
exchanged within their gender and script, surnames within their script; a title
tells the gender of a given name that is not listed.  Numbers keep their grouping
and stay valid.

A personal name is known by a title or a listed given name before it; once known,
its parts are replaced in the whole text.  Names that never stand so are not found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.frames import map_batches, stored

#: Given names by script and gender.
GIVEN = {
    "latin male": "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven "
    "Andrew Peter Hans Klaus Jean Pierre Carlos Juan Luis".split(),
    "latin female": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Emily "
    "Anna Laura Julia Ursula Monika Marie Sophie Carmen Lucia Elena".split(),
    "cyrillic male": "Иван Алексей Дмитрий Сергей Андрей Николай Михаил Павел".split(),
    "cyrillic female": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
}
SYLLABLES = {
    "latin": "ba ber can dor el fen gar hol in jor kel lan mar nor os per ran sel tor ul ven wal".split(),
    "cyrillic": "ба вер гор дан ев жар зин кор лан мир нов пет рад сол тар фед".split(),
}
GENDER = {name: group for group, names in GIVEN.items() for name in names}
#: Endings that tell made-up given names from each other and from made-up surnames.
ENDINGS = {"latin male": "o", "latin female": "ina", "cyrillic male": "ий", "cyrillic female": "ина"}
TITLE = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"
TITLE_GENDER = dict.fromkeys(("Mr", "Herr", "Monsieur", "Señor"), "male") | dict.fromkeys(("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"), "female")
UPPER, LOWER = "A-ZÀ-ÖØ-ÞА-ЯЁ", "a-zß-öø-ÿа-яё"
#: One part of a name, such as Miller, O'Brien, McDonald or Smith-Jones.
PART = rf"(?<!\w)(?:[{UPPER}]['’])?[{UPPER}][{LOWER}]+(?:['’-]?[{UPPER}][{LOWER}]+)*(?!\w)"
#: What may stand between the parts of a name: initials and the small words of surnames.
BETWEEN = rf"(?: (?:[{UPPER}]\.|van|von|der|den|de|del|della|di|da|la|le|bin|al))*[ ]"
NAME = re.compile(rf"\b(?:(?:{TITLE})\b\.?(?:{BETWEEN}{PART})+|(?:{'|'.join(GENDER)})(?:{BETWEEN}{PART})+)")
PARTS = re.compile(PART)
TITLES = frozenset(TITLE.split("|"))
MAIL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
ACCOUNT = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Only texts with such a run are searched for numbers.
DIGITS = re.compile(r"\d[\d ()./-]{5,}\d")
#: No number starts or ends within a word, a longer number or a fraction, but others may stand right beside it.
START, END = r"(?<![\w.+])", r"(?!\w|\.\d)"
IP = re.compile(rf"{START}(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d){END}")
CARD = re.compile(rf"{START}(?:\d{{13,19}}|\d{{4}}([ -])\d{{4}}\1\d{{4}}\1\d{{1,7}}|\d{{4}}([ -])\d{{6}}\2\d{{5}}){END}")
SOCIAL = re.compile(rf"{START}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{END}")
LOCAL = r"\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}"
DATE = r"\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{2,4}"
#: Where a phone number written in groups ends although digits follow.
NEXT = rf"(?! (?:{DATE}|{LOCAL}|0\d{{2,4}}[ /-]\d[\d ]{{4,}}\d)(?!\d))"
PHONE = re.compile(
    rf"(?<![\w.])(?:\+1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}|{LOCAL}"
    rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?(?:\d{NEXT}[ .-]?){{4,11}}\d|0\d{{2,4}}[ /-](?:\d{NEXT} ?){{5,10}}\d){END}"
)


class Entity(NamedTuple):
    kind: str
    value: str
    start: int
    end: int


def luhn_rest(digits: str) -> int:
    """0 for a card number with a right check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10


def _account_rest(value: str) -> int:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _account(value: str) -> str | None:
    """The account number at the start of `value`, which may have taken in groups that follow it."""
    while value and _account_rest(value) != 1:
        value = value.rpartition(" ")[0]
    return value if len(value) > 11 else None


def _card(value: str) -> str | None:
    return None if luhn_rest(re.sub(r"\D", "", value)) else value


def _phone(value: str) -> str | None:
    return value if 8 <= sum(map(str.isdigit, value)) <= 15 else None


#: Kinds in the order of how certain their form is; each is searched for in what the ones before it left.
NUMBERS = (("account", ACCOUNT, _account), ("ip", IP, str), ("card", CARD, _card), ("social", SOCIAL, str), ("phone", PHONE, _phone))


def _find_numbers(text: str) -> list[Entity]:
    found: list[Entity] = []
    for kind, pattern, checked in NUMBERS if DIGITS.search(text) else NUMBERS[:1]:
        edges = [0, *(x for e in found for x in (e.start, e.end)), len(text)]
        for at, end in zip(edges[::2], edges[1::2]):
            while m := pattern.search(text, at, end):
                at = m.start() + 1
                if value := checked(m[0]):
                    at = m.start() + len(value)
                    found.append(Entity(kind, value, m.start(), at))
        found.sort(key=lambda e: e.start)
    return found


def _name_kinds(text: str) -> dict[str, str]:
    """Every part of the names that a title or a listed given name makes known, with its kind.

    The first of several parts after a title is a given name of the title's gender.
    """
    kinds: dict[str, str] = {}
    for m in NAME.finditer(text):
        title, *parts = PARTS.findall(m[0])
        if title not in TITLES:
            parts = [title, *parts]
        elif title in TITLE_GENDER and len(parts) > 1 and parts[0] not in GENDER:
            kinds[parts[0]] = f"given {TITLE_GENDER[title]}"
        for part in parts:
            kinds.setdefault(part, "given" if part in GENDER else "surname")
    return {part: kind for part, kind in kinds.items() if part not in TITLES}


def find_entities(text: str | None) -> list[Entity]:
    """Personal data of a whole text in order and without overlap; a name's parts are entities of their own."""
    if not text:
        return []
    found = []
    if "@" in text:
        found += [Entity("mail", m[0], *m.span()) for m in MAIL.finditer(text)]
    found += _find_numbers(text)
    if names := _name_kinds(text):  # a name's parts mean the same person wherever else the text has them
        found += [Entity(names[m[0]], m[0], *m.span()) for m in PARTS.finditer(text) if m[0] in names]
    clear, at = [], 0
    for entity in sorted(found, key=lambda e: (e.start, -e.end)):
        if entity.start >= at:
            clear.append(entity)
            at = entity.end
    return clear


def plain_value(kind: str, value: str) -> str:
    """What is equal in all ways of writing one value: digits without grouping or +1, addresses in small letters."""
    if kind == "mail":
        return value.lower()
    if kind in ("card", "account"):
        return re.sub(r"[ -]", "", value)
    if kind == "phone":
        digits = re.sub(r"\D", "", value)
        if len(digits) == 11 and digits[0] == "1":
            return digits[1:]
        return "+" + digits if value[0] == "+" else digits
    return value


def written_like(kind: str, value: str, drawn: str) -> str:
    """The surrogate `drawn` for a plain value, written as `value` is in its text."""
    if kind == "mail":
        return "".join(new.upper() if old.isupper() else new for old, new in zip(value, drawn))
    if kind not in ("card", "account", "phone"):
        return drawn
    rest = list(drawn.lstrip("+"))
    return "".join(rest.pop() if ch.isalnum() and rest else ch for ch in reversed(value))[::-1]


def _refill(value: str, draw: np.random.Generator, keep: int = 0) -> str:
    """Other letters and digits in the same places, after the first `keep` characters."""
    out = list(value[:keep])
    for ch in value[keep:]:
        if ch.isdigit():
            out.append(str(draw.integers(10)))
        elif ch.isalpha():
            letter = chr(97 + draw.integers(26))
            out.append(letter.upper() if ch.isupper() else letter)
        else:
            out.append(ch)
    return "".join(out)


def surrogate(kind: str, value: str, key: int, attempt: int = 0) -> str:
    """A replacement for a plain value, of the same kind and form, fixed by the key, the value and the attempt."""
    draw = np.random.default_rng(xxhash.xxh3_64_intdigest(f"{kind}:{value}:{attempt}".encode(), key))
    if kind == "given":  # a rotation of a keyed order: no two names meet, and none stays itself
        names = GIVEN[GENDER[value]]
        order = sorted(names, key=lambda n: xxhash.xxh3_64_intdigest(n.encode(), key))
        return order[(order.index(value) + 1) % len(names)]
    if kind in ("surname", "given male", "given female"):
        script = "cyrillic" if "А" <= value[0] <= "я" else "latin"
        ending = ENDINGS.get(kind.replace("given", script), "")
        return "".join([*draw.choice(SYLLABLES[script], 2 + len(value) // 6 + attempt // 4), ending]).capitalize()
    if kind == "mail":
        name, domain = value.split("@")
        place, _, top = domain.rpartition(".")
        same_domain = np.random.default_rng(xxhash.xxh3_64_intdigest(domain.lower().encode(), key))
        return f"{_refill(name, draw)}@{_refill(place, same_domain)}.{top}"
    if kind == "ip":
        return ".".join(str(draw.integers(1, 224 if i == 0 else 255)) for i in range(4))
    if kind == "account":
        filled = _refill(value, draw, 4)
        check = next(f"{n:02d}" for n in range(2, 99) if _account_rest(value[:2] + f"{n:02d}" + filled[4:]) == 1)
        return value[:2] + check + filled[4:]
    if kind == "card":
        filled = _refill(value, draw, 1)
        return next(filled[:-1] + d for d in "0123456789" if not luhn_rest(re.sub(r"\D", "", filled[:-1] + d)))
    if kind == "social":
        return f"{draw.integers(100, 666)}-{draw.integers(1, 100):02d}-{draw.integers(1, 10_000):04d}"
    if value[0] == "+":  # the country's code stays
        return _refill(value, draw, 3)
    filled = _refill(value, draw, int(value[0] == "0"))
    if len(value) == 10 and value[0] != "0":  # neither an area nor an exchange starts with 0 or 1
        return f"{draw.integers(2, 10)}{filled[1:3]}{draw.integers(2, 10)}{filled[4:]}"
    return filled


def _draw(entities: DataFrame, key: int, attempt: int) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds, values = batch.column("kind"), batch.column("value")
        drawn = [surrogate(k, v, key, attempt) for k, v in zip(kinds.to_pylist(), values.to_pylist())]
        return pa.RecordBatch.from_arrays([kinds, values, pa.array(drawn, pa.string()), pa.array([attempt] * len(drawn), pa.int32())], names)

    names = ["kind", "value", "surrogate", "attempt"]
    return map_batches(entities.select("kind", "value"), convert, "kind string, value string, surrogate string, attempt int")


def assign_surrogates(entities: DataFrame, key: int) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value) rows, all surrogates of a kind distinct and none a real value.

    Where several values drew the same surrogate, the one settled longest keeps
    it and the others draw again.
    """
    real = entities.where("kind != 'given'").select(F.col("kind").alias("real_kind"), F.col("value").alias("real"))
    drawn = stored(_draw(entities, key, 0), "surrogates")
    attempt = 0
    while True:
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
        checked = drawn.withColumn("place", F.row_number().over(order)).join(
            real, (F.col("kind") == F.col("real_kind")) & (F.col("surrogate") == F.col("real")), "left"
        )
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        checked = stored(checked.select("kind", "value", "surrogate", "attempt", clash.alias("clash")), "checked-surrogates")
        if checked.where("clash").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        attempt += 1
        settled = checked.where("NOT clash").drop("clash")
        drawn = stored(settled.union(_draw(checked.where("clash"), key, attempt)), "surrogates")


FOUND = "array<struct<kind:string,value:string,start:int,end:int>>"


def _with_entities(docs: DataFrame, wanted: bool) -> DataFrame:
    """Rows that hold personal data, with what was found, or else the rows that don't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_entities(t) for t in batch.column("text").to_pylist()]
            rows = pa.array([i for i, f in enumerate(found) if bool(f) == wanted], pa.int64())
            kept = batch.take(rows)
            lists = pa.array([[e._replace(value=plain_value(e.kind, e.value))._asdict() for e in found[i]] for i in rows.to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*kept.columns, lists], [*kept.schema.names, "found"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id bigint, text string, found {FOUND}")


def replace_entities(docs: DataFrame, key: int = 0) -> DataFrame:
    """(doc_id, n_entities, kinds, text) of every row, personal data replaced in the text.

    Texts without personal data, null ones included, come back as they are and
    are never shuffled: only the texts that change are stored and joined with
    their surrogates.  Repeated rows change alike; a null doc_id stays null.
    """
    hits = stored(_with_entities(docs, True).withColumn("row", F.monotonically_increasing_id()), "texts-with-entities")
    uses = hits.select("row", F.explode("found").alias("e")).select("row", "e.*")
    surrogates = assign_surrogates(stored(uses.select("kind", "value").distinct(), "entities"), key)
    drawn = uses.join(surrogates, ["kind", "value"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate"))).alias("uses")
    )

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for text, uses in zip(batch.column("text").to_pylist(), batch.column("uses").to_pylist()):
            parts, at = [], 0
            for use in uses:
                value = text[use["start"] : use["end"]]
                parts += [text[at : use["start"]], written_like(use["kind"], value, use["surrogate"])]
                at = use["end"]
            texts.append("".join([*parts, text[at:]]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_entities"), batch.column("kinds"), pa.array(texts, pa.string())],
            ["doc_id", "n_entities", "kinds", "text"],
        )

    schema = "doc_id bigint, n_entities int, kinds array<string>, text string"
    kinds = F.array_sort(F.array_distinct(F.transform("found", lambda e: e["kind"])))
    changed = hits.join(drawn, "row").select("doc_id", F.size("found").alias("n_entities"), kinds.alias("kinds"), "text", "uses")
    clean = _with_entities(docs, False).select("doc_id", F.lit(0).alias("n_entities"), F.array().cast("array<string>").alias("kinds"), "text")
    return clean.union(map_batches(changed, convert, schema))
