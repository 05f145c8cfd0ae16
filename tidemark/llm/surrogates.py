"""Personal data replaced by keyed surrogates of the same type and shape.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment-card
numbers (long digit runs whose check digit holds; others are no cards), secret
tokens, and names after a gendered title, with later mentions of the bare name.
Each entity goes through a keyed permutation of the strings of its own shape:
letters stay letters of their script and case, digits stay digits, all else
stays in place. A permutation never maps two entities to one surrogate and
maps equal entities alike, so distinctness and coreference hold over the whole
corpus with no table of replacements. Addresses keep octets up to 255, card
numbers keep the validity of their check digit, names come from given names of
the title's gender and the name's script.

A surrogate could still be the real entity of somebody else in the corpus.
A distributed join of surrogates with entities finds these collisions, and
those entities take the next permutation until none is left, or until it is clear
that real entities fill nearly all strings of their shape.

Defined results: a null text stays null with no entities; an empty one stays
empty; repeated rows get the same surrogates; other columns pass unchanged; an
empty table stays empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.sources.tables import read_table

ENTITIES = re.compile(r"""
    (?P<email> [\w.+-]+ @ [\w-]+ (?: \. [\w-]+ )+ )
  | (?P<secret> (?<![A-Za-z0-9]) (?: [0-9a-f]{32,} | [0-9A-F]{32,} ) (?![A-Za-z0-9]) )
  | (?P<address> (?<![\w.]) (?: (?: 25[0-5] | 2[0-4]\d | 1?\d?\d ) \. ){3} (?: 25[0-5] | 2[0-4]\d | 1?\d?\d ) (?! \w | \.\d ) )
  | (?P<phone> (?<![\w+]) (?: \+\d{1,3} [ .-]? )? \(\d{2,4}\) [ .-]? \d{3,4} [ .-]? \d{3,4} (?!\w)
             | (?<![\w+]) \+\d{1,3} (?: [ .-]? \d{2,4} ){2,4} (?!\w)
             | (?<![\w.+-]) \d{3} [.-] \d{3} [.-] \d{4} (?!\w) )
  | (?P<account> (?<![\w.]) \d (?: [ -]? \d ){12,18} (?! \w | \.\d ) )
  | (?P<woman> (?: (?<= \bMrs\.\  ) | (?<= \bMs\.\  ) | (?<= \bFrau\  ) | (?<= \bMme\  ) | (?<= \bSra\.\  ) ) NAME )
  | (?P<man> (?: (?<= \bMr\.\  ) | (?<= \bHerr\  ) | (?<= \bSr\.\  ) ) NAME )
""".replace("NAME", r"[^\W\d_]+ (?: ['’-] [^\W\d_]+ )* (?: \  (?= [^\W\d_a-zß-ÿа-я] ) [^\W\d_]+ (?: ['’-] [^\W\d_]+ )* )?"), re.VERBOSE)
# A text without any of these holds no entity.
HINT = re.compile(r"@|\d[\d .)-]{4}|[0-9A-Fa-f]{32}|M(?:r|s|rs)\. |Frau |Mme |Herr |Sra?\. ")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
HEX = ("0123456789abcdef", "0123456789ABCDEF")
#: Beginnings of given names, by gender and script; permuted letters follow, which keeps surrogates distinct.
GIVEN = {("woman", "latin"): ("Anna", "Clara", "Elena", "Maria"), ("man", "latin"): ("Bruno", "David", "Marco", "Peter"),
         ("woman", "cyrillic"): ("Анна", "Вера", "Елена", "Ольга"), ("man", "cyrillic"): ("Борис", "Иван", "Олег", "Павел")}
PASSES = 4
LAST_TURN = 12
NAMED = ("man", "woman")
KINDS = "kind string, entity string"


def permuted(text: str, key: bytes, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """A keyed permutation of all strings with this one's character classes."""
    places = [(i, a, a.index(c)) for i, c in enumerate(text) for a in alphabets if c in a]
    if not places:
        return text
    digits, sizes = [d for _, _, d in places], [len(a) for _, a, _ in places]
    shape = ",".join(map(str, sizes)).encode()
    half = len(digits) // 2
    # Each pass shifts one half by amounts that depend on the other half only, so it can be undone.
    for k in range(PASSES):
        moved, fixed = (range(half), range(half, len(digits))) if k % 2 else (range(half, len(digits)), range(half))
        seed = shape + bytes([k]) + bytes(digits[i] for i in fixed)
        stream = hashlib.shake_128(key + seed).digest(4 * len(moved))
        for n, i in enumerate(moved):
            digits[i] = (digits[i] + int.from_bytes(stream[4 * n:4 * n + 4], "big")) % sizes[i]
    out = list(text)
    for (i, alphabet, _), d in zip(places, digits):
        out[i] = alphabet[d]
    return "".join(out)


def check_digit_holds(number: str) -> bool:
    """Whether a card number's last digit fits the others."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def surrogate(kind: str, entity: str, key: bytes, turn: int = 0) -> str:
    """The entity's replacement; ``turn`` chooses among independent permutations."""
    key = key + kind.encode() + turn.to_bytes(4, "big")
    if kind in NAMED:
        script = "cyrillic" if re.search("[а-яА-Я]", entity) else "latin"
        names = GIVEN[kind, script]
        tail = permuted(entity, key)
        return names[int.from_bytes(hashlib.shake_128(key + entity.encode()).digest(2), "big") % len(names)] + tail
    if kind == "email":
        return permuted(entity.rpartition(".")[0], key) + "." + entity.rpartition(".")[2]
    if kind == "secret":
        return permuted(entity, key, (HEX[1] if entity.isupper() else HEX[0],))
    valid = {"address": lambda x: all(int(part) < 256 and str(int(part)) == part for part in x.split(".")),
             "account": lambda x: check_digit_holds(x) == check_digit_holds(entity)}.get(kind, lambda x: True)
    lead = entity[:entity.index(" ") + 1] if kind == "phone" and entity.startswith("+") and " " in entity else ""  # the country stays
    changed = permuted(entity[len(lead):], key)
    for _ in range(10_000):  # walking on to the next valid string keeps this a permutation of the valid ones
        if valid(changed):
            break
        changed = permuted(changed, key)
    return lead + changed


def mentions(text: str | None) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and entity of each mention in a text, in order.

    An entity is written alike in all its mentions: addresses in lower case, people by their last name. Once a
    title has told a person's name, the bare name is a mention too.
    """
    if not text or not HINT.search(text):
        return []
    found, names = [], {}
    for m in ENTITIES.finditer(text):
        kind, entity = m.lastgroup, m.group()
        if kind == "account" and not check_digit_holds(entity):
            continue  # a long number that can't be a card's
        if kind in NAMED:
            entity = entity.split(" ")[-1]
            if entity[0].isupper() and len(entity) > 2:
                names.setdefault(entity, kind)
        found.append((m.start(), m.end(), kind, entity.lower() if kind in (*NAMED, "email") else entity))
    if names:
        taken = iter([*found, (len(text), len(text), "", "")])
        begin, end, *_ = next(taken)
        bare = []
        for m in re.finditer(rf"(?<![\w@.-])(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?![\w@])", text):
            while end <= m.start() and begin < len(text):
                begin, end, *_ = next(taken)
            if m.end() <= begin:
                bare.append((m.start(), m.end(), names[m.group()], m.group().lower()))
        found = sorted(found + bare)
    return found


def entities(text: str | None) -> list[tuple[str, str]]:
    """Kind and entity of each mention in a text, in order."""
    return [(kind, entity) for _, _, kind, entity in mentions(text)]


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, k, e) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for k, e in dict.fromkeys(entities(t))]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string()),
                                          pa.array([x[2] for x in found], pa.string())], names=["text_key", "kind", "entity"])


def _proposed(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, found, turns = (batch.column(i).to_pylist() for i in range(3))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([surrogate(*x, key, t) for *x, t in zip(kinds, found, turns)], pa.string())],
                                         names=["kind", "entity", "turn", "surrogate"])


def _replaced(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    known = lru_cache(maxsize=100_000)(surrogate)
    for batch in batches:
        *others, column, moved = batch.columns
        texts, counts = [], []
        for text, later in zip(column.to_pylist(), moved.to_pylist()):
            turns, found, parts, at = {(x["kind"], x["entity"]): x["turn"] for x in later or ()}, mentions(text), [], 0
            for begin, end, kind, entity in found:
                new = known(kind, entity, key, turns.get((kind, entity), 0))
                loud = kind in (*NAMED, "email") and end - begin > 1 and text[begin:end].isupper()
                parts += [text[at:begin], new.upper() if loud else new]
                at = end
            texts.append("".join([*parts, text[at:]]) if found else text)
            counts.append(len(found))
        yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                         names=[*batch.schema.names[:-2], "text", "replaced_entities"])


def shape(entity: Column) -> Column:
    """The entity with each letter and digit replaced by the first of its alphabet: all strings that it can be permuted to look alike."""
    return F.translate(entity, "".join(ALPHABETS), "".join(a[0] * len(a) for a in ALPHABETS))


def colliding(found: DataFrame, key: bytes, last_turn: int = LAST_TURN) -> DataFrame:
    """``kind, entity, turn`` of the distinct entities that must not take their first surrogate.

    Where real entities fill a shape so much that some still collide in the last turn, the whole shape keeps its first
    permutation: its surrogates are distinct, though one can be the entity of somebody else.
    """
    tasks = 2 * found.sparkSession.sparkContext.defaultParallelism
    known = written(found.select("kind", "entity").distinct().repartition(tasks, "entity"), "entities")
    turns = written(known.withColumn("turn", F.lit(0)).mapInArrow(
        lambda b: _proposed(b, key), f"{KINDS}, turn int, surrogate string"), "surrogates")
    for turn in range(last_turn + 1):
        real = turns.join(known.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "entity")
        # Two entities can share a surrogate only after one of them has moved on; the later turn moves again.
        shared = turns.groupBy("kind", "surrogate").agg(F.max(F.struct("turn", "entity")).alias("last"), F.count("*").alias("n")).filter("n > 1")
        again = written(real.union(shared.select("kind", "last.entity")).distinct().withColumn("clash", F.lit(True)), "collisions")
        if again.isEmpty():
            break
        if turn == last_turn:
            full = again.select("kind", shape(F.col("entity")).alias("shape")).distinct()
            turns = turns.withColumn("shape", shape(F.col("entity"))).join(full, ["kind", "shape"], "left_anti")
            break
        marked = turns.join(again, ["kind", "entity"], "left")
        moved = marked.filter("clash").select("kind", "entity", (F.col("turn") + 1).alias("turn")).mapInArrow(
            lambda b: _proposed(b, key), f"{KINDS}, turn int, surrogate string")
        turns = written(marked.filter("clash is null").select("kind", "entity", "turn", "surrogate").union(moved), "surrogates")
    return turns.filter("turn > 0").select("kind", "entity", "turn")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs(text, ...)`` with surrogates in ``text``, and ``replaced_entities``, the number of their mentions."""
    text = F.col("text").cast("string")
    found = written(docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).mapInArrow(_listed, f"text_key long, {KINDS}"), "found")
    clashes = colliding(found, key)
    later = written(found.join(clashes, ["kind", "entity"]).groupBy("text_key").agg(
        F.collect_set(F.struct("kind", "entity", "turn")).alias("turns")), "later")
    others = [c for c in docs.columns if c != "text"]
    own = docs.select(F.struct(*others).alias("others"), text.alias("text"))
    if later.isEmpty():
        own = own.withColumn("turns", F.lit(None).cast(later.schema["turns"].dataType))
    else:
        own = own.join(later, F.xxhash64("text") == F.col("text_key"), "left").drop("text_key")
    new = own.mapInArrow(lambda b: _replaced(b, key), f"others {own.schema['others'].dataType.simpleString()}, text string, replaced_entities long")
    return new.select("others.*", "text", "replaced_entities")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    # A fixed key makes runs comparable; a real deployment passes a secret one.
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), b"tidemark")
