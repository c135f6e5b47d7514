"""Replace personal data by surrogates that keep a text natural and its references intact.

Detected are e-mail addresses, phone numbers, IP addresses, card numbers, secrets given as
``token = "..."`` and the like, and names after a title. Each is replaced by a value of the
same kind and format, derived with a secret key: digits stay digits, letters keep their case
and script, card numbers keep a valid check digit, and given names keep their gender.

One value always gets the same surrogate, in all documents. Two values never share one: after
the first draw, surrogates are grouped and held against all detected values, and those that
collide are drawn again until none do. Only the number of extra draws of such values is
joined back to the documents that hold them.

Defined results: NULL texts stay NULL; each row is handled, also with a repeated or NULL
``doc_id``; empty tables give an empty result; other columns are left alone.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.plans.output import fresh_output_dir, write_and_read

TITLES = {"Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f",
          "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "Dr": "", "Prof": ""}
GIVEN = {"m": "Adam Bruno Carlos David Edgar Felix Georg Hugo Ivan Jonas Karl Lukas Martin Nils Oscar Paul Rafael Simon Tomas Victor".split(),
         "f": "Alice Bianca Clara Diana Elena Flora Greta Helen Irene Julia Karin Laura Maria Nora Olga Paula Rosa Sonia Teresa Vera".split()}

_NAME = r"[^\W\d_a-z][^\W\d_]+"
KINDS = {
    "email": r"[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?:(?<=[=:]\s)|(?<=[=:]))[\"']?(?=[\w+/-]*\d)(?=[\w+/-]*[A-Za-z])[\w+/-]{20,}[\"']?",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}|\d{3}[ .-]\d{3})[ .-]?\d{4}(?!\d)|(?<!\w)\+\d{8,15}(?!\d)",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{rule})" for kind, rule in KINDS.items()))
NAMES = re.compile(rf"\b(?P<name>(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?)")
MARKS = re.compile(r"[0-9@]+")  # every value but a name holds one of these
REACH = 24  # more than what separates two marks of one value


def values_in(text: str) -> list[re.Match]:
    """Personal values in order. The long patterns only run on the words around digits and @ signs."""
    found, start, end = [], 0, -1
    for mark in MARKS.finditer(text):
        if mark.start() - REACH > end >= 0:
            found += PATTERN.finditer(text, start, _word_end(text, end))
            end = -1
        if end < 0:
            start = max(text.rfind(" ", 0, max(0, mark.start() - REACH)), text.rfind("\n", 0, max(0, mark.start() - REACH))) + 1
        end = mark.end()
    if end >= 0:
        found += PATTERN.finditer(text, start, _word_end(text, end))
    if any(title in text for title in TITLES):
        found += NAMES.finditer(text)
    kept, reached = [], 0
    for match in sorted(found, key=re.Match.start):  # a name may hold no other value, nor a window repeat one
        if match.start() >= reached:
            kept.append(match)
            reached = match.end()
    return kept


def _word_end(text: str, at: int) -> int:
    blank = re.compile(r"\s").search(text, at + REACH)
    return blank.start() if blank else len(text)


def canonical(kind: str, value: str) -> str:
    """One form for all spellings of a value, so that they keep referring to the same thing."""
    if kind in ("card", "phone"):
        return re.sub(r"\D", "", value)
    if kind == "secret":
        return value.strip("\"'")
    if kind == "name":
        return value.split(" ", 1)[1].casefold()
    return value.casefold()


def _stream(key: bytes, kind: str, value: str, draw: int) -> Iterator[int]:
    """Numbers from 0 to 65535 that depend on the key, the value and the draw."""
    block = 0
    while True:
        digest = hashlib.blake2b(f"{kind}\0{value}\0{draw}\0{block}".encode(), key=key).digest()
        for i in range(0, len(digest), 2):
            yield digest[i] << 8 | digest[i + 1]
        block += 1


def _letter(letter: str, number: int) -> str:
    """Another letter of the same script and case."""
    if "a" <= letter <= "z" or "A" <= letter <= "Z":
        first = "a" if letter.islower() else "A"
        return chr(ord(first) + number % 26)
    start = ord(letter) & ~31
    script = unicodedata.name(letter, "").split(" ")[0]
    same = [chr(code) for code in range(start, start + 32) if unicodedata.category(chr(code)) == unicodedata.category(letter)
            and unicodedata.name(chr(code), "").split(" ")[0] == script]
    return same[number % len(same)] if same else letter


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(key: bytes, kind: str, value: str, draw: int) -> str:
    """The surrogate of a canonical value, in canonical form."""
    numbers = _stream(key, kind, value, draw)
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "name":
        return " ".join("".join(_letter(c, next(numbers)) if c.isalpha() else c for c in word) for word in value.split(" "))
    # Country codes and card brands stay; an address moves to a domain that is reserved for examples.
    lead = max(0, len(value) - 10) if kind == "phone" else 1 if kind == "card" else 0
    domain = ""
    if kind == "email":
        value, _, end = value.rpartition(".")
        value = value[:max(value.rfind("."), value.find("@")) + 1]
        domain = f"example.{end if end in ('com', 'net', 'org') else 'com'}"
    changed = []
    for i, c in enumerate(value):
        if i < lead or not c.isalnum():
            changed.append(c)
        elif c.isdigit():
            changed.append(str(next(numbers) % 10))
        elif kind == "secret" and c in "abcdefABCDEF":
            changed.append(("abcdef" if c.islower() else "ABCDEF")[next(numbers) % 6])
        else:
            changed.append(_letter(c, next(numbers)))
    if kind == "card" and _check_digit(value[:-1]) == value[-1]:
        changed[-1] = _check_digit("".join(changed[:-1]))
    return "".join(changed) + domain


def dressed(key: bytes, kind: str, value: str, draw: int) -> str:
    """The surrogate of a detected value in the format in which the value was written."""
    new = surrogate(key, kind, canonical(kind, value), draw)
    if kind in ("card", "phone"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in value)
    if kind == "secret":
        return value.replace(value.strip("\"'"), new)
    if kind == "name":
        title, rest = value.split(" ", 1)
        words = new.split(" ")
        if len(words) > 1 and rest.split(" ")[0].isascii():  # a given name comes before the family name
            names = GIVEN.get(TITLES[title.rstrip(".")]) or GIVEN["f"] + GIVEN["m"]
            words[0] = names[next(_stream(key, "given", canonical(kind, value).split(" ")[0], 0)) % len(names)]
        cased = (str.upper(w) if old.isupper() else w[:1].upper() + w[1:] for w, old in zip(words, rest.split(" "), strict=True))
        return f"{title} {' '.join(cased)}"
    return new


def found_values(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, value`` with each canonical value of a document once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, *pair) for row, text in enumerate(batch.column("text").to_pylist())
                    for pair in {(m.lastgroup, canonical(m.lastgroup, m.group())) for m in values_in(text or "")}]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([row[0] for row in rows], pa.int64())),
                 pa.array([row[1] for row in rows], pa.string()), pa.array([row[2] for row in rows], pa.string())],
                ["doc_id", "kind", "value"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, kind string, value string")


def extra_draws(values: DataFrame, key: bytes, root: str) -> DataFrame:
    """``kind, value, draw`` for the values whose first surrogate was taken."""

    def draw_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(new, pa.string())], ["kind", "value", "draw", "new"])

    kinds = "kind string, value string, draw int, new string"
    real = values.select("kind", F.col("value").alias("new"))
    waiting, settled, turn = values.withColumn("draw", F.lit(0)), None, 0
    while True:
        drawn = write_and_read(waiting.select("kind", "value", "draw").mapInArrow(draw_all, kinds), f"{root}/{turn}")
        free = drawn.join(real, ["kind", "new"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "new"), ["kind", "new"], "left_anti")
        won = free.groupBy("kind", "new").agg(F.min(F.struct("value", "draw")).alias("w")).select(
            "kind", "w.value", "w.draw", "new")
        won = write_and_read(won, f"{root}/{turn}-settled")
        settled = won if settled is None else settled.unionByName(won)
        lost = drawn.join(won, ["kind", "value"], "left_anti")
        if lost.isEmpty():
            return settled.where("draw > 0").select("kind", "value", "draw")
        waiting, turn = lost.withColumn("draw", F.col("draw") + 1), turn + 1


def replace_private_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced`` and the ``kinds`` found, sorted."""
    spark = docs.sparkSession
    root = fresh_output_dir(spark, "private-data")
    found = write_and_read(found_values(docs), f"{root}/found")
    draws = extra_draws(found.select("kind", "value").distinct(), key, root)
    # Written first, so that Spark knows its size and need not move the texts when it is small.
    again = write_and_read(
        found.join(draws, ["kind", "value"]).groupBy(F.col("doc_id").alias("_doc")).agg(
            F.collect_set(F.struct("kind", "value", "draw")).alias("_draws")), f"{root}/again")
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, kinds = [], [], []
            for text, draws_here in zip(batch.column("text").to_pylist(), batch.column("_draws").to_pylist(), strict=True):
                special = {(d["kind"], d["value"]): d["draw"] for d in draws_here or ()}
                seen, parts, at = [], [], 0
                for match in values_in(text or ""):
                    kind, value = match.lastgroup, match.group()
                    seen.append(kind)
                    parts += [text[at:match.start()], dressed(key, kind, value, special.get((kind, canonical(kind, value)), 0))]
                    at = match.end()
                texts.append(None if text is None else "".join([*parts, text[at:]]))
                counts.append(len(seen))
                kinds.append(",".join(sorted(set(seen))))
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(kinds, pa.string())],
                                             [*names, "n_replaced", "kinds"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.join(again, docs["doc_id"].eqNullSafe(again["_doc"]), "left").drop("_doc").mapInArrow(
        replace, f"{schema}, n_replaced long, kinds string")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key is drawn for this run; pass a kept key to :func:`replace_private_data` to get the
    same surrogates again.
    """
    import secrets

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs, secrets.token_bytes(32))
