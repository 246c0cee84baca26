"""Personal data in texts: generous candidates, judged by boosted trees.

Exact rules find e-mail addresses, IP addresses, card numbers and phone numbers. Looser patterns
propose what the rules do not know: spelled-out addresses and phone numbers without a country code.
Gradient-boosted trees learn to judge these from values that the rules found, rewritten in the looser
formats where they stand, against prices, amounts, years and serial numbers put in the same places, and
against the same numbers where the text says that they number something else, such as a part. An
isotonic fit on examples kept apart turns their scores into probabilities. Spans that the rules found
always stay; others are added where the probability is high enough.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, row_runs, stored

KINDS = ("email", "ip", "card", "phone")
# About so many values found by the rules are rewritten, chosen by a hash; a quarter of them calibrates the scores.
TRAINING_VALUES = 2_500
LEAST_PROBABILITY = 0.95
_RUN_BYTES = 1 << 22

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(r" ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?:(?: ?\.| \. | ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)+", re.IGNORECASE)
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
_SPELLED_AT = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)
_DIGIT = re.compile("[0-9]")
_GOES_ON = re.compile("[ .-]?[0-9]")
_CUE = re.compile(r"mail|contact|phone|call|tel|card|visa|address|host|server|\bip\b", re.IGNORECASE)
# Words that say what a number after them counts or names, other than a phone.
_LABELS = (
    "account amount article batch case code coordinate id invoice isbn issn item lot model order part price ref "
    "reference serial sku ticket total version"
).split()
_LABEL = re.compile(rf"\b(?:{'|'.join(_LABELS)})s?(?: (?:no|nr|number))?[ .:#]*(?:(?:is|was|of) )?$", re.IGNORECASE)

_Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def find_spans(text: str) -> tuple[list[_Span], list[_Span]]:
    """Spans ``(kind, start, end)`` that the rules find, by kind and start, and looser ones beside them."""
    sure = [(0, start, end) for start, end in _emails(text)] if "@" in text else []
    loose: list[_Span] = []
    for found in _SPELLED_EMAIL.finditer(text) if _SPELLED_AT.search(text) else ():
        before = text[max(0, found.start() - 64) : found.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            loose.append((0, found.start() - name, found.end()))
    if _DIGIT.search(text):
        for found in _ADDRESS.finditer(text):
            parts = [part.lstrip("0") for part in found.group().split(".")]
            if all(len(part) < 4 and int(part or "0") <= 255 for part in parts):
                sure.append((1, *found.span()))
        for found in _DIGITS.finditer(text):
            digits = found.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                sure.append((2, *found.span()))
        for found in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_DIGIT.findall(found.group())) <= 15:
                sure.append((3, *found.span()))
        loose += [(3, *found.span()) for found in _LOCAL_PHONE.finditer(text)]
    return sure, [span for span in loose if not any(start < span[2] and span[1] < end for _, start, end in sure)]


def _features(text: str, span: _Span) -> list[float]:
    """Format and context of a span."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 10]
    digits = _DIGIT.findall(value)
    parts = re.findall("[A-Za-z0-9]+", value)
    return [
        float(kind),
        float(min(end - start, 200)),
        float(len(digits)),
        len(set(digits)) / max(len(digits), 1),
        *(float(value.count(mark)) for mark in ".-( "),
        float(digits[0]) if digits else -1.0,
        float(len(parts[0])),
        float(len(parts[-1])),
        float(parts[-1].isalpha()),
        float(parts[-1][:1].isupper()),
        float(value.endswith("000")),
        float(len(parts) == 3 and len({part[:2] for part in parts}) < 3),
        float(bool(_CUE.search(before))),
        float(bool(_LABEL.search(before))),
        float(before[-1:].isalnum()),
        float(bool(_GOES_ON.match(after))),
    ]


def _looser(kind: int, value: str) -> list[str]:
    """An e-mail address or phone number as people also write it."""
    if kind == 0:
        name, domain = value.split("@")
        dots = [domain.replace(".", dot) for dot in (" (dot) ", "[dot]")]
        return [f"{name} (at) {domain}", f"{name}[at]{domain}", f"{name} (at) {dots[0]}", f"{name}[at]{dots[1]}"]
    digits = "".join(_DIGIT.findall(value))[-10:]
    area, middle, last = digits[:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {middle}-{last}", *(mark.join((area, middle, last)) for mark in "-. ")]


def _unlike(kind: int, value: str) -> list[str]:
    """Text of the same looser formats that is no personal data, with digits and letters of ``value``."""
    rng = random.Random(value)
    if kind == 0:
        name, domain = value.split("@")
        word = name[:3].strip("0123456789._%+-") or "look"
        other = domain.split(".")[0].strip("0123456789-") or "this"
        price = f"{rng.randint(1, 99)}.{rng.randint(10, 99)}"
        return [f"{rng.randint(2, 99)} (at) {price}", f"{rng.randint(2, 99)}[at]{price}", f"{word} (at) {other}.Then", f"{word} (at) {other}.However"]
    year, number = rng.randint(1900, 2090), [rng.randint(100, 999) for _ in range(3)]
    return [
        f"{number[0] % 90 + 10} {number[1]} 000",
        f"{year} {year + 1} {year + 2}",
        ".".join(map(str, number)),
        "-".join(str(rng.randint(1000, 9999)) for _ in range(4)),
        *(mark.join((str(rng.randint(100, 199)), str(number[1]), str(rng.randint(1000, 9999)))) for mark in "-. "),
    ]


def examples(kind: int, before: str, value: str, after: str) -> list[tuple[float, list[float]]]:
    """``(label, features)`` of looser spans put in the place of a value that the rules found."""
    made = []
    places = [(1.0, before, _looser(kind, value)), (0.0, before, _unlike(kind, value))]
    if kind == 3:
        places.append((0.0, f"{before} {random.Random(value).choice(_LABELS)} ", _looser(kind, value)))
    for label, before, texts in places:
        for text in texts:
            whole, start = before + text + after, len(before)
            for span in find_spans(whole)[1]:
                exact = span[1:] == (start, start + len(text))
                if span[0] == kind and (exact if label else start <= span[1] < start + len(text)):
                    made.append((label, _features(whole, span)))
    return made


def _usual_values() -> list[tuple[int, str, str, str]]:
    """Made-up values ``(kind, before, value, after)``, so that few documents are enough to learn from."""
    rng = random.Random(1)
    places = ("Call me: ", "My phone is ", "Write to ", "Contact ", "We met and ", "It was then ", "(", "")
    values = []
    for _ in range(150):
        name = "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) + rng.choice(("", ".7", "42", ".jones"))
        domain = rng.choice(("example.com", "mail.example.org", "example.net", "post.example.de"))
        phone = f"+1 {rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"
        values += [(kind, rng.choice(places), value, rng.choice((".", " today", ", or", ""))) for kind, value in ((0, f"{name}@{domain}"), (3, phone))]
    return values


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by kind and start, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return F.array_join(named, ",")


_SPAN = "struct<kind:int,start:int,end:int>"
_LOOSE = "struct<kind:int,start:int,end:int,features:array<double>>"
_VALUE = "struct<kind:int,before:string,value:string,after:string>"


def candidates(docs: DataFrame) -> DataFrame:
    """``(row_id, doc_id, spans, loose, known)`` per row of ``docs``.

    ``spans`` are what the rules find, ``loose`` the proposals to judge, and ``known`` the addresses and phone
    numbers among ``spans`` with the text around them.
    """
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    proposal = pa.struct([*span, ("features", pa.list_(pa.float64()))])
    value = pa.struct([("kind", pa.int32()), ("before", pa.string()), ("value", pa.string()), ("after", pa.string())])
    names = ("kind", "start", "end")

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        for run in row_runs(rows, "text", _RUN_BYTES):
            spans, proposals, known = [], [], []
            for text in run.column("text").to_pylist():
                text = text or ""
                sure, loose = find_spans(text)
                spans.append([dict(zip(names, found, strict=True)) for found in sure])
                proposals.append([dict(zip(names, found, strict=True), features=_features(text, found)) for found in loose])
                known.append(
                    [
                        {"kind": kind, "before": text[max(0, start - 40) : start], "value": text[start:end], "after": text[end : end + 10]}
                        for kind, start, end in sure
                        if kind in (0, 3)
                    ]
                )
            ids = pa.array(range(next_id, next_id + run.num_rows), pa.int64())
            next_id += run.num_rows
            lists = [pa.array(spans, pa.list_(span)), pa.array(proposals, pa.list_(proposal)), pa.array(known, pa.list_(value))]
            yield pa.RecordBatch.from_arrays(
                [ids, run.column("doc_id"), *lists], names=["row_id", "doc_id", "spans", "loose", "known"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, f"row_id long, doc_id long, spans array<{_SPAN}>, loose array<{_LOOSE}>, known array<{_VALUE}>"
    )


def _added(spark: SparkSession, found: DataFrame) -> DataFrame | None:
    """``(row_id, kind, start, end)`` of the proposals that the trees accept; none if there are no proposals."""
    n_loose, n_known = found.agg(F.sum(F.size("loose")), F.sum(F.size("known"))).first()
    if not n_loose:
        return None
    chance = F.pmod(F.xxhash64("row_id", "value", "before"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    values = found.select("row_id", F.inline("known")).where(chance * float(n_known) < TRAINING_VALUES).drop("row_id")
    values = values.unionByName(spark.createDataFrame(_usual_values(), "kind int, before string, value string, after string"))
    apart = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    rewritten = F.udf(examples, "array<struct<label:double,features:array<double>>>")("kind", "before", "value", "after")
    made = stored(spark, values.select(apart.alias("apart"), F.explode(rewritten).alias("one")), "span-examples")
    made = made.select("apart", "one.label", array_to_vector("one.features").alias("vector"))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=12, maxDepth=4, seed=1).fit(made.where("not apart"))

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    scores = scored(made.where("apart")).select("score", "label")
    calibrated = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="chance").fit(scores)
    proposals = found.select("row_id", F.inline("loose")).withColumn("vector", array_to_vector("features"))
    judged = calibrated.transform(scored(proposals).select("row_id", "kind", "start", "end", "score"))
    return judged.where(F.col("chance") >= LEAST_PROBABILITY).select("row_id", "kind", "start", "end")


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, spans, added)`` for every row of ``docs (doc_id, text)``.

    ``spans`` are those of the rules and ``added`` those of the trees, each ``(kind, start, end)`` with
    ``kind`` counting :data:`KINDS`, in code points, the end exclusive. Null and empty texts have none.
    Repeated rows get equal results, an empty table gives no rows, and other columns are ignored.
    """
    found = stored(spark, candidates(docs), "personal-data")
    added = _added(spark, found)
    rows = found.select("row_id", "doc_id", "spans")
    if added is None:
        return rows.select("doc_id", "spans", F.array().cast(f"array<{_SPAN}>").alias("added"))
    lists = added.groupBy("row_id").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    return rows.join(lists, "row_id", "left").select(
        "doc_id", "spans", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")).alias("added")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data(spark, read_documents(spark, tables_dir))
    counts = [
        F.size(F.expr(f"filter(spans, span -> span.kind = {number})")).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(F.col("spans")), 256).alias("base_sha256"),
        joined_spans(F.array_union("spans", "added")).alias("spans"),
    )
