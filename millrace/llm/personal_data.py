"""Personal data in whole texts: exact patterns, and boosted trees for other ways to write the same.

Addresses, numbers, cards and phones that follow their exact form are always reported. Two wider
generators propose everything of a similar shape. An exact find says that its proposal is right, but
a proposal without one may be right too, such as a phone number without its country. So the trees see
only form and surroundings that the exact patterns leave open, and proposals are reported that score
like the exact finds. Trees and least scores come from the proposals of all texts. Everything runs as
column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.common import read_table, written

# Each pattern begins where a run of its characters does and gives nothing back, so long runs cost
# no more than their length.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Wider forms: addresses with a written-out sign, and any longer group of digits.
SIGN = r"\x20?(?:@|[(\[]at[)\]])\x20?"
HOST = r"[^\s@<>()\[\].,;:!?\"']++"
ADDRESS_LIKE = rf"(?<![^\s<(])[^\s@<>()\[\]]{{1,64}}+{SIGN}{HOST}(?:[.,;:!?\"']++{HOST})*+"
NUMBER_LIKE = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
#: A prefix that only some ways to write a phone number have: the country, or a zero in its place.
PREFIX = r"^(?:(?:\+|00)(?:[0-9]{1,3}(?:[\x20.-]+|(?=\()))?)?\(?0?\)?"
#: An unbroken run of digits can count anything; it is a phone number where a word before it says so.
PHONE_WORD = r"(?i)(?:tel|phon|fon|fax|mobil|m\u00f3vil|handy|cell|call)[^0-9]*$"
BASE, WIDE = ("email", "ip", "card", "phone"), ("address", "number")
#: The exact kind that each wider form writes differently.
EXACT = {"address": "email", "number": "phone"}
CONTEXT = 16
#: Finds of one text that are handled together.
BLOCK = 256
#: The share of exact finds that must reach the least score.
PASSING = 0.98
FOUND = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(rows: Column) -> Column:
    """The elements of an array in stretches of ``BLOCK``, so that no step copies or searches all of a long one."""
    return bound(rows, lambda rows: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int"))),
        lambda i: F.slice(rows, i * BLOCK + 1, F.lit(BLOCK))))


def found(pattern: str, possible: Column) -> Column:
    """All matches of ``pattern`` in ``text`` by place (code points), with the text around them."""
    text = F.coalesce("text", F.lit(""))
    pieces, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state: Column, both: Column) -> Column:
        start = state["at"] + F.length(both["piece"])
        end = start + F.length(both["value"])
        match = F.struct(start.alias("start"), end.alias("end"), both["value"].alias("value"),
                         F.right(both["piece"], F.lit(CONTEXT)).alias("before"),
                         F.left(both["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(match)).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda n, x: n + F.length(x["piece"]) + F.length(x["value"]))
        return F.struct((state["at"] + size).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

    rows = bound(pieces, lambda pieces: F.zip_with(
        F.zip_with(matches, pieces, lambda m, p: F.struct(m.alias("value"), p.alias("piece"))), F.slice(pieces, F.lit(2), F.size(pieces)),
        lambda x, n: F.struct(x["value"].alias("value"), x["piece"].alias("piece"), n.alias("next"))))
    rows = F.filter(rows, lambda x: x["value"].isNotNull())
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    placed = bound(in_blocks(rows), lambda blocks: F.flatten(F.zip_with(
        blocks, F.aggregate(blocks, first, add_block, lambda x: x["out"]),
        lambda block, at: F.aggregate(block, F.struct(at.alias("at"), F.array().cast(FOUND).alias("out")), add, lambda x: x["out"]))))
    return F.when(possible, placed).otherwise(F.array().cast(FOUND))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with one array of finds for each name of ``BASE`` and ``WIDE``."""
    sign, digit = F.coalesce(F.contains("text", F.lit("@")), F.lit(False)), F.coalesce(F.rlike("text", F.lit("[0-9]")), F.lit(False))
    written_out = sign | F.coalesce(F.rlike("text", F.lit(r"[(\[]at[)\]]")), F.lit(False))
    plus = digit & F.contains("text", F.lit("+"))
    four = rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"
    size = lambda x: F.length(digits(x["value"]))
    return docs.withColumns({
        "email": found(EMAIL, sign),
        "ip": F.filter(found(IP, digit), lambda x: F.rlike(x["value"], F.lit(four))),
        "card": F.filter(found(CARD, digit), lambda x: size(x).between(13, 19) & F.call_function("luhn_check", digits(x["value"]))),
        "phone": F.filter(found(PHONE, plus), lambda x: size(x).between(9, 15)),
        "address": found(ADDRESS_LIKE, written_out),
        "number": found(NUMBER_LIKE, digit)})


def features(name: str, x: Column) -> list[Column]:
    """Form and surroundings of a proposal as numbers, without what makes it an exact find."""
    yes = lambda side, pattern: F.rlike(x[side], F.lit(pattern)).cast("int")
    around = [yes("before", r"(?:^|\s)$"), yes("before", "[=\"'A-Za-z_/]$"), yes("after", "^[A-Za-z0-9_/]")]
    part = lambda text, pattern: F.regexp_extract(text, pattern, 0)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    if name == "number":
        rest = F.regexp_replace(x["value"], PREFIX, "")
        return [count(rest, "[0-9]"), count(rest, "[0-9]+"), F.length(part(rest, "^[0-9]+")),
                F.length(part(rest, "[0-9]+$")), *around]
    sides = F.split(x["value"], SIGN, 2)
    return [F.length(sides[0]), count(sides[0], "[^A-Za-z0-9._%+-]"), count(sides[1], r"\."),
            count(sides[1], "[^A-Za-z0-9.-]"), F.length(part(sides[1], "[A-Za-z]*$")), *around]


def proposals(name: str) -> Column:
    """The proposals of a wider form that can be judged, each with its ``values``."""
    found_here = F.col(name)
    if name == "number":
        found_here = F.filter(name, lambda x: F.rlike(F.regexp_replace(x["value"], PREFIX, ""), F.lit("[0-9][^0-9]+[0-9]"))
                              | F.rlike(x["before"], F.lit(PHONE_WORD)))
    return F.transform(found_here, lambda x: F.struct(
        x.alias("find"), F.array(*(f.cast("double") for f in features(name, x))).alias("values")))


def searchable(spans: Column) -> Column:
    """Finds in blocks, each with the stretch of text that it covers."""
    return F.transform(in_blocks(spans), lambda block: F.struct(
        F.array_min(F.transform(block, lambda x: x["start"])).alias("start"),
        F.array_max(F.transform(block, lambda x: x["end"])).alias("end"), block.alias("finds")))


def overlaps(x: Column, blocks: Column) -> Column:
    """Whether ``x`` shares a character with a find of ``blocks``, made by ``searchable``."""
    meets = lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])
    return F.exists(blocks, lambda block: F.coalesce(meets(block), F.lit(False)) & F.exists(block["finds"], meets))


def tree_value(node, values: Column) -> Column:
    """A decision tree as nested conditions over an array of numbers."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(values[split.featureIndex()] <= float(split.threshold()), tree_value(node.leftChild(), values))
            .otherwise(tree_value(node.rightChild(), values)))


def margin(model: GBTClassificationModel, values: Column) -> Column:
    trees = zip(model.trees, model.treeWeights)
    return reduce(Column.__add__, (tree_value(t._call_java("rootNode"), values) * float(w) for t, w in trees))


def learn(docs: DataFrame) -> dict[str, tuple[GBTClassificationModel, float]]:
    """For each name of ``WIDE``, trees that score proposals and the least score to report.

    The trees tell proposals with an exact find from all others, both kinds weighing the same however
    often they occur. The least score is the one that ``PASSING`` of the exact finds reach. Proposals of
    equal form count together, so the trees see every one in far fewer rows. Names without exact finds to
    learn from are left out.
    """
    judged = F.concat(*(bound(searchable(F.col(EXACT[name])), lambda exact: F.transform(proposals(name), lambda x: F.struct(
        F.lit(name).alias("name"), overlaps(x["find"], exact).cast("int").alias("label"),
        x["values"].alias("values")))) for name in WIDE))
    rows = written(with_spans(docs.select("text")).select(F.explode(judged).alias("x")).select("x.*")
                   .groupBy("name", "label", "values").count(), "proposals")
    sizes = {(r["name"], r["label"]): r["size"]
             for r in rows.groupBy("name", "label").agg(F.sum("count").alias("size")).collect()}
    learned = {}
    for name in WIDE:
        if not (sizes.get((name, 0)) and sizes.get((name, 1))):
            continue
        mine = rows.where(F.col("name") == name)
        weight = F.col("count") * F.when(F.col("label") == 1, sizes[name, 0] / sizes[name, 1]).otherwise(1.0)
        names = [f"f{i}" for i in range(len(features(name, F.col("x"))))]
        seen = mine.select("label", weight.alias("weight"), *(F.col("values")[i].alias(n) for i, n in enumerate(names)))
        model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=5).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(seen))
        levels = (mine.where("label = 1").groupBy(margin(model, F.col("values")).alias("margin"))
                  .agg(F.sum("count").alias("size")).orderBy(F.desc("margin")).collect())
        passed = 0
        for level in levels:
            passed += level["size"]
            if passed >= PASSING * sizes[name, 1]:
                learned[name] = model, level["margin"]
                break
    return learned


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with an array of finds for each name of ``BASE`` and ``WIDE``.

    A find has ``start``, ``end`` (code points, end exclusive) and ``value``. Exact finds are all
    kept; proposals count if the trees select them and no exact find overlaps them. Null and empty
    texts have none. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop(*BASE, *WIDE)
    learned = learn(docs)
    spans = with_spans(docs)
    for name in WIDE:
        chosen = F.array().cast(FOUND)
        if name in learned:
            model, least = learned[name]
            chosen = bound(searchable(F.concat(*BASE)), lambda exact: F.transform(
                F.filter(proposals(name), lambda x: ~overlaps(x["find"], exact) & (margin(model, x["values"]) >= least)),
                lambda x: x["find"]))
        spans = spans.withColumn(name, chosen)
    # A number inside a reported address is part of it.
    return spans.withColumn("number", bound(searchable(F.col("address")), lambda addresses: F.filter(
        "number", lambda x: ~overlaps(x, addresses))))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in brackets."""
    found_in = personal_data(docs)
    places = lambda name: F.transform(name, lambda x: F.struct(x["start"], x["end"], F.lit(name).alias("kind")))
    spans = F.array_sort(F.concat(*map(places, (*BASE, *WIDE))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring("text", s["at"] + 1, x["start"] - s["at"]),
                                               F.lit("["), x["kind"], F.lit("]"))).otherwise(s["out"]).alias("out"))
    text = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    return found_in.withColumn("text", F.when(F.size(spans) > 0, text).otherwise(F.col("text"))).select(*docs.columns)


def span_list(*names: str) -> Column:
    """Finds as ``kind:start:end``, by kind as named, then by place."""
    places = lambda name: F.transform(name, lambda x: F.concat_ws(":", F.lit(name), x["start"], x["end"]))
    return F.array_join(F.concat(*map(places, names)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    spans = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return spans.select("doc_id", *(F.size(n).cast("long").alias(f"n_{n}") for n in BASE),
                        F.sha2(span_list(*BASE), 256).alias("base_sha256"), span_list(*BASE, *WIDE).alias("spans"))
