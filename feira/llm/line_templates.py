"""Drop lines that many documents share, also where some of their fields vary.

Lines are equal if they differ only in numbers, provided that enough other words are in them. Each line
that recurs is a template of its own. Different lines are filed in a tree by their number of tokens and
their leading tokens; the lines of a node give it a template, which has at each position the word that at
least half of them have, or a variable field that any token fits. Lines that don't follow the template go
on to deeper nodes, so a node's majority hides no other template. Lines that follow a recurring template
stay in the first document that has them and are dropped from the others.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.texts import free_name
from feira.plans.workspace import stored, work_dir

LEADING = 3
MIN_DOCUMENTS = 5
#: Share of a template's fixed words that a line must have to follow it.
SIMILARITY = 0.8
#: Fixed words that lines which differ must have in common: so many, and such a share of all tokens, where
#: only numbers differ and where words do.
WORDS = 4
BESIDE_NUMBERS = 0.5
BESIDE_WORDS = 0.7
NUMBER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Tasks that share the lines of one node, so that a line in a third of all documents holds nothing up.
SHARES = 32
#: Size of the table of marks that keeps most lines without a shared leaf from being shuffled.
SLOTS = 1 << 18


def _with_known(lines: DataFrame, known: DataFrame, key: str, *own: str, how: str = "inner") -> DataFrame:
    """Join lines with what is known of their key; the lines of one key are spread over several tasks by their own columns."""
    share = F.pmod(F.xxhash64(*own), F.lit(SHARES)).cast("int")
    spread = known.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return lines.withColumn("share", share).join(spread, [key, "share"], how).drop("share")


def _templates(forms: DataFrame, least: int) -> DataFrame:
    """The template that each form follows, if any: columns form and template. forms: form, node, tokens and lines, how many have them.

    least: the lines that a node must have to be looked at.

    A node is divided where its most frequent token is in just under half of the forms, so the depth
    grows with the logarithm of their number.
    """
    found = []
    while True:
        places = forms.select("node", "lines", F.posexplode("tokens").alias("at", "token")).groupBy("node", "at", "token").agg(F.count("*").alias("count"), F.sum("lines").alias("lines"))
        tops = places.groupBy("node", "at").agg(F.max_by("token", F.struct("count", "token")).alias("token"), F.max("count").alias("n"), F.sum("count").alias("all"), F.sum("lines").alias("lines")).where((F.col("all") > 1) & (F.col("lines") >= least)).drop("lines")
        fixed = F.when((F.col("n") * 2 >= F.col("all")) & ~F.col("token").rlike("[0-9]|^<[*]>$"), F.col("token"))
        under = F.col("n") * 2 < F.col("all")
        nodes = tops.groupBy("node").agg(
            F.array_sort(F.collect_list(F.struct("at", fixed.alias("token")))).getField("token").alias("template"),
            F.max_by("at", F.when(F.col("n") < F.col("all"), F.struct(under.alias("under"), F.when(under, F.col("n")).otherwise(-F.col("n")).alias("n"), "at"))).alias("divided"),
        )
        nodes = nodes.withColumn("words", F.size(F.array_compact("template")))
        same = F.size(F.filter(F.zip_with("tokens", "template", lambda a, b: a == b), lambda x: x))
        follows = (F.col("words") >= WORDS) & (F.col("words") >= BESIDE_WORDS * F.size("tokens")) & (same >= SIMILARITY * F.col("words"))
        deeper = F.xxhash64("node", "divided", F.get("tokens", F.col("divided")))
        judged = _with_known(forms, nodes, "node", "form").withColumn("follows", follows).where("follows or divided is not null")
        judged = stored(judged.select("form", "lines", "follows", F.when(F.col("follows"), F.col("node")).otherwise(deeper).alias("node"), F.when(~F.col("follows"), F.col("tokens")).alias("tokens")))
        found.append(judged.where("follows").select("form", F.col("node").alias("template")))
        forms = judged.where("not follows").select("form", "node", "tokens", "lines")
        if forms.isEmpty():
            return reduce(DataFrame.unionAll, found)


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop: doc_id, text_hash and the line's number from 0. Rows without an id have none."""
    count = lambda column, part: (F.length(column) - F.length(F.replace(F.col(column), F.lit(part), F.lit("")))) / len(part)
    number = F.when(F.col("words").rlike("[0-9]"), F.regexp_replace("words", NUMBER, "<*>")).otherwise(F.col("words"))
    lines = (
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
        .withColumn("words", F.trim(F.regexp_replace("words", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")))
        .where("words <> ''")
        .withColumn("masked", number)
        .withColumn("size", count("words", " ") + 1)
        .withColumn("fixed", F.col("size") - count("masked", "<*>"))
        .withColumn("words", F.when((F.col("fixed") >= WORDS) & (F.col("fixed") >= BESIDE_NUMBERS * F.col("size")), F.col("masked")).otherwise(F.col("words")))
        .select("doc_id", "text_hash", "line", F.xxhash64("size", F.substring_index("words", " ", LEADING)).alias("leaf"), "words")
    )
    # Parsing costs most of the time, so its result is kept as Parquet, whose columns compress well.
    folder = work_dir(docs.sparkSession, "lines", uuid.uuid4().hex)
    lines.write.parquet(folder)
    lines = docs.sparkSession.read.schema(lines.schema).parquet(folder)
    shared = stored(lines.select("leaf", "doc_id").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"))
    slot = F.pmod("leaf", F.lit(SLOTS)).cast("int")
    marks = bytearray(SLOTS)
    for r in shared.select(slot).distinct().collect():
        marks[r[0]] = 1
    likely = lines.where(F.substring(F.lit(bytes(marks)), slot + 1, F.lit(1)) == F.lit(b"\x01"))
    filed = stored(_with_known(likely, shared, "leaf", "doc_id", "line").withColumn("form", F.xxhash64("leaf", "words")))
    forms = filed.groupBy("form", "leaf", "words").agg(F.count("*").alias("lines")).select("form", F.col("leaf").alias("node"), F.split("words", " ").alias("tokens"), "lines")
    following = _with_known(filed.select("form", "doc_id", "text_hash", "line"), _templates(forms, min_documents), "form", "doc_id", "line", how="left")
    following = following.select(F.coalesce("template", "form").alias("template"), "doc_id", "text_hash", "line")
    recurring = following.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_documents)
    return _with_known(following, recurring, "template", "doc_id", "line").where("doc_id <> first").select("doc_id", "text_hash", "line")


def without_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", dropped: str | None = None, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with recurring lines cut from their texts, all other columns as they are.

    dropped: a column to append with the number of lines cut. Null texts stay null, and a text of
    which nothing is left becomes empty. Repeated rows are one document.
    """
    own, key, gone = (free_name(docs, n) for n in ("text_hash", "dropped_of", "dropped_lines"))
    lines = recurring_lines(docs, doc_id, text, min_documents).groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(own)).agg(F.collect_set("line").alias(gone))
    joined = docs.join(lines, (F.col(doc_id) == F.col(key)) & (F.xxhash64(text) == F.col(own)), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(F.col(gone), i)), "\n")
    result = joined.withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(kept))
    if dropped:
        result = result.withColumn(dropped, F.greatest(F.size(gone), F.lit(0)))
    return result.drop(own, key, gone)
