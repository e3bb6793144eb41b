"""Ranked search for the documents that share the most telling terms with each of many texts.

Terms are dealt to owners by how common they are. The texts travel in bundles from owner to owner, the rarest
terms first, and carry the scores of the documents found so far; each owner adds what its own terms give. Where
the terms still to come can't lift a document to the last place of the ranking any more, it is left behind, so the
common terms, which are in most documents, meet short lists. Documents lie in shards, and a bundle visits each of them apart,
so no task holds more than a bundle's scores for one shard.

All scores are whole numbers, so the result doesn't depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from feira.llm.texts import ALPHANUMERIC, LOWER, Words, map_texts, text_bytes
from feira.plans.workspace import stored

TOP = 50
#: A term belongs to the first owner whose share of all documents is larger than its own.
OWNERS = (1 / 256, 1 / 32, 2.0)
SHARD = 4096
BUNDLE = 256
#: Size of the table that tells, by a part of a term's hash, whether and by whom it is owned.
SLOTS = 1 << 20
#: No term gives a document more than its weight times this, however often it occurs.
MOST = 1_000_000
LONGS = ArrayType(LongType())


def _terms(batch: pa.RecordBatch, wanted: np.ndarray | None) -> list:
    """For each text: how many terms it has, its distinct terms (of the wanted slots) as hashes, and how often each occurs."""
    data, offsets = text_bytes(batch.column("text"))
    words = Words(LOWER[data], offsets, ALPHANUMERIC)
    terms, texts = words.hashes(), np.repeat(np.arange(len(offsets) - 1), words.counts)
    if wanted is not None:
        some = wanted[_slot(terms)]
        terms, texts = terms[some], texts[some]
    order = np.lexsort((terms, texts))
    terms, texts = terms[order], texts[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1]))) if len(terms) else np.zeros(0, np.int64)
    often = np.diff(np.append(first, len(terms))).astype(np.int32)
    cuts = pa.array(np.searchsorted(texts[first], np.arange(len(offsets))).astype(np.int32))
    lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (terms[first].view(np.int64), often)]
    return [pa.array(words.counts.astype(np.int64)), *lists]


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) & np.uint64(SLOTS - 1)).astype(np.int64)


TERM_FIELDS = [StructField("n", LongType()), StructField("terms", LONGS), StructField("often", ArrayType(IntegerType()))]
CARRIED = "bundle int, shard long, query long, terms array<long>, weights array<long>, docs array<long>, scores array<long>, floor long"


def _slot_table(terms: DataFrame, value: str) -> np.ndarray:
    """The largest value of the terms in each slot, 0 where there are none; at most one row for each slot comes to the driver."""
    found = terms.groupBy(F.col("term").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.max(value)).toArrow()
    table = np.zeros(SLOTS, np.int8)
    table[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return table


def _owned(docs: DataFrame, owners: np.ndarray, owner: int, mean_length: tuple[int, int], shards: int, bundles: int) -> DataFrame:
    """The documents' terms that an owner has, with what a term gives for each point of its weight."""
    documents, length = mean_length

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            terms, often = (batch.column(c).flatten().to_numpy() for c in ("terms", "often"))
            of = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            own = owners[_slot(terms)] == owner
            terms, often, of = terms[own], often[own].astype(np.int64), of[own]
            norm = 50 + 50 * batch.column("n").to_numpy() * documents // length
            gives = 1000_000_000 * often // (1000 * often + 20 * norm[of])
            cuts = pa.array(np.searchsorted(of, np.arange(len(batch) + 1)).astype(np.int32))
            made = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (terms, gives)]
            out = pa.record_batch([batch.column("row"), batch.column("doc_id"), *made], ["row", "doc_id", "terms", "gives"])
            yield out.filter(pa.array(np.diff(cuts) > 0))

    parts = docs.mapInArrow(select, "row long, doc_id long, terms array<long>, gives array<long>")
    return parts.select("*", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"))


def _visit(owners: np.ndarray, owner: int, top: int):
    """The stage of one owner: adds its terms' contributions to the scores that a bundle carries for a shard."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundle):
            return bundle
        bundle, postings = bundle.combine_chunks(), postings.combine_chunks()
        flat = lambda table, name: table.column(name).combine_chunks().flatten().to_numpy()
        sizes = lambda table, name: table.column(name).combine_chunks().value_lengths().to_numpy()
        # A carried document is two numbers: its id, by which equal scores are ordered, and its row.
        carried = flat(bundle, "docs").reshape(-1, 2)
        here = np.stack([postings.column(c).to_numpy() for c in ("doc_id", "row")], 1)
        docs, place = np.unique(np.concatenate([carried, here]), axis=0, return_inverse=True)
        scores = np.zeros((len(bundle), len(docs)), np.int64)
        scores[np.repeat(np.arange(len(bundle)), sizes(bundle, "scores")), place[: len(carried)]] = flat(bundle, "scores")

        asked, weights = flat(bundle, "terms"), flat(bundle, "weights")
        query = np.repeat(np.arange(len(bundle)), sizes(bundle, "terms"))
        order = np.argsort(asked, kind="stable")
        terms, first = np.unique(asked[order], return_index=True)
        ends = np.append(first[1:], len(asked))
        held, gives = flat(postings, "terms"), flat(postings, "gives")
        at = np.repeat(place[len(carried) :], sizes(postings, "terms"))
        by_term = np.argsort(held, kind="stable")
        low, high = (np.searchsorted(held[by_term], terms, side) for side in ("left", "right"))
        for k in np.flatnonzero(high > low).tolist():
            some, own = by_term[low[k] : high[k]], order[first[k] : ends[k]]
            scores[query[own][:, None], at[some]] += weights[own][:, None] * gives[some]

        later = np.zeros(len(bundle), np.int64)
        np.add.at(later, query, weights * MOST * (owners[_slot(asked)] > owner))
        floor = np.partition(scores, -top, axis=1)[:, -top] if len(docs) >= top else np.zeros(len(bundle), np.int64)
        keep = (scores > 0) & (scores + later[:, None] >= floor[:, None])
        which, doc = np.nonzero(keep)
        cuts = np.searchsorted(which, np.arange(len(bundle) + 1)).astype(np.int32)
        columns = {n: bundle.column(n) for n in bundle.column_names}
        columns["docs"] = pa.ListArray.from_arrays(pa.array(2 * cuts), pa.array(docs[doc].ravel()))
        columns["scores"] = pa.ListArray.from_arrays(pa.array(cuts), pa.array(scores[which, doc]))
        columns["floor"] = pa.array(floor)
        return pa.table(columns)

    return add


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", top: int = TOP) -> DataFrame:
    """The top documents for each query text: query_id, rank (from 1), doc_id and score (above 0).

    A term is a run of ASCII letters, digits and characters beyond ASCII, without regard to the case of A-Z.
    A rare term weighs more, a repeated one adds less each time, and longer documents need more of them.
    Equal scores are ranked by doc_id.

    Null and empty texts have no terms; as queries they find nothing. Documents without an id take no part.
    Rows that repeat an id are ranked on their own, and so are queries that do. Texts of any length are taken
    whole. An empty table gives an empty result.
    """
    asked = map_texts(queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")), "text", TERM_FIELDS, lambda b: _terms(b, None), ["query_id"])
    asked = stored(asked.where("n > 0")).withColumn("query", F.monotonically_increasing_id())
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    marks = _slot_table(wanted.withColumn("one", F.lit(1)), "one") > 0

    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(map_texts(known, "text", TERM_FIELDS, lambda b: _terms(b, marks), ["doc_id"]).where("n > 0")).withColumn("row", F.monotonically_increasing_id())
    documents, length = (x or 0 for x in found.agg(F.count("*"), F.sum("n")).first())
    shards, bundles = 1 + documents // SHARD, 1 + asked.count() // BUNDLE

    frequent = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    owner = F.lit(len(OWNERS))
    for k, share in reversed(list(enumerate(OWNERS, 1))):
        owner = F.when(F.col("df") < share * documents, k).otherwise(owner)
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = stored(frequent.join(wanted, "term").select("term", weight.alias("weight"), owner.alias("owner")))
    owners = _slot_table(weighed, "owner")

    bundle = (
        asked.select("query", F.explode("terms").alias("term")).join(weighed, "term")
        .groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("own"))
        .select(F.pmod(F.xxhash64("query"), F.lit(bundles)).cast("int").alias("bundle"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                "query", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights"),
                F.array().cast("array<long>").alias("docs"), F.array().cast("array<long>").alias("scores"), F.lit(0).cast("long").alias("floor"))
    )
    for k in range(1, len(OWNERS) + 1):
        postings = _owned(found, owners, k, (documents, length), shards, bundles)
        bundle = bundle.groupBy("bundle", "shard").cogroup(postings.groupBy("bundle", "shard")).applyInArrow(_visit(owners, k, top), CARRIED)

    # One shard's last place is a bound for all: at least so many documents score as high.
    ends = stored(bundle.select("query", "docs", "scores", "floor"))
    ends = ends.drop("floor").join(ends.groupBy("query").agg(F.max("floor").alias("floor")), "query")
    each = ends.select("query", "floor", "docs", F.posexplode("scores").alias("at", "score")).where("score >= floor")
    each = each.select("query", "score", F.get("docs", 2 * F.col("at")).alias("doc_id"), F.get("docs", 2 * F.col("at") + 1).alias("row"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "row"))
    best = each.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(asked.select("query", "query_id"), "query").select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")
