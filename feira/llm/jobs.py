"""One job per operator over a folder of corpus tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import decontaminate, language_model, lexical_search, licenses, line_templates, minhash, packing, quality, repeats, simhash, token_output, url_filter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside 13-word passages of benchmark items, the items, and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_matches(docs, _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text statistics, quality and toxicity by the trained classifier, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_from_labels(docs, _table(spark, folder, "labels"))
    return quality.judge(docs, model, keep=["doc_id"])


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, the 2048-token training sequence it is packed into and its place there."""
    return packing.packed_documents(_table(spark, folder, "documents").select("doc_id", "text"))


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids with segment ends and positions."""
    return token_output.packed_matrices(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint in hexadecimal digits and the group of near duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a pair model trained on six sevenths of them, beside a word-frequency baseline."""
    docs = _table(spark, folder, "documents")
    return language_model.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


#: Rules for page addresses: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its host and path, the rule that holds for them, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones, and how many were dropped."""
    return line_templates.without_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"), dropped="n_dropped")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences whose texts or notices it is or holds."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats earlier passages of 100 bytes, and the digest of what is left."""
    return repeats.without_repeats(_table(spark, folder, "documents")).drop("kept")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the 50 documents that share the most telling terms with it."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of documents that it is linked to by 85 percent of common shingles, and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))
