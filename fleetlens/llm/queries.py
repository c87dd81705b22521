"""Corpus jobs over the tables of one snapshot folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import alignment, language, lattice, minhash, mixing, phrases, quality, ranking, sharding, simhash, urls, warc
from fleetlens.session import run_dir
from fleetlens.sources.literals import rows_frame
from fleetlens.sources.tables import read_table


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def hilbert_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 40 shards along a Hilbert curve through source, language and length."""
    docs = read_table(spark, root, "documents")
    x = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", 40)
    return x.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
        "n_chars",
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that each source's words come near its target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "quota", "passes", "cut", "extra")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and name each one's group of near copies."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Find benchmark passages of ten words in all documents."""
    index = phrases.build_index(read_table(spark, root, "documents"))
    found = phrases.search(index, read_table(spark, root, "benchmark"))
    x = phrases.overlap_report(index, found)
    return x.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_resample(spark: SparkSession, root: str) -> DataFrame:
    """Weigh all documents by likeness to good text and keep the good share."""
    return quality.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def _id_hash(parts: int) -> Column:
    """A number from 0 to ``parts - 1`` drawn from the document's id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, learning from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = language.fit(docs, _id_hash(3) != 1)
    return language.identify(docs, model).select("doc_id", (_id_hash(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def lattice_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a subword model learned from nine tenths of them."""
    held_out = _id_hash(10) == 0
    x = lattice.score_texts(read_table(spark, root, "documents"), ~held_out)
    return x.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block all pages by host and path rules, redirects and canonical links."""
    pages = read_table(spark, root, "pages")
    rules = rows_frame(spark, RULES, "rule_host string, rule_path string, verdict string")
    return urls.judge(pages, rules, urls.declared_links(pages))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and read the archives back."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    x = warc.read_records(spark, path)
    number = r"<urn:page:(-?\d+)>"
    return x.select(
        F.regexp_extract("record", number, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
        "intact",
    )


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece vocabulary in all documents."""
    return alignment.align(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that have 85% of their five-word shingles in common."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Find the 50 documents that fit each benchmark item best."""
    return ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
