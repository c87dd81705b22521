"""From raw documents to shards of a training mix, in five stages.

Every stage takes ``(spark, docs, sf_dir)``; ``docs`` has the columns of ``documents`` and may have
others, which are dropped. All stages but the last return those columns. ``sf_dir`` is the folder
of the snapshot tables, which has the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import mixing, phrases, quality, sharding, simhash
from fleetlens.llm.queries import word_count
from fleetlens.llm.staging import stage
from fleetlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def named_rows(docs: DataFrame) -> DataFrame:
    """The columns of ``documents`` and ``row``, which names each row by its id and its content.

    Decisions are joined back on this name, so rows without an id, and different texts that share
    one, each meet their own. Names sort by id, rows without one last; only rows that are equal in
    every column share a name.
    """
    content = F.xxhash64("text", "lang", "source", "n_chars").alias("content")
    return docs.select(*COLUMNS, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), content).alias("row"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like text labelled as good. Texts under four bytes go too."""
    return quality.classify(docs.select(COLUMNS), read_table(spark, sf_dir, "labels"), COLUMNS).where("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose SimHash differs in three bits or fewer.

    A row that occurs twice is kept once.
    """
    docs = named_rows(docs)
    copies = simhash.near_duplicates(docs, "row").where("row <> component_id").select("row").distinct()
    return docs.join(copies, "row", "left_anti").dropDuplicates(["row"]).select(COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    docs = named_rows(docs)
    index = phrases.build_index(docs, "row")
    report = phrases.overlap_report(index, phrases.search(index, read_table(spark, sf_dir, "benchmark")), "row")
    return docs.join(report.where("n_hit > 0").select("row").distinct(), "row", "left_anti").select(COLUMNS)


def _words(text: Column, start: Column, count: Column) -> Column:
    """``count`` words from word ``start`` (from 0) on, round to the beginning, with the space behind them."""
    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # white space before the first word is a piece of its own
    words = F.filter(words, lambda w: F.trim(F.translate(w, "\t\n\x0b\f\r", "     ")) != "")
    rest = F.greatest(F.lit(0), start + count - F.size(words)).cast("int")
    return F.concat(F.array_join(F.slice(words, start.cast("int") + 1, count.cast("int")), ""), F.array_join(F.slice(words, F.lit(1), rest), ""))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights.

    A document is repeated as often as the mix takes it; where the mix takes a part, the text is
    cut to it and ``n_chars`` follows.
    """
    docs = named_rows(docs)
    mix = mixing.mix(docs.select(F.col("row").alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    mix = mix.select(F.col("doc_id").alias("row"), "passes", "extra", "cut", "size")
    copies = F.col("passes") + (F.col("extra") > 0).cast("int")
    # the mix decides on every row, so of equal rows one is joined with all their decisions
    taken = docs.dropDuplicates(["row"]).join(mix.where(copies > 0), "row").withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    part = (F.col("copy") > F.col("passes")) & (F.col("extra") < F.col("size"))
    taken = taken.withColumn("text", F.when(part, _words(F.col("text"), F.col("cut"), F.col("extra"))).otherwise(F.col("text")))
    return taken.withColumn("n_chars", F.when(part, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` (0 to 39) and ``slot`` along a Hilbert curve through source, language and length."""
    return sharding.hilbert_shards(docs.select(COLUMNS), ["source", "lang", "n_chars"], "doc_id", 40)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
