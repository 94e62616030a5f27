"""A corpus of documents, cleaned and packed for training, in five stages.

Each stage takes the documents that the one before kept, written as Parquet in the shared
folder, and the folder with the corpus's other tables. All but the last return documents.
Each row is judged by itself, also where ids are NULL or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontaminate import benchmark_passages
from fleetlens.llm.exact_copies import exact_copies
from fleetlens.llm.packing import pack_texts
from fleetlens.llm.simhash import near_copies
from fleetlens.llm.tables import shared_folder, stored, without
from fleetlens.llm.tokens import tokenizer_file
from fleetlens.llm.toxicity import learn_grammar, score_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """(text, _row) of every document, with its other columns in the struct ``_row``."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``_row``, written so that it stays the same.

    ``_key`` orders rows by document id, NULL last, and equal ids by that number.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    return numbered.withColumn("_key", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels of the corpus, is below 0.3."""
    grammar = learn_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(score_toxicity(_packed(docs), grammar).where("toxicity < 0.3"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    keyed = _keyed(docs)
    copies = exact_copies(keyed.select("_key", "text"), id_col="_key").where("NOT kept")
    return without(keyed, copies.select("_key._row"), "_row").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints at most three bits apart."""
    keyed = _keyed(docs)
    groups = near_copies(keyed, id_col="_key", shingle_words=3, max_bits=3)
    return without(keyed, groups.where("component_id._row != _key._row").select("_key._row"), "_row").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    found = benchmark_passages(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(found.where("size(hit_spans) = 0"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents with their places in sequences of 2048 tokens."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed token pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
