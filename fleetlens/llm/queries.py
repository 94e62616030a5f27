"""Every operator of this package, applied to the tables of a corpus folder.

Each function takes a session and a folder with ``documents``, ``benchmark``, ``pages``,
``labels`` and ``embeddings`` as Parquet, reads whole tables, and returns one row per document,
piece, page or component with digests of what the operator made, for comparison between runs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.alignment import link_figures
from fleetlens.llm.decontaminate import benchmark_passages
from fleetlens.llm.exact_copies import exact_copies, squeezed
from fleetlens.llm.licenses import license_notices
from fleetlens.llm.packing import pack_texts
from fleetlens.llm.pseudonyms import with_pseudonyms
from fleetlens.llm.repeated_bytes import without_repeated_bytes
from fleetlens.llm.repeated_lines import without_repeated_lines
from fleetlens.llm.simhash import near_copies
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import tokenizer_file
from fleetlens.llm.toxicity import learn_grammar, score_toxicity
from fleetlens.llm.warc import read_records, write_archives
from fleetlens.llm.whitening import whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, _table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s.past_last - s["first"])
    out = found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
    return out.withColumn("contaminated", F.col("n_hit") > 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    found = pack_texts(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048, ids=F.crc32("ids"))
    return found.withColumnRenamed("ids", "ids_crc32")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id linked to it."""
    found = near_copies(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fourth of the ids is held out from learning."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, learn_grammar(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays, the number of copies and the text's digest."""
    found = exact_copies(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.sha2(squeezed("text"), 256).alias("text_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    found = read_records(*write_archives(_table(spark, root, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_line_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and where these stood."""
    found = without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", F.size("removed_spans").alias("n_spans"), "removed_spans")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to coded files and read back from them."""
    docs = _table(spark, root, "documents")
    found = read_token_files(*write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for personal numbers, dates and addresses.

    The key is the session's ``fleetlens.pseudonym.key``; results agree between runs that
    share it. Without one, a new random key is used and forgotten.
    """
    key = spark.conf.get("fleetlens.pseudonym.key", None) or secrets.token_hex(32)
    return with_pseudonyms(_table(spark, root, "documents").select("doc_id", "text"), key)


def repeated_byte_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in 400-byte strings that occur elsewhere too."""
    found = without_repeated_bytes(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, against the whole corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = link_figures(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences and rights notices in every document, with the places of three common phrases."""
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = license_notices(_table(spark, root, "documents").select("doc_id", "text"), phrases)
    starts = F.transform("phrase_places", lambda p: p["first"])
    base = F.transform("phrase_places", lambda p: p.label)
    labels = F.concat(base, F.transform("notices", lambda p: p.label))
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"), F.col("license_score").alias("score"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of all, one row per component."""
    found = whiten(_table(spark, root, "embeddings").select("vec_id", "embedding"), components=32).where("whitened IS NOT NULL")
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    out = found.select("vec_id", "n", "deviation", "identity_error", parts)
    return out.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
