"""The text operators applied to a folder of tables with production settings.

Each function takes the session and the folder and returns one row per document
(or conversation). Texts are large, so results carry counts and digests of what
the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import (
    byte_bpe,
    chat_format,
    collocations,
    contamination,
    conversation_trie,
    languages,
    licenses,
    line_dedup,
    ngram_join,
    quality_rules,
    secrets,
    substring_dedup,
    vector_copies,
)

#: The rank file used, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the quality rules on every document, with the measures behind the base rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.apply_rules(table(spark, tables, "documents").select("doc_id", "text"), measures=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def run_secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secret-like spans of every document, and how many of them one source alone holds."""
    found = secrets.scan_secrets(table(spark, tables, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        digest(F.array_join(of("assign", "access", "hex"), ",")).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
        "n_owned",
        "n_shared",
    )


def run_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages held by every document."""
    found = contamination.find_contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.find_licenses(table(spark, tables, "documents").select("doc_id", "text"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def run_byte_bpe(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again."""
    encoded = byte_bpe.encode_texts(table(spark, tables, "documents"), ranks_path())
    decoded = byte_bpe.decode_ids(encoded, ranks_path())
    return decoded.select(
        "doc_id", "n_tokens", digest(F.col("ids")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256")
    )


def run_language_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 4 == 2
    labelled = docs.where(~held_out & docs["lang"].isNotNull())
    model = languages.fit_model(languages.fit_sample(labelled, labelled["doc_id"]))
    found = languages.label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", F.size("spans").cast("long").alias("n_spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """``turns`` formatted, and what a reader of the formatted text gets back."""
    formatted = chat_format.format_conversations(turns)
    back = formatted.select(
        "conv_id",
        "formatted",
        chat_format.parse_turns(F.col("formatted")).alias("turns"),
        chat_format.masked_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(said, "")).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        digest(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def run_substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    left = substring_dedup.drop_repeats(table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def run_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document that repeat a line elsewhere: their numbers, and the documents that keep them."""
    docs = table(spark, tables, "documents")
    repeated = line_dedup.repeated_lines(docs)
    per_doc = repeated.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_removed"),
        F.array_sort(F.collect_list("line")).alias("lines"),
        F.array_sort(F.collect_set("first_doc")).alias("kept_in"),
    )
    none = F.array().cast("array<int>")
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("lines", none).alias("lines"),
        F.coalesce("kept_in", none.cast("array<long>")).alias("kept_in"),
    )


def run_ngram_join(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near copies that every document belongs to."""
    return ngram_join.near_copies(table(spark, tables, "documents"))


def run_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.collocations(table(spark, tables, "documents"))


def trie_digests(conversations: DataFrame) -> DataFrame:
    """Figures of every node of the trie of ``conversations``, with a digest of those that end there."""
    nodes, ends = conversation_trie.conversation_trie(conversations)
    listed = nodes.join(conversation_trie.list_digests(ends), "node", "left")
    figures = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"))
    return listed.select(*figures, F.coalesce("sha256", digest(F.lit(""))).alias("ends_sha256"))


def run_vector_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Links and connected group of every embedding, and whether it is the one of its group to keep."""
    found = vector_copies.vector_copies(table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
