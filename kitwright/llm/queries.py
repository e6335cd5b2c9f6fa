"""Queries that apply each corpus operator, with production settings, to a full table in a data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright.distributed.scratch import lean_scratch, materialize
from kitwright.llm import (
    extraction,
    language,
    lines,
    merkle,
    mixing,
    repeats,
    search,
    sharding,
    simhash,
    tokens,
)
from kitwright.llm.alignment import Alignment
from kitwright.llm.fingerprints import compare_versions, diff_texts
from kitwright.llm.frames import freeing_shuffles, hint_shuffle_join, with_struct_fields
from kitwright.llm.neighbours import with_next_text
from kitwright.llm.similar_vectors import group_similar_vectors
from kitwright.llm.tasks import map_in_batches, text_bytes
from kitwright.llm.tokenizer_pair import TokenizerPair
from kitwright.llm.topics import fit_term_vectoriser, with_topics

DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NUM_SHARDS = 16
NEIGHBOURS = 10
QUERY_EVERY = 100
VECTOR_SCALE = 1024

# Sample half of all tokens, downweighting large sources, languages and topics in favour of small ones.
MIX_BUDGET_SHARE = 0.5
MIX_TARGETS = dict.fromkeys(["source", "lang", "topic"], mixing.TemperedShares(0.7))


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return tokens.round_trip(
        read_table(spark, data_dir), tokens.Vocabulary.load(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a score, training on 75% of them and flagging the rest as held out."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_language(
        docs, language.learn_prototypes(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        F.ifnull(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    groups = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, reporting the original and removed lines per document."""
    return with_length(lines.remove_boilerplate(read_table(spark, data_dir)))


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, partitioned by language, source and size.

    Identical texts are always assigned to the same shard.
    """
    text = F.ifnull("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    metadata = read_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.log(size).alias("log_size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        metadata,
        ["lang", "source", "log_size"],
        "size",
        shards=NUM_SHARDS,
        group="text_hash",
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th vector, quantizing vectors in steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", search.quantize(F.col("embedding"), VECTOR_SCALE)
    )
    return search.find_nearest_neighbours(
        vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS
    )


def compute_repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    size = F.zeroifnull(F.octet_length("text")).cast("long")
    with freeing_shuffles(spark):
        deduplicated = repeats.remove_repeated_substrings(
            read_table(spark, data_dir).select("doc_id", "text", size.alias("n_bytes"))
        )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def get_neighbouring_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document's text with the next document's text in descending id order."""
    with freeing_shuffles(spark):
        return with_next_text(read_table(spark, data_dir))


def compute_version_similarities(versions: DataFrame) -> DataFrame:
    """Compute each document's fingerprint and its similarity to the ``edited`` and ``next_text`` fingerprints."""
    text = F.col("text")
    next_text = F.col("next_text")
    return compare_versions(versions, "text", "edited").select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("old_fingerprint").alias("fingerprint"),
        F.col("new_fingerprint").alias("edited_fingerprint"),
        F.col("likeness").alias("near_edited"),
        diff_texts(text, next_text)["likeness"].alias("near_next"),
        F.col("removed").alias("removed_paragraphs"),
        F.col("added").alias("added_paragraphs"),
        "cells",
    )


def sample_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's topic, token count, probability and selection flag, plus target and achieved shares."""
    return with_mixture_sample(
        read_table(spark, data_dir), ["doc_id", "source", "lang"]
    )


def extract_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, dropping menus, adverts, comments and other boilerplate."""
    extracted = extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), extraction.starter_extractor()
    )
    return with_length(extracted.select("page_id", "url", "text"))


def compute_alignment_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by their corpus-wide frequency."""
    alignment = Alignment(read_table(spark, data_dir), TokenizerPair.load())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = (
        alignment.written_groups()
        .withColumn("groups_sha256", digest)
        .drop("groups", "doc_id")
    )
    scored = alignment.link_scores().join(hint_shuffle_join(groups), "row_no")
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def find_similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95), its component's smallest id and whether it is kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def compute_proof_digests(docs: DataFrame) -> DataFrame:
    """Return each document's Merkle leaf, roots and proof digest, and whether its ``received_text`` verifies."""
    results = merkle.verify_against_manifest(
        docs, DOCUMENT_FIELDS, {"text": "received_text"}
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    proof_sha256 = F.sha2(siblings, 256).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the text length in code points."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def with_mixture_sample(
    docs: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_columns`` with ``n_tokens``, a learned ``topic`` and the production mix's sample columns."""
    vectorise = fit_term_vectoriser(docs)
    vocabulary = tokens.Vocabulary.load()
    feature_names = ["n_tokens", "term_vector"]

    # Compute both features in one UDF; separate UDFs would each need their own Python worker in every task.
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [tokens.count_tokens_batch(texts, vocabulary), vectorise(texts)],
            feature_names,
        )

    features = map_in_batches(
        docs.sparkSession,
        text_bytes("text"),
        compute_features,
        "n_tokens long, term_vector binary",
    )
    with_features = with_struct_fields(docs, features, feature_names)
    with lean_scratch():
        materialized = materialize(
            with_features.select(
                *passthrough_columns,
                *feature_names,
                F.xxhash64("text").alias("text_key"),
            )
        )
    calibrated = mixing.calibrate(
        with_topics(materialized),
        MIX_TARGETS,
        "n_tokens",
        MIX_BUDGET_SHARE,
        text="text_key",
    )
    return calibrated.drop("term_vector", "text_key")
