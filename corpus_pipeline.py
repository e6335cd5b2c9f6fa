"""Corpus pipeline from raw documents to token ids: language ID, boilerplate removal, near-dedup, mixing, tokenization.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or call ``run``.

Every stage processes texts without truncation, ignores extra columns, allows null and duplicate ids, and returns no
rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitwright import build_session
from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    release,
    scratch_scope,
)
from kitwright.llm import language, lines, simhash, tokens
from kitwright.llm.queries import read_table, with_mixture_sample, with_length

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill missing labels with the prediction.

    Null texts and texts without letters are dropped. Ties resolve to the language that sorts first, and duplicate rows
    get the same result. Raises ValueError if the corpus has no labelled text containing letters.
    """
    identified_df = language.filter_by_language_score(
        docs, language.learn_prototypes(docs)
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents left blank as a result.

    Full-article reprints do not increase the source count, so the next stage can keep one copy, however short. Null
    sources and duplicate rows do not increase it either. Null and blank texts pass through unchanged.
    """
    cleaned_df = lines.remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), reprints=lines.ReprintCriteria()
    )
    is_all_boilerplate = (F.col("n_lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    return with_length(cleaned_df.filter(~is_all_boilerplate)).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4).

    Exact duplicate rows are also deduplicated. Null, empty and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target proportions of sources, languages and learned topics.

    A null source or language is its own category, and a null text has no tokens. Duplicate rows are either all sampled
    or all dropped. Conflicting targets are approximated, with a warning.
    """
    return (
        with_mixture_sample(docs, DOCUMENT_COLUMNS)
        .filter("selected")
        .select(DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the original text.

    Null and empty texts produce no ids. Duplicate rows are preserved.
    """
    return tokens.round_trip(docs, tokens.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.ifnull("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", draw_mixture),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as input to the next."""
    docs, previous_dfs = read_table(spark, sf_dir), []
    with lean_scratch():
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            release(*previous_dfs)
            previous_dfs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("kitwright-corpus"), args.data_dir).write.parquet(
            args.output_dir
        )


if __name__ == "__main__":
    main()
