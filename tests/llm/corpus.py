"""Small test corpora. All texts are synthetic, including the malformed and very long ones."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id id_key text_key data body cell draw serial unit group value site line position start end first leader "
    "removed spans count vector is_query axis_0 copies anchor tokens weight"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "re", "sa", "ti", "vo", "é", "zü"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a DataFrame from tuples of (doc_id, text), optionally followed by language and source."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    duplicate_row = (5, generate_text(5, 80), "aa", "site-1")
    return [
        (0, None, "aa", "site-0"),
        (1, "", "bb", None),
        (2, " \t\r\n\n", None, ""),
        (3, generate_text(3, 200_000), "aa", "site-1"),
        (None, generate_text(4, 60), "bb", "site-2"),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (5, generate_text(6, 80), "bb", "site-0"),
        (-(2**63), "Ünï\0cödé 漢字 🙂 İ\x1c'S", "aa", "site-2"),
        (2**63 - 1, "x", "aa", "site-2"),
    ]


def with_conflicting_columns(df, *output_cols):
    """Add string columns that collide with internal and output names, plus one whose name needs quoting."""
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *output_cols, "a.b c")
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def preserves_input_columns(rows, *output_cols):
    return all(
        row[name] == "mine"
        for row in rows
        for name in {*INTERNAL_COLUMN_NAMES, "a.b c"} - set(output_cols)
    )


def write_input_folder(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def query_duckdb(sql, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()
