"""Helpers that build small tables and compare results."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitwright import Config, Warehouse
from kitwright.queries.sql import load_sql_definition
from kitwright.schemas import INPUT_SCHEMAS

CONFIG = Config(as_of=datetime(2024, 1, 31))
AT_SITE = {"location_type": 1, "location_id": 370}


def make_kit(id, **columns):
    return {
        "id": id,
        "stock_type": 3,
        "inventory_type": 3,
        "quantity_available": 1,
        **AT_SITE,
        **columns,
    }


def make_content(id, kit_id, product_id, quantity=1, **columns):
    container_fields = {
        "container_type": 2,
        "container_id": kit_id,
        "quantity_available": quantity,
    }
    return {
        "id": id,
        "product_id": product_id,
        "stock_type": 2,
        **container_fields,
        **AT_SITE,
        **columns,
    }


def make_pack(id, bin_id, product_id, quantity, **columns):
    container_fields = {
        "container_type": 1,
        "container_id": bin_id,
        "quantity_available": quantity,
    }
    return {
        "id": id,
        "product_id": product_id,
        "stock_type": 1,
        **container_fields,
        **AT_SITE,
        **columns,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is an input table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_warehouse(spark, **tables):
    return Warehouse(lambda name: make_df(spark, name, tables.get(name, [])))


def make_watchlist(spark, *pairs):
    return make_df(spark, "kit_product_number string, kit_serial_number long", pairs)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(INPUT_SCHEMAS[table], rows), path)


def write_tables(data_dir, tables):
    for name in INPUT_SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_corrupted_texts(text, fragments, count):
    """Generate `count` distinct fuzzed variants of `text` by deleting characters and inserting `fragments` at random."""
    rng, variants = random.Random(1), set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(variant) + 1)
            variant = (
                variant[:offset]
                + rng.choice(["", *fragments])
                + variant[offset + rng.choice([0, 0, 1, 2]) :]
            )
        variants.add(variant)
    return sorted(variants)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return f"{value:.9g}" if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a Counter for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def query_duckdb(data_dir, statement):
    """Run a SQL statement in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_query(data_dir, name):
    return query_duckdb(data_dir, load_sql_definition(name))[1]


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
