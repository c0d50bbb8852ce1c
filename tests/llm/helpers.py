"""Builders for small test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema
from ratingloom.llm.corpus import SCHEMAS
from ratingloom.sources.tables import literal_table

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    at block bucket chain copies fold group host kept line lines owner position posterior
    rate row salt score segments size spans state stretch text_hash tile version vote word
""".split()


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of a corpus table's leading columns, plus extras with conflicting names."""
    rows = list(rows)
    columns = SCHEMAS[name].split(", ")
    schema = ", ".join(columns[: len(rows[0])] if rows else columns)
    return literal_table(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given rows as corpus tables; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_column_by_id(data_dir: str, name: str, column: str) -> dict:
    """Read one column of a stored table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate near-duplicate clusters by random edits, with a small vocabulary so they overlap."""
    rng, texts = random.Random(1), []
    for n_words in (1, 2, 4, 6, 10, 16, 18, 30, 60, 66):
        cluster = [rng.choices(range(12), k=n_words)]
        for _ in range(24):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + n_words // 12)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    range(14), k=rng.randint(0, 1)
                )
            cluster.append(words)
        texts += [" ".join(map(str, words)) for words in cluster]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], min_similarity: float
) -> list[tuple[int, int]]:
    """Return all ID pairs with Jaccard similarity of at least `min_similarity`, larger ID first."""
    threshold = Fraction(str(min_similarity))
    return [
        (b, a)
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def label_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
