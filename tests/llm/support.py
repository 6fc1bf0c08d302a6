"""Small test corpora and brute-force reference implementations. All texts here are synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, get_plans_since

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df_from_tuples(spark, rows, DOCUMENT_SCHEMA)


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    converted_rows = [
        (i, v.tolist() if isinstance(v, np.ndarray) else v) for i, v in rows
    ]
    return create_df_from_tuples(
        spark, converted_rows, "vec_id long, embedding array<double>"
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names could collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def read_table(data_root: str, name: str, dataset: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_root}/{dataset}/{name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def expected_components(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return (ID, minimum ID in its component, degree) for each node of a symmetric adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in labels:
            visited, frontier = {start}, [start]
            while frontier:
                neighbours = np.flatnonzero(adjacency[frontier].any(axis=0)).tolist()
                frontier = list(set(neighbours) - visited)
                visited.update(frontier)
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            labels |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [
        (ids[node], labels[node], int(adjacency[node].sum()))
        for node in range(len(ids))
    ]


def build_jaccard_adjacency(
    texts: Sequence[str | None], width: int = 5, threshold: float = 0.8
) -> np.ndarray:
    shingle_sets: list[set[Hashable]] = []
    for words in map(words_of, texts):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + width])) for start in starts}
        )
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if min(len(left), len(right)) >= 0.99 * threshold * max(
                len(left), len(right), 1
            ):
                overlap = len(left & right)
                adjacency[i, j] = (
                    overlap / (len(left) + len(right) - overlap) >= threshold
                )
    return adjacency | adjacency.T


def uses_python_workers(spark: SparkSession, since: int) -> bool:
    """Return whether any query ran Python on executors, skipping the session's first ``since`` queries."""
    plans = get_plans_since(spark, since)
    assert plans
    return any(
        re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan) for plan in plans
    )
