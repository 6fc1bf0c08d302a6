from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from forgepulse.llm.frames import word_count
from forgepulse.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from forgepulse.llm.queries import source_mix
from tests.llm.support import (
    create_documents_df,
    read_table,
    create_df_from_tuples,
    uses_python_workers,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_last_execution_id, collect_tuples

WEIGHT_SCHEMA = "source string, weight double"


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_query_meets_source_targets_without_python_workers(spark, data_root):
    last_execution_id = get_last_execution_id(spark)
    mixed_rows = source_mix(spark, f"{data_root}/sf0.01").collect()
    assert not uses_python_workers(spark, last_execution_id)
    docs = read_table(data_root, "documents")
    sizes = {row["doc_id"]: len(words_of(row["text"])) for row in docs}
    assert {row.doc_id: row.size for row in mixed_rows} == sizes

    source_groups = [
        rows for _, rows in sorted(group_rows(mixed_rows, "source").items())
    ]
    limits = {
        n: 3 * sum(row.size for row in rows) for n, rows in enumerate(source_groups)
    }
    capped_sources = set()
    for _ in source_groups:
        weights = {n: n % 3 + 1 for n in limits if n not in capped_sources}
        budget_per_weight = (
            sum(sizes.values()) - sum(limits[n] for n in capped_sources)
        ) / sum(weights.values())
        capped_sources |= {
            n for n, weight in weights.items() if weight * budget_per_weight > limits[n]
        }
    for n, rows in enumerate(source_groups):
        assert rows[0].target == pytest.approx(
            limits[n] if n in capped_sources else weights[n] * budget_per_weight
        )
        assert (
            abs(sum(r.taken for r in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "a " * 2, None, "B"),
        (2, "a " * 10, None, "a"),
        (3, "a " * 88, None, "é"),
    ]
    rows += [(4, None, None, "\U0001f600"), (5, "", None, "\ufffd"), (None, " ")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "size recipe ticket target"
    )
    weights_df = create_df_from_tuples(
        spark,
        [("B", 5), ("a", 2), ("é", 1), ("é", 2), (None, 1), ("x", 9)],
        WEIGHT_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, weights_df, word_count(F.col("text")), F.col("doc_id")
    )
    assert_same_rows(
        collect_tuples(mixed_df, "doc_id", "target", "taken", "recipe"),
        [(1, 6.0, 6, "mine"), (2, 30.0, 30, "mine"), (3, 64.0, 88, "mine")]
        + [(n, 0.0, 0, "mine") for n in (4, 5, None)],
    )
    assert sorted(collect_tuples(explode_copies(mixed_df), "doc_id")) == [(1,)] * 3 + [
        (2,)
    ] * 3 + [(3,)]
    expected_weights = [
        ("B", 1.0),
        ("a", 2.0),
        ("é", 3.0),
        ("\ufffd", 1.0),
        ("\U0001f600", 2.0),
    ]
    assert_same_rows(
        assign_round_robin_weights(docs_df, (1, 2, 3)).collect(),
        [*expected_weights, (None, 3.0)],
    )


def test_mixes_are_nested_near_target_and_independent_of_partitioning(spark):
    rng = Random(5)
    sources = ["hot", "hot", "b", None]
    rows = [(n, rng.choice(sources), rng.randrange(9)) for n in range(20_000)]
    docs_df = create_df_from_tuples(
        spark, rows, "doc_id long, source string, words long"
    )
    weights_df = create_df_from_tuples(
        spark, [("hot", 1), ("b", 2), (None, 3)], WEIGHT_SCHEMA
    )

    def mix(df):
        return mix_sources(
            df, weights_df, F.col("words"), F.col("doc_id"), budgets=(0.1, 0.11, 2)
        )

    mixed_rows = mix(docs_df).collect()
    assert set(mixed_rows) == set(mix(docs_df.repartition(5)).collect())
    for rows in group_rows(mixed_rows, "source", "budget").values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 4
    for rows in group_rows(mixed_rows, "doc_id").values():
        copies = [row.copies for row in sorted(rows, key=lambda row: row.budget)]
        assert copies == sorted(copies) and copies[-1] <= 3


def test_sampling_matches_sort_and_cumulative_sum_reference(spark):
    rng = Random(7)
    rows = [
        (n, "w " * rng.randrange(1, 40), None, rng.choice("aab")) for n in range(9000)
    ]
    docs_df = create_documents_df(spark, [*rows, (9000, "long " * 200_000, None, "a")])
    weights_df = create_df_from_tuples(spark, [("a", 3), ("b", 1)], WEIGHT_SCHEMA)
    mixed_df = mix_sources(
        docs_df, weights_df, word_count(F.col("text")), F.col("doc_id")
    )
    sampling_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    for rows in group_rows(
        mixed_df.drop("text").orderBy(sampling_key).collect(), "source"
    ).values():
        full_epochs, remainder = divmod(rows[0].target, sum(row.size for row in rows))
        errors = [
            abs(remainder - cumulative_size)
            for cumulative_size in accumulate((r.size for r in rows), initial=0)
        ]
        cutoff = min(reversed(range(len(errors))), key=errors.__getitem__)
        assert [row.copies for row in rows] == [
            full_epochs + (n < cutoff) for n in range(len(rows))
        ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    mixed_df = mix_sources(
        docs_df,
        assign_round_robin_weights(docs_df, [1]),
        F.col("n_chars"),
        F.col("doc_id"),
    )
    assert mixed_df.collect() == []
