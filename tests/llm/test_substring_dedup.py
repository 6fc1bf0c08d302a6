import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgepulse.definitions import load_sql_definition
from forgepulse.llm import relays
from forgepulse.llm.count_min import ShardedCountMin
from forgepulse.llm.packing import pack, unpack
from forgepulse.llm.queries import repeated_passages
from forgepulse.llm.relays import MESSAGE_SCHEMA, Network, group_keys, unpack_replies
from forgepulse.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    collect_tuples,
)


def brute_force_dedup(rows, width):
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize(
    "cells_per_byte, hops", [(1.0, 1), (1e-6, 1), (1.0, 2), (0.1, 3)]
)
def test_dedup_matches_brute_force_regardless_of_sketch_size(
    spark, monkeypatch, cells_per_byte, hops
):
    if hops > 1:
        monkeypatch.setattr(relays, "_DIRECT_NODES", 0)
        monkeypatch.setattr(relays, "_MAX_FAN_OUT", {2: 3, 3: 2.1}[hops])
    rng = Random(1)
    passage = random_text(rng, 30)
    rows = [(n, random_text(rng, rng.randrange(60), vocabulary=4)) for n in range(60)]
    rows += [
        (100 + n, f"{random_text(rng, n)}\n{passage}\t{random_text(rng, 9)}")
        for n in range(60)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n\x0b"),
        (None, passage),
        (203, "a\u00a0b " * 3),
    ]
    rows += [(204, "ö " * 7), (205, "ü " * 8), *[(206, random_text(rng, 7))] * 2]
    rows += [(207, f"{random_text(rng, 150_000)} {passage}")]
    size_options = {"cells_per_byte": cells_per_byte, "partition_bytes": 140_000}
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), width=7, **size_options
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, words_of(r.text))
        for r in deduplicated_df.collect()
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 7))


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " keep\n\nthis  a b c\nand\tthis ", "en"),
        (2, "a  b c"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "partition others n_words a.b a`b node"
    )
    deduplicated_df = remove_repeated_passages(docs_df, width=3).orderBy("doc_id")
    assert collect_tuples(
        deduplicated_df,
        "text",
        "lang",
        "partition",
        "others",
        "n_words",
        "removed_spans",
    ) == [
        (" keep\n\nthis  and\tthis ", "en", "mine", "mine", 7, [(2, 5)]),
        ("", None, "mine", "mine", 3, [(0, 3)]),
        (None, None, "mine", "mine", 0, []),
        ("", None, "mine", "mine", 0, []),
    ]


def test_handles_duplicate_rows_exceeding_partition_size(spark):
    duplicate_rows = [(1, " a b c d"), (None, "too short"), (None, None)] * 300
    docs_df = create_documents_df(
        spark, [*duplicate_rows, (2, "x b c d y"), (3, "p q r")]
    )
    large_partition_df, small_partition_df = (
        remove_repeated_passages(docs_df, width=3, partition_bytes=size)
        for size in (10**6, 5000)
    )
    assert_same_rows(small_partition_df.collect(), large_partition_df.collect())
    assert {(1, " "), (2, "x y"), (None, "too short")} <= set(
        collect_tuples(small_partition_df, "doc_id", "text")
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_and_shuffles_text_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = repeated_passages(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql_definition("repeated_passages")).fetchall()
    assert_same_rows(result_df.collect(), expected)
    assert get_final_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("network", [Network(4, 1), Network(2, 2)])
def test_merged_sketches_flag_all_duplicates_with_few_false_positives(spark, network):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=(2, 30_000), dtype=np.uint64)
    partitions = [
        keys[:, :10_500],
        keys[:, 10_000:20_000],
        keys[:, 20_000:],
        keys[:, -9:],
    ]
    sketch = ShardedCountMin(shards=4, blocks=3125, depth=2)
    grouped_keys = [group_keys(sketch.entries(partition)) for partition in partitions]
    requests = pa.concat_tables(
        network.ask(sketch, n, node_keys[0]) for n, node_keys in enumerate(grouped_keys)
    )
    replies = network.replies(
        sketch, spark.createDataFrame(requests, MESSAGE_SCHEMA)
    ).toArrow()
    duplicate_flags = [
        unpack_replies(replies.filter(replies["node"].to_numpy() == node))[ranks]
        for node, (_, _, ranks) in enumerate(grouped_keys)
    ]
    assert (
        duplicate_flags[0][10_000:].all()
        and duplicate_flags[1][:500].all()
        and duplicate_flags[2][-9:].all()
    )
    assert duplicate_flags[3].all() and duplicate_flags[0][:10_000].mean() < 0.04


def test_message_count_grows_subquadratically_with_partition_count(spark, monkeypatch):
    rng = Random(2)
    docs_df = create_documents_df(
        spark, [(n, random_text(rng, 100).ljust(768)) for n in range(1000)]
    )
    original_replies = Network.replies
    message_counts = []

    def replies_spy(network, query, requests_df, hop=1):
        if isinstance(query, ShardedCountMin) and hop == 1:
            message_counts.append(requests_df.count())
        return original_replies(network, query, requests_df, hop)

    monkeypatch.setattr(Network, "replies", replies_spy)
    for n_partitions in (25, 100):
        remove_repeated_passages(
            docs_df, width=5, partition_bytes=800_000 // n_partitions
        )
    assert message_counts == [25 * 5, 100 * 10]


@pytest.mark.parametrize("nodes", [1, 16, 17, 206, 20_600, 25_000_000])
def test_fan_out_is_bounded_for_any_network_size(nodes):
    network = Network.of_at_least(nodes)
    assert nodes <= network.nodes < 1.5 * nodes
    assert network.fan_out <= max(16, min(128, nodes**0.5 + 1))


def test_relays_do_not_recompute_shuffle_stages(spark):
    docs_df = create_documents_df(spark, [(n, "a b c d " * 10) for n in range(20)])
    plan = get_final_plan(
        remove_repeated_passages(docs_df, width=3, partition_bytes=120)
    )
    stages = re.findall(
        r"ShuffleQueryStage \d+\n[ :]*\+- (\w+)", plan.split("Initial Plan")[0]
    )
    assert stages.count("Exchange") <= 10


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**50), min_size=1).map(sorted)))
def test_pack_unpack_round_trip(lists):
    list_ids = np.array([n for n, values in enumerate(lists) for _ in values], np.int64)
    values = np.array(sum(lists, []), np.int64)
    unpacked = unpack(pa.chunked_array([pack(list_ids, values)[1]]))
    assert [column.tolist() for column in unpacked] == [
        list_ids.tolist(),
        values.tolist(),
    ]
