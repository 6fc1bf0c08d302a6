from random import Random

import pytest
from pyspark.sql import functions as F

from forgepulse.llm import classes
from forgepulse.llm.chosen_path import PathPlan, drop_near_duplicates, jaccard_join
from forgepulse.llm.frames import text_bytes
from forgepulse.llm.queries import near_duplicate_documents
from forgepulse.llm.shingles import compute_text_sketch
from forgepulse.llm.templates import assign_cliques
from forgepulse.llm.tiles import assign_tiles
from forgepulse.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    mutate_text,
    expected_components,
    build_jaccard_adjacency,
    random_text,
    read_table,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_clusters(rows, **options):
    ids, texts = zip(*rows)
    return expected_components(ids, build_jaccard_adjacency(texts, **options))


def test_query_matches_brute_force(spark, data_root):
    rows = [(row["doc_id"], row["text"]) for row in read_table(data_root, "documents")]
    result_df = near_duplicate_documents(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "class_id", "n_links"),
        brute_force_clusters(rows),
    )


def test_jaccard_join_handles_edge_cases_and_pairs_at_threshold(spark):
    rng = Random(2)
    long_text = random_text(rng, 60_000)
    words = random_text(rng, 104).split()
    rows = [(1, None), (2, None), (3, ""), (4, " ")]
    rows += [(5, "two words"), (6, "two\nwords "), (7, "two")]
    rows += [
        (8, long_text),
        (9, mutate_text(rng, long_text, 50)),
        (None, long_text),
        (None, "alone"),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:84])),
        (12, " ".join(words[21:])),
    ]
    rows += [(13, "same row"), (13, "same row"), (13, "same id")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "id key locator class_id n_links"
    )
    actual = jaccard_join(docs_df).collect()
    assert_same_rows(actual, brute_force_clusters(rows))
    assert {(11, 10, 1), (12, 12, 0), (None, 8, 2), (2, 2, 0)} <= set(actual)


def test_oversized_buckets_are_split_and_tiled_without_losing_links(spark):
    rng = Random(3)
    template = random_text(rng, 250)
    boilerplate = random_text(rng, 40)
    texts = [
        mutate_text(rng, template, rng.choice([0, 1, 1, 2, 4, 7])) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(2, 40))}" for _ in range(150)
    ]
    chain_words = random_text(rng, 900).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)]
    rows = list(enumerate(texts))
    result_df = jaccard_join(
        create_documents_df(spark, rows), bucket_limit=24, recall=0.99999
    )
    assert_same_rows(result_df.collect(), brute_force_clusters(rows))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(Random(4), 200)
    rows = [
        (5, text, "en"),
        (3, f"{text} more", "de"),
        (None, text),
        (7, None),
        (8, None),
    ]
    rows += [(9, "said twice", "fr")] * 2 + [(3, "shares only an id")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "listed locator"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "de"), (3, None), (7, None), (8, None), (9, "fr")]
    assert_same_rows(collect_tuples(deduplicated_df, "doc_id", "lang"), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_path_plan_scales_with_recall_and_set_count():
    baseline = PathPlan.reaching(0.99, 0.8, 10**5, 1024)
    assert PathPlan.reaching(0.9999, 0.8, 10**5, 1024).runs > baseline.runs
    assert PathPlan.reaching(0.99, 0.8, 10**10, 1024).depth > baseline.depth
    assert PathPlan.reaching(0.99, 1.0, 10**5, 1024).runs == 1


def test_tiling_skips_comparisons_within_a_clique(spark):
    clique_col = (F.col("id") >= 3).cast("int").alias("clique")
    members_df = spark.range(20_000).select(F.lit(7).alias("bucket"), "id", clique_col)
    tiled_df = assign_tiles(members_df.withColumn("places", F.lit(1)), 100)
    tile_sizes_df = tiled_df.groupBy("low_block", "high_block").count()
    total_rows, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 21_000 and max_tile_size < 200


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(classes, "LINKS_PER_TASK", links_per_task)
    edges = [(n + 3, n) for n in range(40)]
    labels = classes.component_labels(
        create_df_from_tuples(spark, edges, "id long, reaches long")
    ).collect()
    assert len(labels) == 43
    assert (
        len({label for _, label in labels})
        == len({(n % 3, label) for n, label in labels})
        == 3
    )


def test_near_duplicates_of_a_frequent_template_form_a_clique(spark):
    rng = Random(7)
    template = random_text(rng, 400)
    rows = [(n, mutate_text(rng, template, 1 if n < 60 else 9)) for n in range(70)]
    texts_df = create_documents_df(spark, rows).select(
        F.col("doc_id").alias("locator"), text_bytes("text")
    )
    sketches_df = texts_df.select(
        "locator", compute_text_sketch(F.col("text"), 5).alias("sketch")
    )
    sketches_df = materialize(
        sketches_df.select("locator", "sketch.*").withColumn("id", F.col("locator"))
    )
    cliques_df = assign_cliques(
        sketches_df, len(rows), texts_df.toDF("locator", "text"), 5, 0.8
    )
    assert sorted(collect_tuples(cliques_df, "id", "clique")) == [
        (n, int(n < 60)) for n in range(70)
    ]
