from collections import Counter
from random import Random

import corpus_pipeline
from forgepulse.llm import frames
from forgepulse.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    random_text,
    read_table,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(6)
    text = random_text(rng, 300)
    # The email address is synthetic test data.
    rows = [
        (1, text, "en", "a"),
        (2, f"{text} more", "en", "a"),
        (3, "123"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "write to someone@example.com", None, None, 28)] * 2
    rows += [(None, random_text(rng, 150_000), "en", "a")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score size others copies n_replaced a`b a.b"
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    def count_by_doc_id(df):
        return Counter(doc_id for (doc_id,) in collect_tuples(df, "doc_id"))

    _, known_lang_df, deduplicated_df, redacted_df, mixed_df, tokenized_df = stage_dfs
    assert count_by_doc_id(known_lang_df) == {1: 1, 2: 1, 6: 2, None: 1} and set(
        collect_tuples(known_lang_df, "lang")
    ) == {("en",)}
    assert (
        count_by_doc_id(deduplicated_df)
        == count_by_doc_id(redacted_df)
        == {1: 1, 6: 1, None: 1}
    )
    assert not any("someone" in text for (text,) in collect_tuples(mixed_df, "text"))
    assert set(
        collect_tuples(mixed_df, "score", "size", "others", "copies", "n_replaced")
    ) == {("mine",) * 5}
    assert count_by_doc_id(mixed_df)[6] == 3 and count_by_doc_id(
        tokenized_df
    ) == count_by_doc_id(mixed_df)


def test_pipeline_removes_duplicate_documents(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_root, "documents", "sf0.001")
    }
    result_rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    retained_ids = {row.doc_id for row in result_rows}
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 2
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in result_rows)


def test_pipeline_preserves_session_config(spark, tmp_path):
    create_documents_df(spark, [(1, "a few words", "en", "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "512")
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.getAll == original_conf


def test_language_filter_keeps_texts_in_unlabeled_corpus(spark):
    docs_df = create_documents_df(
        spark, [(1, "words"), (2, "слова"), (3, "123"), (4, None)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
    assert sorted(collect_tuples(filtered_df, "doc_id", "lang")) == [
        (1, "und"),
        (2, "und"),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filter_by_keys_skips_broadcast_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 2)
    df = spark.range(5)
    for n_keys, expect_broadcast in ((2, True), (3, False)):
        filtered_df = frames.filter_by_keys(df, df["id"], spark.range(n_keys), "anti")
        assert filtered_df.count() == 5 - n_keys
        assert (
            "broadcast" in filtered_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
