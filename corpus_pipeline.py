"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve their input columns, whatever their names. No stage truncates long
texts, and empty input produces empty output. When called directly, the stages leave the session's
buffer sizes reduced because their results depend on it; ``run`` restores the original settings.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bpe
from forgepulse.llm.chosen_path import drop_near_duplicates
from forgepulse.llm.frames import (
    apply_to_columns,
    limit_buffers,
    limited_buffers,
    word_count,
)
from forgepulse.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from forgepulse.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
)
from forgepulse.llm.pii import replace_personal_data
from forgepulse.llm.queries import (
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    documents,
    get_surrogate_secret,
)
from forgepulse.scratch import materialize, scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.5
# Executor heaps reach their maximum size by the last stage, leaving less memory for Python workers.
_CACHE_BYTES = 6 << 20

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Predict ``lang`` with a model trained on the existing labels and drop unidentified documents.

    Texts that are null, contain no letters or have no confident prediction are dropped. If no
    document is labelled, no model can be trained and every text with a letter is kept as ``und``.
    Duplicate rows are preserved.
    """

    def relabel(df: DataFrame) -> DataFrame:
        model = train_language_model(df)
        if not model.languages:
            _log.warning(
                "no document has a language label, so none is rejected for its language"
            )
            has_letter = F.col("text").rlike(r"\p{L}")
            return df.filter(has_letter).withColumn("lang", F.lit(UNDETERMINED))
        predictions = identify_language(df, model)
        is_known = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
        return predictions.filter(is_known).withColumn("lang", F.col("lang_pred"))

    limit_buffers(spark)
    return apply_to_columns(docs, ["text", "lang"], relabel)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's smallest id. Empty texts are kept."""
    limit_buffers(spark)
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """

    def mask_pii(df: DataFrame) -> DataFrame:
        masked_df = replace_personal_data(df, get_surrogate_secret(spark))
        length = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return masked_df.withColumn("n_chars", length)

    limit_buffers(spark)
    return apply_to_columns(docs, ["text", "n_chars"], mask_pii)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    Null and empty texts count as zero words. Rows with the same id and text are sampled together.
    """

    def resample(df: DataFrame) -> DataFrame:
        weights = assign_round_robin_weights(df, SOURCE_WEIGHTS)
        num_words = word_count(F.col("text"))
        sampling_key = F.xxhash64("doc_id", "text")
        return explode_copies(mix_sources(df, weights, num_words, sampling_key))

    return apply_to_columns(docs, ["doc_id", "text", "source"], resample)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text) and a hash of the decoded text."""
    limit_buffers(spark)
    return bpe.round_trip(docs, bpe.Vocabulary(VOCABULARY_FILE, _CACHE_BYTES)).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing the output of each."""
    output_path = scratch_folder(spark)
    with scratch_scope(spark), limited_buffers(spark):
        docs = documents(spark, sf_dir)
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            path = output_path if stage_number == len(STAGES) else None
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs
