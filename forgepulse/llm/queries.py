"""Queries that run the corpus operators with production settings on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.llm import alignment, bpe, lexical_search, sequence_packing
from forgepulse.llm.chosen_path import jaccard_join
from forgepulse.llm.curve_search import nearest_neighbours
from forgepulse.llm.embedding_dedup import embedding_near_duplicates
from forgepulse.llm.frames import limited_buffers, word_count
from forgepulse.llm.language_id import identify_language, train_language_model
from forgepulse.llm.mixing import assign_round_robin_weights, mix_sources
from forgepulse.llm.pii import replace_personal_data
from forgepulse.llm.quality import score_quality
from forgepulse.llm.substring_dedup import remove_repeated_passages
from forgepulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    PATTERN,
    SITE,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.partitioning import repartition_small_scan
from forgepulse.scratch import frees_scratch, materialize

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_MODULUS = 100
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Gambling, adult and pharma spam sites, plus login, shopping cart and redirect pages.
BLOCKED_PATTERNS = """
    ^casino^ ^jackpot^ ^porn^ ^xxx^ ^viagra^ /wp-login.php^ ^add-to-cart= /redirect?*url=
""".split()

# Session config key for the surrogate secret. Spark redacts the value in logs because of the name.
SURROGATE_SETTING = "spark.forgepulse.surrogateSecret"
_INSECURE_DEFAULT_KEY = "for trial runs only"

_log = logging.getLogger(__name__)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret, or warn and fall back to a publicly known default."""
    secret = spark.conf.get(SURROGATE_SETTING, None)
    if not secret:
        _log.warning(
            "set %s: surrogates under the trial key can be traced back",
            SURROGATE_SETTING,
        )
    return secret or _INSECURE_DEFAULT_KEY


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all documents, partitioned for per-document processing."""
    return repartition_small_scan(_table(spark, sf_dir, "documents"), "doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document with a classifier trained on ``labels``.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    labels = _table(spark, sf_dir, "labels")
    return score_quality(
        documents(spark, sf_dir), labels, F.col("source"), F.col("lang")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        _table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its link count and whether it is kept."""
    clusters = jaccard_join(documents(spark, sf_dir))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component, its link count and whether it is kept."""
    return embedding_near_duplicates(_table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a source mix the size of the corpus."""
    size = word_count(F.col("text")).alias("size")
    key = F.xxhash64("doc_id", "text").alias("key")
    doc_sizes = materialize(
        _table(spark, sf_dir, "documents").select("doc_id", "source", size, key)
    )
    mixed = mix_sources(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
        F.col("key"),
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = documents(spark, sf_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    is_held_out = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return bpe.round_trip(
        documents(spark, sf_dir), bpe.Vocabulary(VOCABULARY_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replaced spans."""
    replaced = replace_personal_data(
        documents(spark, sf_dir), get_surrogate_secret(spark)
    )
    return replaced.select("doc_id", "text", "n_replaced", "replaced_spans")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, falling back to ``pattern``, then the default."""
    site_schema = StructType.fromDDL("host string, path string, verdict string")
    pattern_schema = StructType.fromDDL("pattern string, verdict string")
    rules = compile_site_rules(literal_dataframe(spark, SITE_RULES, site_schema)).union(
        compile_pattern_rules(
            literal_dataframe(
                spark, [(p, BLOCK) for p in BLOCKED_PATTERNS], pattern_schema
            )
        )
    )
    verdicts = apply_url_rules(
        _table(spark, sf_dir, "pages").select("page_id", "url"), rules
    )
    rule, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule")) for kind in (SITE, PATTERN)
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = documents(spark, sf_dir)
    tokenized = sequence_packing.with_tokens(docs, VOCABULARY_FILE, END_OF_DOCUMENT)
    pieces = sequence_packing.split_into_pieces(tokenized, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens"
    )
    return sequence_packing.place_pieces(pieces, SEQUENCE_TOKENS)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""

    @frees_scratch
    def index_and_search(items: DataFrame) -> DataFrame:
        return lexical_search.search(
            items, lexical_search.build_index(documents(spark, sf_dir))
        )

    return index_and_search(_table(spark, sf_dir, "benchmark"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    tokenizer_pair = alignment.TokenizerPair(spark, *ALIGNED_TOKENIZERS)
    summary = alignment.summary(tokenizer_pair.alignment()).alias("summary")

    @frees_scratch
    def align_and_score(docs: DataFrame) -> DataFrame:
        aligned = materialize(
            docs.select("doc_id", summary).select("doc_id", "summary.*")
        )
        return alignment.score_links(aligned, alignment.count_links(aligned)).select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )

    with limited_buffers(spark):
        return align_and_score(documents(spark, sf_dir))
