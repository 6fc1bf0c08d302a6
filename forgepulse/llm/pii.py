"""Replace personal data (PII) across a corpus with consistent surrogates.

Each text is scanned once for identifiers and capitalised words, and later stages operate on this
small set of candidates. Corpus statistics identify common words, and the rest are scored as
possible names. A surrogate is a keyed function of its entity; it is checked against all other
surrogates and all real values, and regenerated in the rare case of a collision. Only texts with
detected PII are rewritten.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forgepulse.llm.batches import iter_text_slices
from forgepulse.llm.frames import (
    column_named,
    filter_by_keys,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from forgepulse.llm.name_detection import (
    GIVEN_NAME,
    LISTED_NAMES,
    SURNAME,
    Mention,
    CapitalisedRun,
    find_capitalised_words,
    find_capitalised_runs,
)
from forgepulse.llm.pii_detection import (
    EMAIL,
    find_unambiguous_mentions,
    extract_mailbox_parts,
    with_names,
)
from forgepulse.llm.surrogates import SurrogateGenerator, unaccented, written_like
from forgepulse.scratch import frees_scratch, materialize

_ENTITY_KEYS = ["kind", "value"]
_MENTIONS_SCHEMA = (
    "array<struct<start: int, stop: int, kind: string, value: string, gender: string>>"
)
_CANDIDATES_SCHEMA = (
    f"struct<certain: {_MENTIONS_SCHEMA}, "
    "runs: array<struct<start: int, text: string, before: string, after: string>>, "
    "capitals: array<struct<start: int, word: string>>>"
)
_SPANS_SCHEMA = "array<struct<start: int, stop: int, kind: string>>"


def _decode_text(text: bytes | None) -> str:
    return (text or b"").decode(errors="surrogateescape")


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _digest(text: Column) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(half), text).alias(half) for half in ("high", "low"))
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return ``certain`` mentions, ``runs`` and ``capitals`` per distinct text with candidates."""
    arrow_type = _arrow_type(_CANDIDATES_SCHEMA)

    def scan_text(text: str) -> tuple | None:
        unambiguous = find_unambiguous_mentions(text)
        runs = find_capitalised_runs(text)
        candidates = (
            list(map(tuple, unambiguous)),
            list(map(tuple, runs)),
            find_capitalised_words(text, runs),
        )
        return candidates if unambiguous or runs else None

    @F.arrow_udf(_CANDIDATES_SCHEMA)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_slice in iter_text_slices(batches):
            yield pa.array(
                [scan_text(_decode_text(text)) for text in text_slice], arrow_type
            )

    text = F.col("text")
    candidates = texts.select(
        _digest(text), scan_batches.asNondeterministic()(text)
    ).toDF("digest", "found")
    deduplicated = (
        candidates.dropna().groupBy("digest").agg(F.any_value("found").alias("found"))
    )
    return materialize(deduplicated.select("digest", "found.*"))


def compute_lowercase_ratios(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the lowercase ``share`` of corpus occurrences for each capitalised ``word``.

    Only space-delimited occurrences count, which excludes those inside addresses and paths.
    """
    lowercase = F.lower("word")
    case_variants = words.select(
        "word", F.explode(F.array(lowercase, F.initcap(lowercase), "word")).alias("as")
    )
    punctuated = F.array(*(F.concat("as", F.lit(suffix)) for suffix in ("", ",", ".")))
    forms = case_variants.distinct().select(
        "word", F.col("as") == lowercase, F.explode(punctuated)
    )
    forms = materialize(forms.toDF("word", "is_lower", "form"))

    text = F.replace(F.col("text").cast("string"), F.lit("\n"), F.lit(" "))
    token_counts = (
        texts.select(F.explode(F.split(text, " ")).alias("form"))
        .groupBy("form")
        .count()
    )
    ratio = F.sum(F.when(F.col("is_lower"), F.col("count"))) / F.sum("count")
    form_counts = forms.join(token_counts.join(forms, "form", "semi"), "form", "left")
    return form_counts.groupBy("word").agg(F.zeroifnull(ratio).alias("share"))


def _detect_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII mention, keyed by the ``digest`` of its text."""
    arrow_type = _arrow_type(_MENTIONS_SCHEMA)

    def resolve_mentions(row: dict) -> list[tuple]:
        unambiguous = [Mention(**m) for m in row["certain"]]
        runs = [CapitalisedRun(**r) for r in row["runs"]]
        capitalised_words = [
            (entry["start"], entry["word"]) for entry in row["capitals"]
        ]
        lowercase_ratios = {
            entry["word"].lower(): entry["share"] for entry in row["shares"] or ()
        }
        return list(
            map(
                tuple,
                with_names(unambiguous, runs, capitalised_words, lowercase_ratios),
            )
        )

    @F.arrow_udf(_MENTIONS_SCHEMA)
    def resolve_batch(rows: pa.Array) -> pa.Array:
        return pa.array((resolve_mentions(row.as_py()) for row in rows), arrow_type)

    candidates = _extract_candidates(texts)
    words = candidates.select(
        "digest", F.explode(F.array_distinct("capitals.word")).alias("word")
    )
    ratios_by_digest = (
        words.join(materialize(compute_lowercase_ratios(texts, words)), "word")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("share", "word"))).alias("shares"))
    )
    mentions = resolve_batch.asNondeterministic()(
        F.struct("certain", "runs", "capitals", "shares")
    )
    resolved = candidates.join(ratios_by_digest, "digest", "left").select(
        "digest", mentions.alias("mentions")
    )
    return materialize(resolved.select("digest", F.inline("mentions")))


def assign_unique_surrogates(
    entities: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``), retrying on collision.

    A surrogate collides if it equals a real value or another entity's surrogate. Ties within an
    attempt go to the smallest value. Listed given names are permuted among themselves and take
    priority. ``gender`` and ``names`` are passed to ``SurrogateGenerator.draw``.
    """

    @F.arrow_udf("string")
    def draw_surrogates(rows: pa.Array) -> pa.Array:
        return pa.array(
            [surrogates.draw(**row) for row in rows.to_pylist()], pa.string()
        )

    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    is_listed_name = (F.col("kind") == GIVEN_NAME) & F.array_contains(
        F.split(F.lit(" ".join(sorted(LISTED_NAMES))), " "), F.col("value")
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        ~is_listed_name, "value"
    )
    is_available = is_listed_name | (
        (F.row_number().over(collision_window) == 1) & F.col("taken").isNull()
    )
    assignments = []
    for attempt in count():
        candidates = materialize(
            entities.withColumn(
                "surrogate",
                draw_surrogates(F.struct("*", F.lit(attempt).alias("attempt"))),
            )
            .join(
                reserved.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left"
            )
            .withColumn("free", is_available)
        )
        assignments.append(candidates.filter("free").select(*_ENTITY_KEYS, "surrogate"))
        entities = candidates.filter(~F.col("free")).select(entities.columns)
        if entities.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(
            candidates.filter("free AND taken IS NULL").select("kind", "surrogate")
        )


def _with_owner_surrogates(emails: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``names``, mapping the corpus names in each email's local part to their surrogates."""

    @F.arrow_udf("string")
    def strip_accents(names: pa.Array) -> pa.Array:
        return pa.array(map(unaccented, names.to_pylist()), pa.string())

    @F.arrow_udf("array<string>")
    def extract_parts(values: pa.Array) -> pa.Array:
        parts = [
            sorted(extract_mailbox_parts(unaccented(value)))
            for value in values.to_pylist()
        ]
        return pa.array(parts, pa.list_(pa.string()))

    names = assignments.filter(F.col("kind").isin(GIVEN_NAME, SURNAME))
    names = names.withColumn("part", strip_accents("value")).groupBy("part")
    names = materialize(
        names.agg(F.min_by("surrogate", F.struct(*_ENTITY_KEYS)).alias("surrogate"))
    )
    matches = emails.select(
        "value", F.explode(extract_parts("value")).alias("part")
    ).join(names, "part")
    name_map = F.map_from_entries(F.collect_list(F.struct("part", "surrogate"))).alias(
        "names"
    )
    return materialize(
        emails.join(matches.groupBy("value").agg(name_map), "value", "left")
    )


@frees_scratch
def _build_replacements(texts: DataFrame, surrogates: SurrogateGenerator) -> DataFrame:
    """Return the mentions and their surrogates for each text ``digest``, sorted by offset."""
    mentions = _detect_mentions(texts)
    gender = F.mode("gender", deterministic=True).alias("gender")
    entities = materialize(mentions.groupBy(_ENTITY_KEYS).agg(gender))
    is_email = F.col("kind") == EMAIL
    non_emails = assign_unique_surrogates(entities.filter(~is_email), surrogates)
    emails = assign_unique_surrogates(
        _with_owner_surrogates(entities.filter(is_email), non_emails), surrogates
    )
    edits = F.sort_array(F.collect_list(F.struct("start", "stop", "kind", "surrogate")))
    replacements = mentions.join(non_emails.union(emails), _ENTITY_KEYS)
    return replacements.groupBy("digest").agg(edits.alias("all"))


def _apply_replacements(raw: bytes | None, edits: list[dict] | None) -> tuple:
    text = _decode_text(raw)
    pieces = []
    spans = []
    cursor = 0
    output_length = 0
    for start, stop, kind, surrogate in map(dict.values, edits or ()):
        replacement = written_like(text[start:stop], surrogate)
        pieces += [text[cursor:start], replacement]
        output_length += start - cursor + len(replacement)
        spans.append((output_length - len(replacement), output_length, kind))
        cursor = stop
    if spans:
        raw = "".join([*pieces, text[cursor:]]).encode(errors="surrogateescape")
    return raw, spans


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Replace names, contact details, account numbers and credentials with surrogates.

    Detects person names, email and IP addresses, phone, payment card, bank account and US social
    security numbers, access tokens, passwords and private keys. A surrogate preserves the format,
    case and script of the original, and has valid check digits. A given name keeps its gender if
    known from a name list or from titles in the corpus, and otherwise its suffix. For a given
    ``key``, an entity maps to the same surrogate across the corpus, regardless of formatting and
    including in email local parts, and no two entities share one. Surrogates never equal real values
    in the corpus, except that listed given names are permuted among themselves. If a format's value
    space is exhausted, surrogates get longer.

    Adds ``n_replaced`` and ``replaced_spans`` (the kinds and character offsets in the new text).
    Texts without PII, including null and empty ones, are unchanged, and long texts are scanned
    without truncation. Duplicate rows are preserved, existing columns with output names are
    overwritten, and empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = text_bytes(text_col)
    edits_col = unique_column_name(docs, "edits")
    edits = _build_replacements(
        docs.select(text.alias("text")), SurrogateGenerator(key)
    )
    result_schema = f"struct<text: binary, spans: {_SPANS_SCHEMA}>"
    arrow_type = _arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, edit_lists in batches:
            edit_lists = iter(edit_lists)
            for texts in iter_text_slices([batch]):
                yield pa.array(
                    [
                        _apply_replacements(raw, next(edit_lists).as_py())
                        for raw in texts
                    ],
                    arrow_type,
                )

    matched_docs, unmatched_docs = (
        filter_by_keys(docs, _digest(text)["high"], edits.select("digest.high"), how)
        for how in ("semi", "anti")
    )
    edits, doc_edits = edits.select(F.struct("*").alias(edits_col)), F.col(edits_col)
    joined = matched_docs.join(edits, _digest(text) == doc_edits["digest"], "left")
    rewritten = rewrite.asNondeterministic()(text, doc_edits["all"])
    replaced = with_struct_fields(
        joined, rewritten, {text_col: "text", "replaced_spans": "spans"}
    )
    replaced = replaced.drop(edits_col).withColumn(
        text_col, column_named(text_col).cast("string")
    )
    all_docs = replaced.union(
        unmatched_docs.withColumn("replaced_spans", F.array().cast(_SPANS_SCHEMA))
    )
    return all_docs.withColumn("n_replaced", F.size("replaced_spans"))
