"""Corpus jobs. Each runs one operator over a full table in the data directory and returns a row-level report."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    format_string,
    isnull,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from doorknock.llm import (
    decontamination,
    licenses,
    mixing,
    packing,
    personal_data,
    prefix_trie,
    sharding,
    simhash,
    spelling,
    toxicity,
    warc,
)
from doorknock.llm.documents import identity, read_corpus_table
from doorknock.llm.identifiers import IDENTIFIER_RULES
from doorknock.llm.license_templates import KEY_PHRASES, TEMPLATES, LicenseTemplate
from doorknock.llm.repetition import RepetitionRules, measure_repetition
from doorknock.llm.shared_turns import deduplicate_turns
from doorknock.llm.text_batches import text_bytes
from doorknock.llm.token_counts import count_tokens
from doorknock.workspace import (
    materialize,
    resolve_output_folder,
    repartition_across_cores,
)


def report_licenses(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    templates: str | None = None,
    stride: int = 48,
) -> DataFrame:
    """Label each document with the licenses whose names or notices it contains.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` cover the key phrases only. ``score`` is the maximum
    containment over all ``n_matches`` matching (block, template) pairs, or 0 if there are none.

    ``templates`` is the path to a JSON file of additional templates, each with ``label``, ``text`` and optionally
    ``verbatim``. No template may be longer than ``stride`` words.
    """
    custom_templates = (
        [
            LicenseTemplate(**fields)
            for fields in json.loads(Path(templates).read_bytes())
        ]
        if templates
        else []
    )
    scanned = licenses.scan_licenses(
        _read_documents(spark, data_dir),
        [*TEMPLATES, *custom_templates],
        threshold,
        stride,
    )
    key_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(*map(TEMPLATES.index, KEY_PHRASES)),
    )
    positions = flatten(key_matches["places"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        _format_sorted_distinct(key_matches["label"]).alias("base_labels"),
        _format_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        size("matches").cast("bigint").alias("n_matches"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and a slot, balancing row counts and the source mixture across shards.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` records that shards are balanced by row count.
    Changing the number of shards therefore reassigns rows, and ``grown_shard`` is always null.
    """
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes()).cast("bigint") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    shuffle_key = struct("doc_id", "size", "text_crc32")
    return sharding.assign_shards(
        doc_sizes, n_shards, seed, shuffle_by=shuffle_key
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: simhash.SimHashConfig = simhash.SimHashConfig(),
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped = simhash.group_near_duplicates(_read_documents(spark, data_dir), settings)
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_revisit_bytes: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, then read back, verify and list the records.

    Pages have no capture timestamp, so records use the current time. A record that fails verification raises an error.
    """
    archive_dir = f"{resolve_output_folder(spark, output)}/archives"
    warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
        min_revisit_bytes,
    )
    verification_error = raise_error(
        format_string("%s at byte %d of %s", "problem", "offset", "archive")
    )
    verified = warc.read_warc(spark, archive_dir, payloads=False).filter(
        when(isnull("problem"), True).otherwise(verification_error)
    )
    return verified.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    recipe: mixing.MixtureConfig = mixing.MixtureConfig(),
    seed: int = 0,
) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's total and target sizes."""
    docs = _read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select(
            identity().alias("identity"), "source", mixing.word_count().alias("size")
        )
    )
    copy_counts = mixing.count_copies(
        doc_sizes, recipe.plan(doc_sizes, "size"), seed, draw_by=col("identity")
    )
    return copy_counts.selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def judge_repetition(
    spark: SparkSession, data_dir: str, *, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Report each document's repetition metrics, whether it passes the filter, and which rules it fails."""
    return measure_repetition(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def predict_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    training: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> DataFrame:
    """Train on two thirds of ``labels`` and score every document; the ``held_out`` third is for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~toxicity.held_out()), training)
    scored = toxicity.score_toxicity(docs, model, threshold)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"
    )


def report_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10, slop: int = 2
) -> DataFrame:
    """Count the words in each document that overlap with ``benchmark`` passages, and the matching benchmark items."""
    index = decontamination.build_index(_read_documents(spark, data_dir))
    matches = decontamination.find_matches(
        index, read_corpus_table(spark, data_dir, "benchmark"), window, slop
    )
    return decontamination.measure_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_format_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and report how much of it fits within the token limit.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", length(text_bytes()).cast("bigint").alias("n_bytes")
    )
    return count_tokens(docs, tokenizer, limit).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def report_personal_data(
    spark: SparkSession,
    data_dir: str,
    *,
    disclosure: personal_data.DisclosureConfig = personal_data.DisclosureConfig(),
) -> DataFrame:
    """List each document's PII identifiers and the terms that could disclose one, as ``kind:start:end`` spans.

    ``base_sha256`` is a digest of that list excluding the terms. Every span is replaced in the ``sanitised`` text:
    ``n_generalised`` terms by their stems, and ``n_removed`` terms and all identifiers by a placeholder for their kind.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(field: str, value: str) -> Column:
        return size(F.filter("spans", lambda span: span[field] == value)).cast("bigint")

    identifier_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.TERM_KIND
    )
    n_removed = count_spans("replacement", personal_data.TERM_PLACEHOLDER)
    return personal_data.find_personal_data(
        _read_documents(spark, data_dir), disclosure
    ).select(
        "doc_id",
        *(
            count_spans("kind", rule.kind).alias(f"n_{rule.kind}")
            for rule in IDENTIFIER_RULES
        ),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (count_spans("kind", personal_data.TERM_KIND) - n_removed).alias(
            "n_generalised"
        ),
        n_removed.alias("n_removed"),
        personal_data.sanitised_text().alias("sanitised"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return each chunk's position and token id checksum.

    If ``output`` is set, the sequences are padded with ``end_id`` and written to a new ``sequences`` subdirectory. The
    tokenizer file defaults to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks = packing.tokenise_and_chunk(
        _read_documents(spark, data_dir), tokenizer, end_id, capacity
    )
    with_checksums = chunks.withColumn("ids_crc32", crc32("tokens"))
    packed_chunks = packing.assign_sequence_positions(
        with_checksums if output else with_checksums.drop("tokens"), capacity
    )
    if output:
        packing.assemble_sequences(packed_chunks, end_id, capacity).write.parquet(
            f"{output}/sequences"
        )
    return packed_chunks.drop("tokens")


def group_spellings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10.0,
    output: str | None = None,
) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1, if one exists.

    If ``output`` is set, the documents are written to a new ``respelled`` subdirectory, with each variant replaced by
    its canonical spelling.
    """
    docs = _read_documents(spark, data_dir)
    words = spelling.extract_words(docs, min_length)
    groups = spelling.group_variants(
        spelling.count_words(words, min_length, min_count), min_ratio
    )
    if output:
        spelling.normalise_spelling(docs, groups, min_length).write.parquet(
            f"{output}/respelled"
        )
    return groups


def report_shared_prefixes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report each turn prefix in ``conversations``, the conversations sharing it, and the savings from deduplication.

    If ``output`` is set, the deduplicated conversations are written to new ``turns`` and ``ends`` subdirectories,
    from which ``restore_turns`` can reconstruct them.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    trie = prefix_trie.build_trie(turns)
    if output:
        for name, table in deduplicate_turns(turns, trie)._asdict().items():
            table.write.parquet(f"{output}/{name}")
    return prefix_trie.with_node_digests(trie)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _format_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
