"""Detect and redact personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Every identifier matched by a pattern is a protected entity. Following Sánchez and Batet, "C-sanitized: a privacy model
for document redaction and sanitization" (2016), a term's disclosure score is its pointwise mutual information (PMI)
with an entity divided by the entity's information content. The score is 1 if the term occurs only with that entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from doorknock.functions.text import null_to_empty, words
from doorknock.functions.values import bind_once
from doorknock.llm.copies import sketch, weight_near_duplicates
from doorknock.llm.documents import identity, nest_row, unnest_row
from doorknock.llm.identifiers import IDENTIFIER_RULES, IdentifierRule
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize

TERM_KIND = "term"
TERM_PLACEHOLDER = f"[{TERM_KIND}]"
SPAN_KINDS = (*(rule.kind for rule in IDENTIFIER_RULES), TERM_KIND)

_WORD = r"[\p{L}\p{M}\p{N}]++"
_GAP_AND_WORD = r"[^\p{L}\p{M}\p{N}]*+" + _WORD
_PASSAGE_WORDS = 512
# Maximum number of 64-bit rows in a bit filter, which keeps it small enough to broadcast.
_BIT_FILTER_ROWS = 1 << 20
_ENTITIES_PER_TILE = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if it appears anywhere in a document that mentions the entity, including inside
    identifiers. It is risky if its disclosure score is at least ``threshold`` and they co-occur in at least
    ``min_contexts`` distinct texts. Duplicates are no evidence of association, so a text and its near-duplicates count
    once. A risky term is generalised to its first ``stem_chars`` characters, or redacted if that stem is also risky.
    """

    threshold: float = 0.95
    min_contexts: int = 3
    stem_chars: int = 3


def find_personal_data(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Add ``spans`` for all identifiers and all risky terms outside them, each with a ``kind`` and ``replacement``.

    Spans are half-open ``[start, end)`` ranges of zero-based code point offsets, sorted by kind in ``SPAN_KINDS`` order
    and then by start. Risky terms are flagged wherever they occur, even in texts that do not mention their entity.

    Null or empty texts have no spans, and null ids are handled normally. Duplicate rows each get their spans and each
    count as a document. All input columns are preserved, except that ``spans`` is overwritten. Empty input gives
    empty output.
    """
    mentions = materialize(find_mentions(docs))
    risky_terms = materialize(find_risky_terms(docs, mentions, config))
    identifier_spans = mentions.select(
        "identity", "kind", "start", "end", expr("'[' || kind || ']' AS replacement")
    )
    spans = (
        identifier_spans
        if risky_terms.isEmpty()
        else _drop_terms_within_identifiers(
            identifier_spans.unionByName(_find_term_spans(docs, risky_terms))
        )
    )
    span = struct("start", "end", "kind", "replacement").alias("span")
    sortable_span = struct(array_position(lit(list(SPAN_KINDS)), col("kind")), span)
    spans_by_doc = materialize(
        spans.groupBy("identity").agg(
            sort_array(collect_list(sortable_span))["span"].alias("spans")
        )
    )
    flagged = _flag_with_bit_filter(
        nest_row(docs, identity=identity()), spans_by_doc, "identity"
    )
    # Shuffle only the texts that may have spans. The span table grows with the corpus, so never broadcast it.
    joined = join_lookup(
        flagged.filter("possible"), spans_by_doc.hint("shuffle_merge"), "identity"
    )
    all_docs = joined.unionByName(
        flagged.filter("NOT possible"), allowMissingColumns=True
    )
    return unnest_row(all_docs.withColumn("spans", coalesce("spans", array())), "spans")


def sanitised_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced. Replacements of overlapping spans are concatenated."""

    def replace_spans(chars: Column, spans: Column, ends: Column) -> Column:
        # With starts and ends each sorted, the uncovered text lies exactly between the i-th end and the next start.
        def uncovered_text(span_index: Column, next_start: Column) -> Column:
            prev_end = coalesce(get(ends, span_index - 1), lit(0))
            return array_join(
                F.slice(chars, prev_end + 1, greatest(next_start - prev_end, lit(0))),
                "",
            )

        fragments = transform(
            spans,
            lambda span, i: concat(
                uncovered_text(i, span["start"]), span["replacement"]
            ),
        )
        return concat(
            array_join(fragments, ""), uncovered_text(size(spans), size(chars))
        )

    inputs = struct(split("text", ""), sort_array("spans"), sort_array("spans.end"))
    sanitised = bind_once(
        inputs, lambda args: replace_spans(args["col1"], args["col2"], args["col3"])
    )
    return when(size("spans") > 0, sanitised).otherwise(col("text"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier in each distinct document, with ``kind``, ``start``, ``end`` and hashed ``entity``.

    Offsets are computed as a running sum of the lengths of the matches and the gaps between them.
    """
    matches = concat(*(_extract_matches(rule) for rule in IDENTIFIER_RULES))
    # Compute the identity in a separate select; alongside the generator it would rehash the full text for every match.
    exploded = docs.select(identity().alias("identity"), "text").select(
        "identity", inline(matches)
    )
    deduplicated = exploded.groupBy(exploded.columns).agg(count("*").alias("copies"))
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("identity", "kind").orderBy("number")
    )
    valid_matches = deduplicated.withColumn("end", end.cast("int")).filter(
        isnotnull("entity")
    )
    return valid_matches.selectExpr(
        "identity", "copies", "kind", "end - length AS start", "end", "entity"
    )


def find_risky_terms(
    docs: DataFrame, mentions: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each lowercased ``term`` that discloses an entity, with its maximum ``disclosure`` and its ``replacement``.

    Probabilities are document frequencies relative to the whole corpus. Terms and their generalised stems, together
    called "forms", are scored the same way.
    """
    pairs, exclusive_forms, n_docs = build_entity_form_pairs(docs, mentions, config)
    has_min_contexts = F.sum("weight") >= config.min_contexts - _EPSILON
    grouped_pairs = pairs.groupBy("entity", "with_entity", "form", "with_form")
    cooccurrences = grouped_pairs.agg(
        when(has_min_contexts, F.sum("n_docs")).alias("with_both")
    ).dropna()
    information_content = log(float(n_docs) / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_form"))
    risky_forms = materialize(
        cooccurrences.select(exclusive_forms.columns)
        .union(exclusive_forms)
        .groupBy("form")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
        .filter(col("disclosure") >= config.threshold)
    )
    terms = risky_forms.filter(~col("form").endswith("*")).withColumnRenamed(
        "form", "term"
    )
    with_stems = terms.withColumn("stem", _generalise_term(col("term"), config))
    with_stem_scores = join_lookup(
        with_stems, risky_forms.toDF("stem", "stem_disclosure"), "stem"
    )
    can_generalise = isnull("stem_disclosure") & (length("term") > config.stem_chars)
    replacement = when(can_generalise, col("stem")).otherwise(TERM_PLACEHOLDER)
    return with_stem_scores.select(
        "term", "disclosure", replacement.alias("replacement")
    )


def build_entity_form_pairs(
    docs: DataFrame, mentions: DataFrame, config: DisclosureConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return the per-text (entity, form) pairs to count, the exclusive forms that need no count, and the corpus size.

    Two pruning rules apply, neither of which changes the result. An exclusive form, one that occurs in exactly the
    documents of some entity, already has the maximum score. And since a co-occurrence count cannot exceed the entity's
    document frequency, overly frequent forms cannot reach the threshold. To limit skew, the join is salted so that
    the pairs of a text with many entities are spread across tasks.
    """
    n_docs = docs.count()
    recurring_entities = materialize(
        _find_recurring_entities(mentions, config.min_contexts)
    )
    hashed_docs = docs.select(identity()["text_hash"].alias("text_hash"), "text")
    texts = join_lookup(
        hashed_docs, recurring_entities.select("text_hash"), "text_hash", "left_semi"
    ).dropDuplicates(["text_hash"])
    text_features = texts.select("text_hash", words("text").alias("words"))
    feature_cols = {
        "sketch": sketch(col("words")),
        "forms": _expand_term_forms(col("words"), config),
    }
    text_features = materialize(text_features.withColumns(feature_cols).drop("words"))
    contexts = _weight_contexts(
        recurring_entities,
        text_features.select("text_hash", "sketch"),
        config.min_contexts,
    )
    max_doc_freq = (
        col("with_entity")
        * F.pow(n_docs / col("with_entity"), 1 - config.threshold)
        * (1 + _EPSILON)
    )
    contexts = materialize(contexts.withColumn("most_docs", max_doc_freq))

    doc_freqs = docs.select(
        explode(_expand_term_forms(words("text"), config)).alias("form")
    ).groupBy("form")
    doc_freqs = doc_freqs.agg(count("*").alias("with_form"))
    rare_forms = doc_freqs.filter(
        col("with_form").between(
            config.min_contexts, contexts.agg(F.max("most_docs")).first()[0]
        )
    )
    tile_counts = contexts.groupBy("text_hash").agg(
        ceil(count("*") / _ENTITIES_PER_TILE).alias("n_tiles")
    )
    occurrences = text_features.join(tile_counts, "text_hash").select(
        "text_hash", "n_tiles", explode("forms").alias("form")
    )
    occurrences = materialize(
        join_lookup(occurrences, materialize(rare_forms), "form", "inner")
    )

    form_fingerprints = occurrences.groupBy("form", "with_form").agg(
        bit_xor("text_hash").alias("texts")
    )
    entity_fingerprints = contexts.select(
        "texts", col("with_entity").alias("with_form")
    ).distinct()
    exclusive_forms = materialize(
        join_lookup(
            form_fingerprints, entity_fingerprints, ["texts", "with_form"], "inner"
        ).drop("texts")
    )
    remaining_occurrences = join_lookup(
        occurrences, exclusive_forms.select("form"), "form", "left_anti"
    )
    salted_occurrences = remaining_occurrences.selectExpr(
        "text_hash", "form", "with_form", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    salted_contexts = join_lookup(contexts, tile_counts, "text_hash").withColumn(
        "tile", pmod("entity", "n_tiles")
    )
    # Spark's size estimates ignore the join fan-out, so without the hint it might broadcast a side and defeat the salting.
    pairs = salted_occurrences.join(
        salted_contexts.hint("shuffle_merge"), ["text_hash", "tile"]
    ).filter("with_form <= most_docs")
    return (
        pairs,
        exclusive_forms.selectExpr(
            "*", "with_form AS with_entity", "with_form AS with_both"
        ),
        n_docs,
    )


def _generalise_term(term: Column, config: DisclosureConfig) -> Column:
    return concat(substring(term, 1, config.stem_chars), lit("*"))


def _expand_term_forms(terms: Column, config: DisclosureConfig) -> Column:
    """Return the distinct terms followed by their distinct generalised stems."""

    def append_stems(distinct_terms: Column) -> Column:
        return concat(
            distinct_terms,
            array_distinct(
                transform(distinct_terms, lambda term: _generalise_term(term, config))
            ),
        )

    return bind_once(array_distinct(terms), append_stems)


def _find_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per ``text_hash`` and ``entity``, for entities that occur in at least ``min_texts`` distinct texts.

    Each row has ``n_docs`` (documents with this text), ``with_entity`` (the entity's document frequency) and ``texts``
    (a fingerprint of the entity's texts). Entities that occur in exactly the same texts give every term the same
    disclosure score, so only one representative is kept.
    """
    per_document = mentions.select("identity", "copies", "entity").distinct()
    per_text = materialize(
        per_document.groupBy("entity", "identity.text_hash").agg(
            F.sum("copies").alias("n_docs")
        )
    )
    entities = (
        per_text.groupBy("entity")
        .agg(
            count("*").alias("n_texts"),
            F.sum("n_docs").alias("with_entity"),
            bit_xor("text_hash").alias("texts"),
        )
        .filter(col("n_texts") >= min_texts)
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return join_lookup(per_text, entities, "entity", "inner")


def _weight_contexts(
    recurring_entities: DataFrame, sketches: DataFrame, min_contexts: int
) -> DataFrame:
    """Add each text's near-duplicate ``weight`` per entity, keeping entities whose total reaches ``min_contexts``."""
    weights = materialize(
        weight_near_duplicates(
            join_lookup(recurring_entities, sketches, "text_hash", "inner"), ["entity"]
        ).drop("family")
    )
    totals = weights.groupBy("entity").agg(F.sum("weight").alias("total"))
    eligible_weights = join_lookup(
        weights,
        totals.filter(col("total") >= min_contexts - _EPSILON),
        "entity",
        "left_semi",
    )
    return recurring_entities.join(eligible_weights, ["entity", "text_hash"])


def _extract_matches(rule: IdentifierRule) -> Column:
    """Return all matches of the rule's pattern in ``text``, in order. ``entity`` is null for invalid matches."""

    def build_match_struct(gaps: Column, match: Column, index: Column) -> Column:
        entity = xxhash64(lit(rule.kind), rule.value(match))
        return struct(
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            length(get(gaps, index)).alias("gap"),
            length(match).alias("length"),
            when(rule.valid(match), entity).alias("entity"),
        )

    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    gap_texts = split("text", rule.pattern)
    match_structs = bind_once(
        gap_texts,
        lambda gaps: transform(
            matches, lambda match, i: build_match_struct(gaps, match, i)
        ),
    )
    return when(col("text").rlike(rule.clue), match_structs).otherwise(array())


def _find_term_spans(docs: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return the spans of the risky terms across all texts.

    A bit filter of the terms drops nearly all other words before the join. Texts are split into passages with known
    offsets, so computing a word's offset only scans its own passage.
    """
    passages = regexp_extract_all(
        null_to_empty("text"), lit(rf"\G(?:{_GAP_AND_WORD}){{1,{_PASSAGE_WORDS}}}+"), 0
    )
    offsets = expr(
        "aggregate(passages, array(0), (ends, p) -> ends || array(element_at(ends, -1) + length(p)))"
    )
    prefix_pattern = format_string(f"^(?:{_GAP_AND_WORD}){{%d}}+", col("number") + 1)
    terms = (
        docs.select(identity().alias("identity"), passages.alias("passages"))
        .select(
            "identity",
            inline(arrays_zip("passages", offsets)).alias("passage", "offset"),
        )
        .select(
            "*",
            posexplode(regexp_extract_all("passage", lit(_WORD), 0)).alias(
                "number", "word"
            ),
        )
        .withColumn("term", lower("word"))
    )
    candidates = (
        _flag_with_bit_filter(terms, risky_terms, "term")
        .filter("possible")
        .withColumn(
            "end", col("offset") + length(regexp_substr("passage", prefix_pattern))
        )
        .selectExpr("identity", "term", "end - length(word) AS start", "end")
    )
    matched = join_lookup(candidates, risky_terms, "term", "inner")
    return matched.select(
        "identity", lit(TERM_KIND).alias("kind"), "start", "end", "replacement"
    ).distinct()


def _flag_with_bit_filter(df: DataFrame, lookup: DataFrame, key_col: str) -> DataFrame:
    """Add ``possible``, a Bloom-style test for whether the key is in ``lookup``, with false positives but no false negatives."""
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_col))
    hash_cols = {
        "filter_row": pmod(xxhash64(key_col), lit(_BIT_FILTER_ROWS)),
        "bit": bit_mask,
    }
    bit_filter = (
        lookup.withColumns(hash_cols)
        .groupBy("filter_row")
        .agg(bit_or("bit").alias("bits"))
    )
    joined = df.withColumns(hash_cols).join(broadcast(bit_filter), "filter_row", "left")
    return joined.select(
        *df.columns, expr("bits IS NOT NULL AND bits & bit != 0 AS possible")
    )


def _drop_terms_within_identifiers(spans: DataFrame) -> DataFrame:
    """Drop term spans that are fully contained in an identifier span."""
    is_term = col("kind") == TERM_KIND
    window = Window.partitionBy("identity").orderBy("start", is_term)
    with_coverage = spans.withColumn(
        "covered_to", F.max(when(~is_term, col("end"))).over(window)
    )
    return with_coverage.filter(
        ~is_term | (col("end") > coalesce("covered_to", lit(0)))
    ).drop("covered_to")
