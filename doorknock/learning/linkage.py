"""Record linkage between master contacts and listed organisations.

A contact's candidates are the organisations it shares a blocking key with: a field value or a combination of values.
Listings that differ only in spelling are one organisation. When a key matches several organisations, as with a
switchboard number or a common name, every refined key (a more specific combination of the contact's values) is tried,
also with each listed name that is within typo distance of the contact's. A contact is never paired with a whole block,
since choosing between organisations that none of its values distinguishes would be a guess. The exception is when they
share its name and its website or phone: they are then treated as one entity with several addresses, and the contact is
linked to the most recently seen address.

As the tables grow, more contacts share a key by chance, such as a street with their neighbours. To keep those cheap,
names are compared during the blocking index lookup, and a refined key is only generated if the base keys it contains
do not already determine its result.

There are no labelled links, but websites are nearly unique identifiers. Where both sides have one, website agreement
is the label for a logistic regression on name, phone, street and town similarity. The model then also classifies the
many candidates that lack a website.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    left,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    some,
    struct,
    substring_index,
    when,
    xxhash64,
)

from doorknock.functions.keys import phone_key
from doorknock.functions.text import clean, null_to_empty
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import top_one_per_group
from doorknock.operators.similarity import NAMES_PER_TILE, match_by_edit_distance
from doorknock.workspace import materialize

# A typo in a longer name leaves its prefix or suffix intact. Affix keys only supplement the full-name key.
NAME_AFFIX_LENGTH = 6
BLOCKING_KEYS = (
    ("site",),
    ("phone",),
    ("name",),
    ("street", "town"),
    ("name_start", "street"),
    ("name_end", "street"),
    ("name_start", "name_end", "town"),
)
# Matching on these fields counts as evidence for a link. The other key fields only disambiguate organisations.
EVIDENCE_FIELDS = ("site", "phone", "name")
# Each refined key contains one of the base keys above, so it adds no candidates but may narrow a block down to one.
REFINED_BLOCKING_KEYS = (
    *(
        key
        for n in range(2, 6)
        for key in combinations((*EVIDENCE_FIELDS, "street", "town"), n)
        if key not in BLOCKING_KEYS
    ),
    *(
        (affix, *other_fields)
        for affix in ("name_start", "name_end")
        for other_fields in (["phone"], ["street", "town"])
    ),
)
COMPARISON_FIELDS = ("name", "name_start", "phone", "street", "town")
FEATURES = (
    *(
        f"{field}_{feature}"
        for field in COMPARISON_FIELDS
        for feature in ("likeness", "unknown")
    ),
    "has_look_alike",
)
# One in this many contacts is held out, with all its candidates, to evaluate the model.
TEST_SPLIT_MODULUS = 5
# Maximum edit distance that counts as a typo; a transposition takes two edits.
MAX_TYPO_EDITS = 2
# In blocks of up to this many organisations all names are compared; larger blocks are searched by rarest trigrams.
MAX_SMALL_BLOCK_SIZE = 256

_SITE_KIND, _NAME_KIND, _ADDRESS_KIND = (
    1 << BLOCKING_KEYS.index(key) for key in [("site",), ("name",), ("street", "town")]
)
# Extra bit in the ``listed`` bitmask: a name at the record's address may share a prefix or suffix with its own.
_SIMILAR_NEIGHBOUR_BIT = 1 << len(BLOCKING_KEYS)
_NAME_AFFIX_COLUMNS = ("name_start", "name_end")
_VARIANT_COLUMNS = ("row_id", *EVIDENCE_FIELDS, "street", "town", "listed", "shared")


def normalise_listings(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Normalise listings and assign an ``org_id`` shared by all spellings of a name and street address.

    A listing without an address is grouped with the address listed for its name, if there is exactly one. Repeated
    captures of a listing in a location are deduplicated, keeping the latest timestamp.
    """
    with_location = join_lookup(
        listings, searches.select("search_id", "location"), "search_id"
    )
    deduplicated = with_location.groupBy(
        "org_name", "address", "phone", "website", "location"
    ).agg(F.max("captured_at").alias("captured_at"))
    normalised = _normalise_records(
        materialize(deduplicated), "org_name", "address", "captured_at"
    ).withColumns(
        {
            "owner": coalesce("name", "org_name"),
            "place": expr("coalesce(street, nullif(lower(address), ''))"),
        }
    )
    unique_addresses = normalised.groupBy("owner").agg(
        expr("if(min(place) = max(place), min(place), NULL) AS only_place")
    )
    missing_address = join_lookup(
        normalised.filter("place IS NULL"), unique_addresses, "owner"
    )
    with_org_id = missing_address.unionByName(
        normalised.filter("place IS NOT NULL"), allowMissingColumns=True
    ).withColumn("org_id", xxhash64("owner", coalesce("place", "only_place")))
    return with_org_id.drop("owner", "place", "only_place")


def normalise_contacts(contacts: DataFrame) -> DataFrame:
    """Normalise contacts and flag those that are ``held_out`` of training."""
    return _normalise_records(contacts, "row_id").withColumn(
        "held_out", expr(f"pmod(xxhash64(row_id), {TEST_SPLIT_MODULUS}) = 0")
    )


def find_candidates(
    listings: DataFrame,
    contacts: DataFrame,
    tile_names: int = NAMES_PER_TILE,
    few_holders: int = MAX_SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return one row per candidate pair of normalised contact and organisation, with its comparison features.

    ``same_website`` is null unless both sides have a conclusive website: one shared by organisations with different
    names only counts if the name matches too. ``found_without_website`` marks pairs found by a key without the website.
    ``nearly_proven`` marks pairs that share a website and whose names are within typo distance.
    """
    blocking_index = materialize(_build_blocking_index(listings, few_holders))
    large_block_keys = materialize(blocking_index.filter("is_crowded").select("clue"))
    large_blocks = materialize(
        join_lookup(
            _explode_blocking_keys(listings, BLOCKING_KEYS, "org_id", "name"),
            large_block_keys,
            "clue",
            "left_semi",
        )
    )
    matched_contacts = materialize(_join_blocking_index(contacts, blocking_index))
    originals = matched_contacts.filter("is_open").select(
        *_VARIANT_COLUMNS, lit(True).alias("as_typed")
    )
    name_variants = _expand_name_variants(
        matched_contacts, large_blocks, tile_names
    ).withColumn("as_typed", lit(False))
    refined_matches = _match_refined_keys(
        _with_shared_key_flags(listings, blocking_index, large_blocks),
        originals.unionByName(name_variants),
    )
    pairs = _build_ambiguous_pairs(
        matched_contacts.filter("is_open"), refined_matches
    ).unionByName(_build_unambiguous_pairs(matched_contacts.filter("NOT is_open")))
    latest_value_aggs = [
        expr(
            f"max(if({field} != '', (captured_at, {field}), NULL)).{field} AS listed_{field}"
        )
        for field in (*EVIDENCE_FIELDS, "street", "town", "org_name", "address")
    ]
    enriched_pairs = join_lookup(
        pairs, listings.groupBy("org_id").agg(*latest_value_aggs), "org_id", "inner"
    ).withColumn("listed_name_start", left("listed_name", lit(NAME_AFFIX_LENGTH)))
    return _with_name_affixes(enriched_pairs).select(
        "row_id",
        null_to_empty("listed_org_name").alias("org_name"),
        null_to_empty("listed_address").alias("address"),
        expr("proven OR nullif(site = listed_site, true) AS same_website"),
        expr(
            f"by_site AND levenshtein(name, listed_name) <= {MAX_TYPO_EDITS} AS nearly_proven"
        ),
        "held_out",
        "found_without_website",
        "has_look_alike",
        *(
            feature
            for field in COMPARISON_FIELDS
            for feature in _similarity_features(field)
        ),
    )


def fit(candidates: DataFrame) -> PipelineModel:
    """Train the match model on the candidates whose websites can be compared.

    Features are rounded, so training runs on counts of their few distinct combinations. Two synthetic pairs,
    one full match and one full mismatch, act as a prior in case the data contains only one class.
    """
    labelled = candidates.filter("same_website IS NOT NULL AND NOT held_out")
    counts = labelled.groupBy(
        *FEATURES, col("same_website").cast("double").alias("label")
    ).count()
    prior = candidates.sparkSession.range(2, numPartitions=1).selectExpr(
        *(
            f"double({'id' if name.endswith('likeness') else 0}) AS {name}"
            for name in FEATURES
        ),
        "double(id) AS label",
        "1L AS count",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(counts.unionByName(prior)))


def score(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each candidate's ``match_probability``, which is predicted without comparing websites."""
    probability = vector_to_array("probability")[1]
    return model.transform(candidates).select(
        *candidates.columns, probability.alias("match_probability")
    )


def select_best_links(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each contact's most likely organisation among those that share its website or reach the threshold.

    A website shared by several organisations only counts if the names are within typo distance.
    """
    accepted = scored.filter(
        expr("same_website OR nearly_proven") | (col("match_probability") >= threshold)
    )
    best_links = top_one_per_group(
        accepted, ["row_id"], [desc("match_probability"), "org_name", "address"]
    )
    return best_links.select(
        "row_id", "org_name", "address", "match_probability", "same_website"
    )


def evaluate_linkage(
    scored: DataFrame, listings: DataFrame, contacts: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row of metrics for held-out contacts, linked without the websites that serve as ground truth.

    Recall is over all ``n_test`` held-out contacts whose website is listed under their name, under a single name, or
    else under a name within typo distance of theirs. It therefore includes contacts that match no other blocking key.
    Precision is over the links that can be verified by website.
    """
    with_site = listings.dropna(subset="site")
    single_name_sites = (
        with_site.groupBy("site")
        .agg(expr("min(name) <=> max(name) AS is_sole"))
        .filter("is_sole")
    )
    test_contacts = contacts.filter("held_out AND site IS NOT NULL")
    site_name_matches = join_lookup(
        test_contacts,
        with_site.select("site", "name").distinct(),
        ["site", "name"],
        "left_semi",
    )
    confirmed_ids = materialize(
        join_lookup(test_contacts, single_name_sites, "site", "left_semi")
        .unionByName(site_name_matches)
        .select("row_id")
    )
    link_columns = ["row_id", "org_name", "address"]
    typo_links = (
        scored.filter("held_out AND nearly_proven")
        .join(confirmed_ids, "row_id", "left_anti")
        .select(link_columns)
        .distinct()
    )
    ground_truth = confirmed_ids.union(typo_links.select("row_id")).selectExpr(
        "row_id", "true AS listed"
    )
    predicted_matches = scored.filter(
        f"held_out AND found_without_website AND match_probability >= {threshold}"
    )
    links = select_best_links(predicted_matches, threshold).join(
        typo_links.withColumn("mistyped", lit(True)), link_columns, "left"
    )
    labelled_links = links.withColumn(
        "same_website", coalesce("mistyped", "same_website")
    )
    return (
        ground_truth.distinct()
        .join(labelled_links, "row_id", "full")
        .selectExpr(
            "count_if(listed) AS n_test",
            "try_divide(count_if(same_website), count(same_website)) AS precision",
            "try_divide(count_if(listed AND same_website), count_if(listed)) AS recall",
        )
    )


def _normalise_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalise the comparison fields of contacts or listings; empty values become null."""

    def strip_non_alphanumeric(text: Column) -> Column:
        return regexp_replace(text, r"[^\p{L}\p{N}]+", "")

    base_name = regexp_replace(clean("org_name"), r"^the\s|\([^()]*\)", "")
    site = regexp_extract(
        clean("website"), r"^(?:https?://)?(?:www\.)?([^/?#\s.]+\.[^?#\s]+)", 1
    )
    fields = {
        "name": strip_non_alphanumeric(base_name),
        "street": strip_non_alphanumeric(
            regexp_extract(lower("address"), r"\b\d+ +\p{L}+", 0)
        ),
        "town": strip_non_alphanumeric(substring_index(lower("location"), ",", 1)),
        "site": regexp_replace(site, r"(?:/contact|/index\.html?)?/?$", ""),
    }
    normalised = records.select(
        *passthrough_columns,
        phone_key().alias("phone"),
        *(value.alias(name) for name, value in fields.items()),
    )
    return _with_name_affixes(
        normalised.withColumns({name: nullif(name, lit("")) for name in fields})
    )


def _with_name_affixes(records: DataFrame) -> DataFrame:
    affix_length = lit(NAME_AFFIX_LENGTH)
    return records.withColumns(
        {
            "name_start": left("name", affix_length),
            "name_end": right("name", affix_length),
        }
    )


def _key_type_bitmask(
    blocking_keys: Sequence[Sequence[str]], predicate: Callable[[set[str]], bool]
) -> int:
    """Return a bitmask of the key types whose fields satisfy the predicate."""
    return sum(
        1 << index
        for index, fields in enumerate(blocking_keys)
        if predicate(set(fields))
    )


def _evidence_flags(blocking_keys: Sequence[Sequence[str]]) -> list[Column]:
    """Return ``by_site``, ``by_phone`` and ``by_name``: whether the key type in ``kind`` includes each field."""

    def includes_field(field: str) -> Column:
        return (
            col("kind").bitwiseAND(
                _key_type_bitmask(blocking_keys, lambda fields: field in fields)
            )
            != 0
        )

    return [includes_field(field).alias(f"by_{field}") for field in EVIDENCE_FIELDS]


def _refined_key_condition(finer: Sequence[str]) -> str:
    """Build a SQL predicate for whether a refined key can add information, given the ``listed`` and ``shared`` masks.

    A refined key can only match if every base key it contains does. If one of those matches a single organisation,
    the refined key matches the same one, so only additional ``EVIDENCE_FIELDS`` add information.
    """
    listed_mask = _key_type_bitmask(BLOCKING_KEYS, set(finer).issuperset)
    shared_mask = listed_mask & _key_type_bitmask(
        BLOCKING_KEYS,
        lambda fields: not fields.union(EVIDENCE_FIELDS).issuperset(finer),
    )
    if listed_mask & _ADDRESS_KIND and set(finer).intersection(_NAME_AFFIX_COLUMNS):
        listed_mask |= _SIMILAR_NEIGHBOUR_BIT
    return f"((listed & {listed_mask}) = {listed_mask} AND (shared & {shared_mask}) = {shared_mask})"


def _explode_blocking_keys(
    records: DataFrame,
    blocking_keys: Sequence[Sequence[str]],
    *passthrough_columns: str,
    only: Callable[[Sequence[str]], str] | None = None,
) -> DataFrame:
    """Return a row per record and key with no null fields, with the key's hash (``clue``) and type bit (``kind``)."""

    def build_key_expr(index: int, fields: Sequence[str]) -> str:
        condition = " AND ".join(
            [
                only(fields) if only else "true",
                *(f"{field} IS NOT NULL" for field in fields),
            ]
        )
        return f"if({condition}, xxhash64({index}, {', '.join(fields)}), NULL)"

    explode_expr = f"posexplode(array({', '.join(build_key_expr(index, fields) for index, fields in enumerate(blocking_keys))}))"
    exploded = records.selectExpr(
        *passthrough_columns, f"{explode_expr} AS (number, clue)"
    ).filter("clue IS NOT NULL")
    return exploded.selectExpr(
        "clue", *passthrough_columns, "shiftleft(1, number) AS kind"
    )


def _build_blocking_index(listings: DataFrame, few_holders: int) -> DataFrame:
    """Map each key to its only ``org_id``, a small block's ``holders`` and ``names``, or ``is_crowded`` if large."""
    org_rank = dense_rank().over(Window.partitionBy("clue").orderBy("org_id"))
    listing_keys = _explode_blocking_keys(
        listings, BLOCKING_KEYS, "org_id", "name"
    ).withColumn("place", org_rank)
    is_small_block = f"max(place) BETWEEN 2 AND {few_holders}"
    return (
        listing_keys.filter(col("place") <= max(few_holders, 1) + 1)
        .groupBy("clue", "kind")
        .agg(
            expr("if(max(place) = 1, min(org_id), NULL) AS org_id"),
            expr(f"if({is_small_block}, collect_set(org_id), NULL) AS holders"),
            expr(f"if({is_small_block}, collect_set(name), NULL) AS names"),
            expr(f"max(place) > 1 AND NOT {is_small_block} AS is_crowded"),
        )
    )


def _join_blocking_index(contacts: DataFrame, blocking_index: DataFrame) -> DataFrame:
    """Return the contacts that may have a candidate, without name affixes and with a summary of their key matches.

    ``listed`` and ``shared`` are bitmasks of the key types that match any and several organisations. ``sole`` holds the
    unique matches, ``spellings`` the names within typo distance in small blocks, and ``crowded`` the keys of large
    blocks that still need a fuzzy name search. ``is_open`` marks contacts for which refined keys may add information.
    """
    contact_keys = _explode_blocking_keys(
        contacts, BLOCKING_KEYS, "row_id", "name"
    ).selectExpr("clue", "row_id", f"if(kind = {_NAME_KIND}, NULL, name) AS name")
    similar_names = F.filter(
        "names",
        lambda listed_name: levenshtein("name", listed_name, MAX_TYPO_EDITS) >= 0,
    )
    affix_conditions = (
        f"{side}(known, {NAME_AFFIX_LENGTH}) = {side}(name, {NAME_AFFIX_LENGTH})"
        for side in ("left", "right")
    )
    has_similar_neighbour = f"kind = {_ADDRESS_KIND} AND (names IS NULL OR exists(names, known -> {' OR '.join(affix_conditions)}))"
    # Hashes take many times their stored size in memory, so without the hint Spark might broadcast too large a table.
    key_matches = contact_keys.join(
        blocking_index.hint("shuffle_merge"), "clue"
    ).select(
        "org_id",
        "row_id",
        expr(
            f"kind | if({has_similar_neighbour}, {_SIMILAR_NEIGHBOUR_BIT}, 0) AS kind"
        ),
        expr("if(is_crowded AND name IS NOT NULL, clue, NULL) AS crowded"),
        when(expr("NOT array_contains(names, name)"), similar_names).alias("spellings"),
    )
    # A contact's keys come from different tasks, so partial aggregation before the shuffle would only widen the rows.
    match_summary = (
        key_matches.repartition("row_id")
        .groupBy("row_id")
        .agg(
            expr("bit_or(kind) AS listed"),
            expr("bit_or(if(org_id IS NULL, kind, 0)) AS shared"),
            expr("collect_list(if(org_id IS NULL, NULL, (kind, org_id))) AS sole"),
            expr("array_distinct(flatten(collect_list(spellings))) AS spellings"),
            expr("collect_set(crowded) AS crowded"),
        )
    )
    is_refinable = " OR ".join(
        [
            "size(spellings) + size(crowded) > 0",
            *map(_refined_key_condition, REFINED_BLOCKING_KEYS),
        ]
    )
    flagged = match_summary.withColumn(
        "is_open", expr(f"shared != 0 AND ({is_refinable})")
    )
    return contacts.drop(*_NAME_AFFIX_COLUMNS).join(
        flagged.filter("size(sole) > 0 OR is_open"), "row_id"
    )


def _expand_name_variants(
    matched_contacts: DataFrame, large_blocks: DataFrame, tile_names: int
) -> DataFrame:
    """Return a row per contact and listed name within typo distance of its own, drawn from its shared blocks.

    A name that occurs in the block itself is not treated as a typo. In large blocks, names are deduplicated before
    comparison. The substituted name is flagged as listed, and conservatively as shared.
    """
    contact_keys = matched_contacts.withColumn("key", explode("crowded"))
    block_names = (
        large_blocks.dropna(subset="name").selectExpr("clue AS key", "name").distinct()
    )
    known_names = materialize(
        join_lookup(
            block_names, contact_keys.select("key").distinct(), "key", "left_semi"
        )
    )
    unmatched_names = materialize(
        contact_keys.select("key", "name").subtract(known_names)
    )
    large_block_variants = join_lookup(
        contact_keys,
        match_by_edit_distance(
            unmatched_names, known_names, MAX_TYPO_EDITS, tile_names
        ),
        ["key", "name"],
        "inner",
    )
    variants = matched_contacts.withColumn(
        "known_name", explode("spellings")
    ).unionByName(large_block_variants.drop("key"))
    updated_masks = {
        column: col(column).bitwiseOR(_NAME_KIND) for column in ("listed", "shared")
    }
    return (
        variants.withColumns({"name": col("known_name"), **updated_masks})
        .select(*_VARIANT_COLUMNS)
        .distinct()
    )


def _with_shared_key_flags(
    listings: DataFrame, blocking_index: DataFrame, large_blocks: DataFrame
) -> DataFrame:
    """Add the key type bitmasks ``listed`` (all bits set) and ``shared`` (keys in common with other organisations).

    The name key is always flagged as shared, as it is for the contacts' name variants.
    """
    block_members = blocking_index.selectExpr(
        "explode(holders) AS org_id", "kind"
    ).union(large_blocks.select("org_id", "kind"))
    shared_masks = block_members.groupBy("org_id").agg(bit_or("kind").alias("shared"))
    return _with_name_affixes(
        join_lookup(listings, shared_masks, "org_id")
    ).withColumns(
        {"listed": lit(~0), "shared": expr(f"coalesce(shared, 0) | {_NAME_KIND}")}
    )


def _match_refined_keys(listings: DataFrame, contact_variants: DataFrame) -> DataFrame:
    """Match each useful refined key to its only organisation (``is_sole``), or to the latest if ``is_one_body``."""
    is_same_entity = expr("by_name AND (by_site OR by_phone)")
    listing_keys = _explode_blocking_keys(
        listings,
        REFINED_BLOCKING_KEYS,
        "org_id",
        "captured_at",
        only=_refined_key_condition,
    )
    refined_index = (
        listing_keys.select("*", *_evidence_flags(REFINED_BLOCKING_KEYS))
        .groupBy("clue")
        .agg(
            F.max(struct(when(is_same_entity, col("captured_at")), "org_id"))[
                "org_id"
            ].alias("org_id"),
            expr("min(org_id) = max(org_id) AS is_sole"),
            F.min("kind").alias("kind"),
        )
    )
    contact_keys = _explode_blocking_keys(
        _with_name_affixes(contact_variants),
        REFINED_BLOCKING_KEYS,
        "row_id",
        "as_typed",
        only=_refined_key_condition,
    )
    lookup_keys = (
        contact_keys.select("*", *_evidence_flags(REFINED_BLOCKING_KEYS))
        .filter("as_typed OR by_name")
        .select(contact_keys.columns)
    )
    # Joining on ``kind`` too lets Spark split a skewed key, like the hash in ``join_lookup``, but shuffles less data.
    key_matches = lookup_keys.join(refined_index, ["clue", "kind"]).select(
        "*", *_evidence_flags(REFINED_BLOCKING_KEYS)
    )
    return key_matches.withColumn("is_one_body", is_same_entity).filter(
        "is_sole OR is_one_body"
    )


def _build_ambiguous_pairs(matched_contacts: DataFrame, finer: DataFrame) -> DataFrame:
    """Pair each contact with the organisations matched by its unique or refined keys, and aggregate the evidence."""
    unique_matches = matched_contacts.selectExpr("row_id", "inline(sole)").select(
        "row_id", "org_id", *_evidence_flags(BLOCKING_KEYS)
    )
    common_columns = ["row_id", "org_id", "by_site"]
    all_matches = finer.selectExpr(
        *common_columns, "by_name", "is_sole", "as_typed", "is_one_body"
    ).union(
        unique_matches.selectExpr(*common_columns, "by_name", "true", "true", "false")
    )
    has_address = some(expr("is_sole AND is_one_body")).over(
        Window.partitionBy("row_id", "by_site")
    )
    return (
        all_matches.repartition("row_id")
        .withColumn("has_address", has_address)
        .filter("is_sole OR NOT has_address")
        .selectExpr(
            *common_columns,
            "by_name AND as_typed AS by_name",
            "is_sole AND as_typed AS is_sole",
        )
        .groupBy("row_id", "org_id")
        .agg(
            expr(
                "some(by_site AND is_sole) OR (some(by_site) AND some(by_name)) AS proven"
            ),
            expr("some(by_site) AS by_site"),
            expr("some(NOT by_site) AS found_without_website"),
            expr("double(every(by_site OR NOT is_sole)) AS has_look_alike"),
        )
        .join(matched_contacts, "row_id")
    )


def _build_unambiguous_pairs(matched_contacts: DataFrame) -> DataFrame:
    """Build pairs like ``_build_ambiguous_pairs``, without a shuffle, for contacts that only have unique matches."""
    by_site = expr(
        f"exists(sole, hit -> hit.org_id = org_id AND hit.kind = {_SITE_KIND})"
    )
    by_other_key = expr(
        f"exists(sole, hit -> hit.org_id = org_id AND hit.kind != {_SITE_KIND})"
    )
    return matched_contacts.withColumn(
        "org_id", explode(array_distinct("sole.org_id"))
    ).withColumns(
        {
            "proven": by_site,
            "by_site": by_site,
            "found_without_website": by_other_key,
            "has_look_alike": (~by_other_key).cast("double"),
        }
    )


def _similarity_features(field: str) -> list[Column]:
    """Return a field's similarity from 0 to 1 (by edit distance, or equality for phones) and a missing-value flag."""
    contact_column = field
    listing_column = f"listed_{field}"
    normalised_distance = f"levenshtein({contact_column}, {listing_column}) / greatest(length({contact_column}), length({listing_column}))"
    similarity = (
        f"double({contact_column} = {listing_column})"
        if field == "phone"
        else f"round(1 - {normalised_distance}, 1)"
    )
    return [
        expr(f"coalesce({similarity}, 0D) AS {field}_likeness"),
        expr(
            f"double({contact_column} IS NULL OR {listing_column} IS NULL) AS {field}_unknown"
        ),
    ]
