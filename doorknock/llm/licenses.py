"""License detection as an exact set-similarity join of text blocks and templates, using only built-in functions.

The prefix, length and positional filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection" (2008), adapted to containment. They prune only pairs that cannot reach the threshold.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from doorknock.functions.text import null_to_empty
from doorknock.functions.values import nested_literal
from doorknock.llm.license_templates import TEMPLATES, LicenseTemplate
from doorknock.workspace import materialize, create_settings_table

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OOV_TOKEN_ID = 0
_PREFIX_SCHEMA = (
    "rank int, template_left int, overlap int, template_ranks array<int>, phrase array<int>, "
    "template int, label string, verbatim boolean"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    stride: int = 48,
) -> DataFrame:
    """Match text blocks against license templates, returning ``doc_id``, ``n_words`` and ``matches`` for each row.

    Blocks start every ``stride`` words and are twice that long, so a notice is always fully contained in some block,
    regardless of line breaks. A block matches a template if it contains at least a ``threshold`` fraction of the
    template's distinct words. A verbatim template requires the exact phrase, starting in the block's first half.

    Each match contains ``block_start``, the ``template`` index and ``label``, the ``containment`` score, and
    ``places``, the positions in the block's first half where an exact occurrence starts. Word positions are zero-based.

    Null or empty text has no words and no matches. Rows with null or duplicate ids are scanned normally, columns
    other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    template_words = [
        re.findall(_WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if not template_words or not all(
        0 < len(words) <= stride for words in template_words
    ):
        raise ValueError(
            f"there must be templates, each of 1 to {stride} words; longer ones need a larger stride"
        )
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = sorted({word for words in template_words for word in words})
    token_ids = {word: token for token, word in enumerate(vocabulary, 1)}
    phrases = [[token_ids[word] for word in words] for words in template_words]

    tokenised = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _tokenise(vocabulary).alias("tokens"),
    )
    tokenised = materialize(
        tokenised.withColumn("n_words", size("tokens").cast("bigint"))
    )
    token_ranks = _rank_tokens_by_frequency(tokenised, len(vocabulary))
    prefixes = _template_prefixes(templates, phrases, token_ranks, threshold)
    probes = _block_prefixes(
        tokenised,
        token_ranks,
        stride,
        least_overlap=min(overlap for _, _, overlap, *_ in prefixes),
    )

    candidates = (
        probes.join(
            broadcast(
                create_settings_table(docs.sparkSession, prefixes, _PREFIX_SCHEMA)
            ),
            "rank",
        )
        .filter("size(block_ranks) >= overlap")
        .filter("least(block_left, template_left) >= overlap")
    )
    matches = (
        _verify_candidates(candidates, stride)
        .groupBy("row")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    return tokenised.join(matches, "row", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _tokenise(vocabulary: list[str]) -> Column:
    """Encode the text as token ids. Out-of-vocabulary words never contribute to an overlap, so they share one id."""
    vocabulary_array = nested_literal(vocabulary, "array<string>")
    words = regexp_extract_all(
        translate(null_to_empty("text"), ascii_uppercase, ascii_lowercase),
        lit(_WORD),
        0,
    )

    def to_token_id(word: Column) -> Column:
        return when(
            word.isin(vocabulary), array_position(vocabulary_array, word).cast("int")
        ).otherwise(_OOV_TOKEN_ID)

    return transform(words, to_token_id)


def _rank_tokens_by_frequency(tokenised: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's rank by ascending document frequency. Collects one count per token to the driver."""
    doc_frequencies = dict(
        tokenised.select(explode(array_distinct("tokens")))
        .groupBy("col")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(n_tokens + 1), key=lambda token: doc_frequencies.get(token, 0)
    )
    return sorted(range(n_tokens + 1), key=tokens_by_frequency.__getitem__)


def _template_prefixes(
    templates: Sequence[LicenseTemplate],
    phrases: list[list[int]],
    token_ranks: list[int],
    threshold: float,
) -> list[tuple]:
    """Return one row per template prefix token: enough of the rarest tokens that any matching block contains one."""
    rows = []
    for template_id, (template, phrase) in enumerate(zip(templates, phrases)):
        ranks = sorted({token_ranks[token] for token in phrase})
        overlap = (
            len(ranks)
            if template.verbatim
            else math.ceil(Fraction(str(threshold)) * len(ranks))
        )
        for position, rank in enumerate(ranks[: len(ranks) - overlap + 1]):
            rows.append(
                (
                    rank,
                    len(ranks) - position,
                    overlap,
                    ranks,
                    phrase,
                    template_id,
                    template.label,
                    template.verbatim,
                )
            )
    return rows


def _block_prefixes(
    tokenised: DataFrame, token_ranks: list[int], stride: int, least_overlap: int
) -> DataFrame:
    """Return one row per block prefix token (rarest first), with the number of tokens remaining from that position."""
    starts = sequence(lit(0), greatest(size("tokens") - 1, lit(0)), lit(stride))
    blocks = transform(starts, lambda start: F.slice("tokens", start + 1, 2 * stride))
    rank_lookup = nested_literal(token_ranks, "array<int>")
    distinct_tokens = array_distinct(array_remove("block", _OOV_TOKEN_ID))
    prefix = F.slice(
        "block_ranks", 1, greatest(size("block_ranks") - least_overlap + 1, lit(0))
    )
    return (
        tokenised.select("row", posexplode(blocks).alias("block_no", "block"))
        .withColumn(
            "block_ranks",
            sort_array(
                transform(distinct_tokens, lambda token: get(rank_lookup, token))
            ),
        )
        .select("*", posexplode(prefix).alias("place", "rank"))
        .withColumn("block_left", size("block_ranks") - col("place"))
    )


def _verify_candidates(candidates: DataFrame, stride: int) -> DataFrame:
    """Filter candidates to true matches, deduplicating pairs by keeping the row joined on their rarest shared token."""
    shared_ranks = array_intersect("block_ranks", "template_ranks")
    block_start = col("block_no").cast("bigint") * stride
    phrase_offsets = expr(
        f"filter(sequence(0, {stride - 1}), start -> slice(block, start + 1, size(phrase)) = phrase)"
    )
    match = struct(
        block_start.alias("block_start"),
        "template",
        "label",
        (size(shared_ranks) / size("template_ranks")).alias("containment"),
        transform(phrase_offsets, lambda offset: block_start + offset).alias("places"),
    )
    return (
        candidates.filter(
            (size(shared_ranks) >= col("overlap"))
            & (array_min(shared_ranks) == col("rank"))
        )
        .withColumn("match", explode(array(match)))
        .filter("NOT verbatim OR size(match.places) > 0")
    )
