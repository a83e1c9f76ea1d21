"""Distributed join between a table of regular expressions and a table of values that avoids a full cross join.

Most patterns require some literal text: ``^upper (hal|mal)verne`` can only match values containing "upper " and
"verne". For each alternative of a pattern, the required trigram that occurs in the fewest values becomes its anchor.
Patterns and values are equi-joined on the anchor, and the regex is evaluated only on those candidate pairs. A pattern
with no required trigram, such as ``[0-9]+``, is replicated to every hash bucket and evaluated against all values.
Neither path misses a match.

Free text is almost entirely distinct, so counting its trigrams would cost an extra pass. For free text, the anchor is
instead the trigram required by the fewest patterns, and the rows are matched in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    collect_set,
    concat,
    contains,
    exists,
    explode,
    explode_outer,
    expr,
    forall,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from doorknock.functions.patterns import (
    pattern_to_literal,
    fold_case,
    contains_row_pattern,
)
from doorknock.functions.text import ColumnOrName, trigrams
from doorknock.operators.joins import join_lookup
from doorknock.workspace import (
    get_fixed_partition_count,
    materialize,
    create_settings_table,
)

# Regex constructs that can match variable text, innermost first: escapes without arguments, character classes,
# nested groups, and quantified tokens. Each is replaced with a dot.
_NON_LITERAL_SYNTAX = (
    r"\\[\p{Punct} dDwWsSbB]",
    r"\[[^\[\]\\]+\]",
    *[r"\((?:\?:|(?!\?))[^()\[\]\\]*\)"] * 3,
    r"[^|()\[\]\\](?:[?*+]|\{[0-9,]+\})++",
)
# Any remaining syntax, such as inline flags or quoting, could change the meaning of the rest of the pattern.
_UNSUPPORTED_SYNTAX = r"[\\()\[\]{}?*+]"


def extract_required_trigrams(pattern: ColumnOrName) -> Column:
    """For each alternative of a valid pattern, return case-folded trigrams that any matching text must contain.

    Extraction is conservative: unsupported syntax yields no required trigrams.
    """
    for syntax_regex in _NON_LITERAL_SYNTAX:
        pattern = regexp_replace(pattern, syntax_regex, ".")
    simplified = regexp_replace(pattern, f"(?s)^.*{_UNSUPPORTED_SYNTAX}.*", ".")
    return transform(
        split(simplified, r"\|"),
        lambda alternative: F.filter(
            trigrams(fold_case(alternative)), lambda gram: ~gram.rlike("[.^$]")
        ),
    )


def has_required_trigrams(pattern: ColumnOrName) -> Column:
    """Check whether every alternative of a valid pattern has at least one required trigram."""
    return forall(extract_required_trigrams(pattern), lambda grams: size(grams) > 0)


def join_patterns(
    values: DataFrame, patterns: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``values`` to every ``pattern`` that matches its ``value``, ignoring case.

    The ``within`` columns are additional equi-join keys. Both inputs must be deduplicated and the patterns valid.
    Null values and patterns never match. ``values`` is scanned twice, so it should be materialized.
    """
    matches = generate_candidate_pairs(values, patterns, within).filter(
        contains_row_pattern("value", "_folded", "pattern", "_word")
    )
    return matches.select(*values.columns, "pattern").distinct()


def generate_candidate_pairs(
    values: DataFrame, patterns: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the candidate value-pattern pairs to evaluate, with one row per shared anchor."""
    n_buckets = get_fixed_partition_count(values.sparkSession)
    join_keys = [*within, "_anchor"]

    def build_bucket_key(bucket_id: Column) -> Column:
        return concat(lit("block "), bucket_id)

    value_bucket = build_bucket_key(pmod(xxhash64("value"), lit(n_buckets)))
    value_anchors = values.filter("value IS NOT NULL").withColumn(
        "_folded", fold_case("value")
    )
    value_anchors = value_anchors.withColumn(
        "_anchor", explode(array_append(trigrams("_folded"), value_bucket))
    )
    trigram_counts = _explode_required_trigrams(patterns, within).join(
        value_anchors.groupBy(join_keys).count(), join_keys, "left"
    )
    rarest_anchors = trigram_counts.groupBy(*within, "pattern", "alternative").agg(
        _rarest_anchor()
    )
    all_buckets = transform(sequence(lit(0), lit(n_buckets - 1)), build_bucket_key)
    anchors = explode(
        when(isnull("_anchor"), all_buckets).otherwise(array("_anchor"))
    ).alias("_anchor")
    pattern_anchors = rarest_anchors.select(
        *within, "pattern", pattern_to_literal("pattern").alias("_word"), anchors
    )
    return join_lookup(value_anchors, pattern_anchors, join_keys, "inner")


def search_texts(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each row once with the empty ``pattern``, plus once per pattern that matches its ``text``.

    The patterns must be distinct and valid; the caller must handle those that fail ``has_required_trigrams``. The
    input is scanned once and duplicate rows are preserved. Rows with null text are dropped.
    """
    matches = generate_text_candidates(df, patterns).filter(
        contains_row_pattern("text", "_folded", "pattern", "_word")
    )
    return matches.select(*df.columns, "pattern")


def generate_text_candidates(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the candidate row-pattern pairs to evaluate, keeping each pair only for its first shared anchor."""
    text_anchors = df.withColumn("_folded", fold_case("text"))
    text_anchors = text_anchors.withColumn(
        "_anchor", explode(array_append(trigrams("_folded"), ""))
    )
    candidates = join_lookup(
        text_anchors, materialize(_select_pattern_anchors(patterns)), "_anchor", "inner"
    )
    return candidates.filter(
        ~exists("_earlier", lambda anchor: contains("_folded", anchor))
    )


def _select_pattern_anchors(patterns: DataFrame) -> DataFrame:
    """Return one row per pattern and anchor, with the pattern's preceding anchors in ``_earlier``.

    Patterns that fail ``has_required_trigrams`` are skipped. The empty pattern is added with an empty anchor.
    """
    required_trigrams = _explode_required_trigrams(
        patterns.filter(has_required_trigrams("pattern"))
    )
    trigram_counts = join_lookup(
        required_trigrams, required_trigrams.groupBy("_anchor").count(), "_anchor"
    )
    rarest_anchors = (
        trigram_counts.groupBy("pattern", "alternative")
        .agg(_rarest_anchor())
        .drop("alternative")
    )
    rarest_anchors = rarest_anchors.union(
        create_settings_table(
            patterns.sparkSession, [("", "")], "pattern string, _anchor string"
        )
    )
    anchor_lists = rarest_anchors.groupBy("pattern").agg(
        sort_array(collect_set("_anchor")).alias("anchors")
    )
    return anchor_lists.selectExpr("*", "posexplode(anchors) AS (no, _anchor)").select(
        "pattern",
        "_anchor",
        pattern_to_literal("pattern").alias("_word"),
        expr("slice(anchors, 1, no) AS _earlier"),
    )


def _explode_required_trigrams(
    patterns: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per required trigram of each ``alternative``, or one with a null ``_anchor`` if it has none."""
    return (
        patterns.filter("pattern IS NOT NULL")
        .select(
            *within,
            "pattern",
            posexplode(extract_required_trigrams("pattern")).alias(
                "alternative", "grams"
            ),
        )
        .select(
            *within, "pattern", "alternative", explode_outer("grams").alias("_anchor")
        )
    )


def _rarest_anchor() -> Column:
    return expr("min_by(_anchor, (coalesce(count, 0), _anchor)) AS _anchor")
