"""Group rare spelling variants of a word under its most frequent spelling.

A single edit leaves one half of a word intact, so using word halves as blocking keys puts every pair of words at edit
distance 1 in a common block. Each block is searched with its own FM-index, so index size does not grow with the
vocabulary.
"""

import math
import re
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from doorknock.llm.documents import nest_row, unnest_row
from doorknock.llm.fm_index import WordIndex
from doorknock.operators.joins import join_lookup
from doorknock.workspace import (
    get_fixed_partition_count,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

LATIN_LETTER = r"[A-Za-z\xC0-\xFF]"
BLOCK_WORDS = 100_000

_SAMPLES_PER_BLOCK = 256
# Blocks hold fewer words when the average word length exceeds this.
_TYPICAL_WORD_LENGTH = 16
_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_PAIR_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
)


def extract_words(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts are scanned in full, and null or empty texts produce no rows. Rows with null or duplicate ids are processed
    like any other. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letter}{{{max(min_length, 1)},}}+"), 0)
    # F.translate is slow, so use it only for words that contain both an uppercase and a non-ASCII letter.
    lowercased = (
        when(octet_length("word") == length("word"), lower("word"))
        .when(
            col("word").rlike("[A-Z]"),
            translate("word", ascii_uppercase, ascii_lowercase),
        )
        .otherwise(col("word"))
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` (in code points) and ``min_count``."""
    long_words = words.filter(length("word") >= max(min_length, 1))
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, with ``n_near``, ``form``, ``form_n`` and ``root``.

    ``form`` is the most frequent of the word's ``n_near`` neighbours at edit distance 1, or null if no neighbour is at
    least ``min_ratio`` times as frequent as the word. Ties are broken by code point order. ``root`` is found by
    following ``form`` links transitively; a word without a form is its own root. Other columns are ignored, and empty
    input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    vocabulary = materialize(vocabulary.select("word", col("n").cast("bigint")))
    symmetric_pairs = find_one_edit_pairs(vocabulary, block_words).selectExpr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    )
    candidate = when(
        col("near_n") >= col("n") * min_ratio, expr("struct(-near_n AS rarity, near)")
    )
    forms = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), F.min(candidate).alias("best")
    )
    forms = materialize(
        forms.selectExpr(
            "word", "n_near", "best.near AS form", "-best.rarity AS form_n"
        )
    )
    with_roots = join_lookup(
        forms,
        _resolve_roots(forms.select("word", "form").dropna()),
        "form",
        nulls_by="word",
    )
    return vocabulary.join(with_roots, "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, form, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


def normalise_spelling(
    docs: DataFrame, groups: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Replace every spelling variant in ``groups``, the output of ``group_variants``, with its root.

    All-caps and capitalised words keep their casing, and the rest of the text is preserved byte for byte. ``groups``
    can be any size because each text is joined only with the roots of its own words. Words shorter than ``min_length``
    are not looked up, and the ``letter`` pattern must behave the same in Java and Python.

    Null texts stay null, and long texts are rewritten in full. Ids are not used, so rows with null or duplicate ids
    are kept. All other columns are unchanged, and empty input gives empty output.
    """
    nested = nest_row(docs, text_hash=xxhash64("text"))
    words = extract_words(
        nested.selectExpr("text_hash AS doc_id", "row.text"), min_length, letter
    )
    matched = join_lookup(
        words, groups.filter("root != word").select("word", "root"), "word", "inner"
    )
    roots = matched.groupBy(col("doc_id").alias("text_hash")).agg(
        collect_set(array("word", "root")).alias("roots")
    )

    @arrow_udf("binary")
    def rewrite(texts: pa.Array, pairs: pa.Array) -> pa.Array:
        replace_fn = partial(_replace_variants, word=re.compile(f"{letter}+"))
        return pa.array(
            map(replace_fn, texts.to_pylist(), pairs.to_pylist()), pa.binary()
        )

    rewritten = rewrite(
        when(isnotnull("roots"), col("row.text").cast("binary")), "roots"
    ).cast("string")
    row = col("row").withField("text", coalesce(rewritten, "row.text"))
    return unnest_row(join_lookup(nested, roots, "text_hash").withColumn("row", row))


def find_one_edit_pairs(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each pair of words that differ by one inserted or substituted code point, exactly once.

    The output columns are ``word``, ``n``, ``near`` and ``near_n``. Input words must be distinct and non-empty.
    ``block_words`` is the approximate number of words per block and does not affect the result.
    """
    n_words, n_chars = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(length(word)), 0)"
    ).first()
    n_entries = 4 * max(n_words, n_chars / _TYPICAL_WORD_LENGTH)
    n_blocks = max(
        math.ceil(n_entries / block_words),
        get_fixed_partition_count(vocabulary.sparkSession),
    )
    entries = _build_blocking_entries(vocabulary, block_words).selectExpr(
        f"int(pmod(key, {n_blocks})) AS block",
        "key",
        "word",
        "n",
        "first_half",
        "size = length(word) AS asks",
    )
    blocks = entries.repartition(n_blocks, "block").groupBy("block")
    return blocks.applyInArrow(
        _search_block, "word string, n bigint, near string, near_n bigint"
    ).distinct()


def _build_blocking_entries(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Emit a blocking ``key`` for each half of each word, for query lengths (``size``) equal to its own and one less.

    A key hashes the first ``head`` and last ``tail`` code points; the edit lies between them. When a key has more words
    than fit in a block, that middle span is halved again. These hot keys are detected by sampling, which affects only
    load balancing, not the result.
    """
    with_sizes = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    unsplit = with_sizes.filter("size > 0").selectExpr(
        "*", "0 AS head", "0 AS tail", "boolean(NULL) AS first_half"
    )
    sample_interval = max(block_words // _SAMPLES_PER_BLOCK, 1)
    entries = _split_blocking_keys(unsplit, level=0)
    finalised = []
    while True:
        can_split = expr("size - head - tail > 1")
        sample_counts = (
            entries.filter(can_split)
            .filter(f"pmod(hash(word), {sample_interval}) = 0")
            .groupBy("key")
            .count()
        )
        hot_keys = materialize(
            sample_counts.filter(col("count") * sample_interval > max(block_words, 2))
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, finalised, entries)
        flagged = join_lookup(entries, hot_keys, "key")
        is_hot = can_split & isnotnull("count")
        finalised.append(flagged.filter(~is_hot).drop("count"))
        entries = materialize(
            _split_blocking_keys(flagged.filter(is_hot), level=len(finalised))
        )


def _split_blocking_keys(entries: DataFrame, level: int) -> DataFrame:
    halves = entries.selectExpr("*", "explode(array(true, false)) AS first").selectExpr(
        "word",
        "n",
        "size",
        "int(head + if(first, (size - head - tail) div 2, 0)) AS head",
        "int(tail + if(first, 0, (size - head - tail + 1) div 2)) AS tail",
        "coalesce(first_half, first) AS first_half",
    )
    return halves.withColumn(
        "key", expr(f"xxhash64({level}, left(word, head), right(word, tail))")
    )


def _search_block(entries: pa.Table) -> pa.Table:
    """Find the one-edit pairs in a block. Keys with a single word cannot match, so their entries are not indexed."""
    distinct = entries.group_by(["key", "word"], use_threads=False).aggregate([])
    keys, n_words = np.unique(distinct["key"], return_counts=True)
    entries = entries.filter(np.isin(entries["key"], keys[n_words > 1])).sort_by("word")
    is_query = entries["asks"].to_numpy()
    first_half = entries["first_half"].to_numpy()
    if not is_query.any():
        return _PAIR_SCHEMA.empty_table()
    encoded = entries["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = entries["n"].to_numpy()[np.diff(word_ids, prepend=-1) > 0]
    index = WordIndex(words.to_numpy(zero_copy_only=False))
    matches = [
        pairs
        for side in (True, False)
        for pairs in index.search(word_ids[is_query & (first_half == side)], side)
    ]
    min_ids, max_ids = np.sort(np.hstack(matches).astype(np.int64), axis=0)
    left_ids, right_ids = np.divmod(
        np.unique(min_ids * len(words) + max_ids), len(words)
    )
    return pa.table(
        [
            words.take(left_ids),
            counts[left_ids],
            words.take(right_ids),
            counts[right_ids],
        ],
        _PAIR_SCHEMA,
    )


def _replace_variants(
    text: bytes | None, pairs: list[list[str]] | None, word: re.Pattern
) -> bytes | None:
    if text is None:
        return None
    roots = dict(pairs)

    def replace_match(match: re.Match) -> str:
        original = match[0]
        if (root := roots.get(original.translate(_ASCII_LOWER_TABLE))) is None:
            return original
        if original.isupper():
            return root.upper()
        return root[0].upper() + root[1:] if original[0].isupper() else root

    return word.sub(replace_match, text.decode(errors="surrogateescape")).encode(
        errors="surrogateescape"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that has a form of its own.

    Uses pointer jumping: each iteration doubles the number of edges followed.
    """
    forms = edges.selectExpr("form AS word").distinct()
    roots = materialize(edges.join(forms, "word", "left_semi").toDF("form", "root"))
    while True:
        joined = materialize(join_lookup(roots, roots.toDF("root", "further"), "root"))
        roots = joined.selectExpr("form", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
