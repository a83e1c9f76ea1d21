"""Test inverted index searches against a brute-force n-gram scan of every text."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

from doorknock.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from doorknock.llm.jobs import report_contamination
from doorknock.llm.postings import build_query_windows
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items, length: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - length + 1, 1) if words else 0):
            ngram_index[words[start : start + length]].add(item_id)
    return ngram_index


def find_contamination(
    text: str | None, ngram_index: dict[tuple, set], lengths: set[int], slop: int = 0
) -> tuple[set[int], set]:
    """Return the word positions covered by n-gram matches and the IDs of the matching benchmark items."""
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for start in range(len(words)):
        for length in lengths:
            for rest in combinations(
                words[start + 1 : start + length + slop], length - 1
            ):
                if matched_ids := ngram_index.get((words[start], *rest)):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
    return hit_positions, item_ids - {None}


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def test_report_counts_matched_words_and_items(spark, corpus_dir):
    ngram_index = build_ngram_index(
        (item.values() for item in read_table_records(corpus_dir, "benchmark")), 10
    )
    expected, lengths = [], set(map(len, ngram_index))
    for doc in read_table_records(corpus_dir, "documents"):
        hit_positions, item_ids = find_contamination(doc["text"], ngram_index, lengths)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(tokenize_words(doc["text"])),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        [row[:6] for row in rows(report_contamination(spark, corpus_dir))], expected
    )


def test_finds_exact_and_near_matches_across_segments_and_blocks(spark, output):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(25))) for _ in range(150)]
    items = [
        " ".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(20)
    ]
    build_index(documents(spark, texts), output, segment_bytes=200)
    index_df = spark.read.parquet(output)
    matches_df = find_matches(
        index_df, benchmark(spark, items), window=4, slop=2, block_bytes=70
    )
    ngram_index = build_ngram_index(enumerate(items), 4)
    expected = []
    for doc_id, text in enumerate(texts):
        (hit_positions, exact_ids), (_, near_ids) = (
            find_contamination(text, ngram_index, {2, 3, 4}, slop) for slop in (0, 2)
        )
        expected.append(
            (
                doc_id,
                len(hit_positions),
                sorted(exact_ids),
                sorted(near_ids - exact_ids),
            )
        )
    assert index_df.count() > 15
    assert (
        rows(
            measure_contamination(index_df, matches_df),
            "doc_id n_hit item_ids near_item_ids",
        )
        == expected
    )


def test_matches_report_offsets_and_do_not_span_documents(spark):
    texts = [
        "so: One two THREE four, and one two three",
        "x one two",
        "three y",
        "z one and two so three",
    ]
    index_df = build_index(documents(spark, texts).coalesce(1))
    matches_df = find_matches(
        index_df, benchmark(spark, ["one two three four"]), window=3
    )
    assert rows(matches_df.select("identity.doc_id", "start", "end", "exact")) == [
        (0, 1, 5, True),
        (0, 6, 9, True),
        (3, 1, 6, False),
    ]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    records = [
        (1, "a leak"),
        (1, "clean"),
        (1, "clean"),
        (None, "the leak"),
        (None, None),
        (2, "leaks"),
    ]
    docs_df = with_conflicting_columns(
        create_settings_table(spark, records, "doc_id bigint, text string")
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, ["Leak!"]))
    assert rows(clean_df, "doc_id text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
        (2, "leaks"),
    ]
    assert_conflicting_columns_unchanged(clean_df)


def test_scans_index_once_for_all_blocks_without_collecting_items(
    spark, output, written_plans, monkeypatch
):
    items = [generate_text(seed, 30) for seed in range(200)]
    index_df = build_index(
        documents(spark, [f"{generate_text(900, 20)} {item}" for item in items[::50]]),
        output,
    )
    with monkeypatch.context() as patch:
        for method_name in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(index_df), method_name, None)
        matches_df = find_matches(
            index_df,
            benchmark(spark, items).selectExpr("string(item_id)", "text"),
            block_bytes=2000,
        )
    assert "".join(written_plans).count(f"{output}]") == 1
    assert rows(matches_df.where("exact"), "item_id start end") == sorted(
        (str(i), 20, 50) for i in range(0, 200, 50)
    )


def test_overlapping_windows_share_index_probes():
    windows = build_query_windows(
        [generate_text(seed, 109).encode() for seed in range(50)], 10
    )
    assert windows.n_windows.sum() == 5000 and len(windows.rarest) < 2000
