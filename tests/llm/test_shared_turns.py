"""Conversations stored by their trie come back exactly. All chat turns are made up for the tests."""

import random

from doorknock.llm.jobs import report_shared_prefixes
from doorknock.llm.prefix_trie import build_trie
from doorknock.llm.shared_turns import (
    DeduplicatedTurns,
    restore_turns,
    deduplicate_turns,
)
from doorknock.workspace import create_settings_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_sample_conversations_round_trip_through_written_tables(
    spark, sample_data, output
):
    report_shared_prefixes(spark, sample_data, output=output)
    deduplicated = DeduplicatedTurns(
        *(spark.read.parquet(f"{output}/{name}") for name in DeduplicatedTurns._fields)
    )
    input_df = spark.read.parquet(f"{sample_data}/conversations.parquet")
    assert_same_rows(
        rows(restore_turns(deduplicated)), rows(input_df, "conv_id turn role text")
    )


def test_stores_each_prefix_once_and_matches_trie_saved_chars(spark):
    rng = random.Random(0)
    conversations = {
        i: rng.choices(["hi", "😀é", ""], [6, 1, 1], k=rng.randrange(1, 12))
        for i in range(-5, 200)
    }
    # Each conversation extends the previous one, so the last path spans turns stored under twenty conversations.
    conversations |= {300 + i: ["again"] * i for i in range(1, 21)} | {
        400: ["long " * 50_000] * 2
    }
    records = [
        (i, turn, "user", text)
        for i, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    turns = create_settings_table(spark, records, TURNS_SCHEMA)
    trie = build_trie(turns, slice_conversations=17)
    deduplicated = deduplicate_turns(turns, trie)
    stored = [text for (text,) in rows(deduplicated.turns, "text")]
    assert len(stored) == len(
        {
            tuple(texts[: i + 1])
            for texts in conversations.values()
            for i in range(len(texts))
        }
    )
    saved_chars = sum(len(text) for *_, text in records) - sum(map(len, stored))
    assert rows(trie.nodes.filter("depth = 0"), "saved_chars") == [(saved_chars,)]
    assert_same_rows(rows(restore_turns(deduplicated)), records)


def test_handles_nulls_duplicates_and_empty_input(spark):
    records = [
        (1, None, None, "first"),
        (1, 7, "user", None),
        (1, 7, "user", None),
        (None, 0, "user", "nobody's"),
    ]
    turns = with_conflicting_columns(
        create_settings_table(spark, [*records, (2, 3, "", "first")], TURNS_SCHEMA)
    )
    deduplicated = deduplicate_turns(
        turns, build_trie(turns, create_settings_table(spark, [(0,)], "conv_id bigint"))
    )
    assert rows(deduplicated.ends) == [(0, 0, 0), (1, 1, 3), (2, 1, 1)]
    expected = [
        (1, 0, "", "first"),
        (1, 1, "user", ""),
        (1, 2, "user", ""),
        (2, 0, "", "first"),
    ]
    assert rows(restore_turns(deduplicated)) == expected
    assert (
        rows(
            restore_turns(deduplicate_turns(turns.limit(0), build_trie(turns.limit(0))))
        )
        == []
    )
