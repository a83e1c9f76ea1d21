"""Small test corpora. All text, including insults and personal data, is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorknock.workspace import create_settings_table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
INSULTS = ["dunderhead", "nitwit", "numpty", "oaf"]
_SYLLABLES = "ba ké li mo nu pra qui ros tü ven wa xo".split()

# Names of the operators' intermediate columns, plus one name that needs quoting.
_CONFLICTING_COLUMNS = (
    "row identity tokens rank place position stratum draw fraction stretch origin first n_rows col pos count "
    "fingerprint component leader min_hash fold toxic saving segment start end kind term form passages number "
    "payload digest original weight group word n key block path slice step signature _rank _slice _key_hash a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def generate_toxic_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with an insult inserted every 20 words."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    return " ".join(
        f"{word} {rng.choice(INSULTS)}" if i % 20 == 0 else word
        for i, word in enumerate(words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_settings_table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with intermediate columns, each holding its own name."""
    return df.select("*", *(lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_conflicting_columns_unchanged(result_df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    table = result_df.toArrow()
    assert all(
        table[name].unique().to_pylist() == [name] for name in _CONFLICTING_COLUMNS
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as three Parquet files and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            records = [
                dict(zip(schema.names, row)) for row in tables.get(name, [])[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    """Write a corpus with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    item_text = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One two",
            "ONE TWO",
            "x" * 120_000,
            "9" * 30_000,
            "la " * 20_000,
        ),
        f"{long_text} Released under the MIT\nlicense. {item_text} a@b.example",
        "ÉCOLE école İstanbul ΟΔΟΣ é K 漢字かな 😀👍🏽 a b c\x1cd\x00e\x85f it's WE'RE <|endoftext|>",
        "😀 cc-by-nc CC BY NC, Apache License, Version 2.0; under the mıt license; +1 (202) 555-0100 at 192.0.2.7",
        "same line\n\nsame line\nsame line \n \n \nsame line\r\n" * 9,
        *(generate_text(seed, 80) for seed in range(10, 70)),
        *(generate_toxic_text(seed, 80) for seed in range(70, 100)),
        *(f"{generate_text(3, 900)} {generate_text(seed, 1)}" for seed in range(12)),
        *(
            f"{generate_text(seed, 30)} {' '.join(item_text.upper().split()[seed : seed + 8 + seed])}!"
            for seed in range(5)
        ),
    ]
    sources = ["web", "web", "Zine", "éssay", None, "web", ""]
    docs = [
        (i, text, "xx", sources[i % 7], len(text or "")) for i, text in enumerate(texts)
    ]
    labels = [
        (i, int(any(word in (text or "") for word in INSULTS)))
        for i, text in enumerate(texts)
    ]
    docs += [docs[20]] * 3 + [
        docs[11],
        (21, generate_text(4, 70), None, "web", None),
        (1 << 40, "", None, "void", None),
    ]
    docs += [
        (None, generate_text(5, 70), "xx", "web", 1),
        (None, docs[22][1], "xx", None, 1),
        (None,) * 5,
        (-3, item_text),
    ]
    pages = [
        (i, f"https://example.org/{i}", f"<p>{text}</p>" if i % 4 else text)
        for i, text in enumerate(texts)
    ]
    pages += [
        pages[5],
        pages[5],
        (500, None, pages[5][2]),
        (501, "a b\r\nc", ""),
        (None, None, "one"),
        (None,) * 3,
    ]
    return write_corpus(
        folder,
        documents=docs,
        labels=[*labels, labels[30], (None, 1), (31, None), (9999, 1)],
        benchmark=[
            (10, item_text),
            (10, item_text),
            (9, item_text[:150]),
            (2, "One, two!"),
            (3, None),
            (4, "?!"),
            (None, "la la"),
        ],
        pages=pages,
    )
