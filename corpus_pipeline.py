"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Run with ``spark-submit corpus_pipeline.py DATA OUTPUT``. ``DATA`` contains the Parquet tables ``documents``,
``labels`` and ``benchmark``; the shards are written to the new directory ``OUTPUT``.

Each stage consumes the full output of the previous one and passes extra columns through unchanged. Null text is
treated as empty, long texts are not truncated, ids may be null or duplicated, and empty input gives empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from doorknock.llm import decontamination, mixing, sharding, simhash, toxicity
from doorknock.llm.documents import read_corpus_table
from doorknock.workspace import materialize, materialized

N_SHARDS = 24


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. A third of the labels is held out for evaluation.

    The score depends only on the text, so identical texts are kept or dropped together. Null and empty texts are
    kept, and nothing is dropped unless the labels cover both classes.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels), threshold=0.7)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Null ids sort last, and ties on id are broken by text. Exact duplicates form one cluster, as do all
    texts with no words.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. A clean document is kept even if it shares its id (or a null id) with a
    contaminated one.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match source weights of 1, 2 and 3, assigned in turn.

    Upsampled copies keep their id. Null is treated as a separate source, and a source with no words yields no rows.
    """
    return mixing.mix_sources(
        docs,
        mixing.MixtureConfig(weights=(1, 2, 3), max_rate=3).plan(
            docs, mixing.word_count()
        ),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns so that every shard has the same mixture.

    Duplicate rows and rows with nulls each get a slot. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each intermediate result in the shared directory.

    Each intermediate result is deleted once the next one is written, so copies of the corpus do not accumulate.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in initial_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    sharding.write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
