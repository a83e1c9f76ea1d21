"""Streaming jobs that extract data from search pages and panels as they are captured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from doorknock.functions.times import HOUR_S, add_seconds
from doorknock.operators import cards
from doorknock.operators.cards import CARD_KEY
from doorknock.operators.joins import build_id_prefilter
from doorknock.operators.listings import extract_listings
from doorknock.operators.page_layout import DETAIL_COLUMNS, LISTING_LIMIT
from doorknock.sources.stored import StoredTable
from doorknock.sources.tables import read_table
from doorknock.streaming.runner import StreamOptions
from doorknock.workspace import resolve_output_folder, repartition_across_cores

_LISTINGS = (
    "page_id bigint, pos int, search_id bigint, captured_at timestamp, org_name string, "
    f"{', '.join(f'{name} string' for name in DETAIL_COLUMNS)}, route string"
)


def stream_extract_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Append listings extracted from new pages to ``arriving_listings``. The panel scan is prefiltered by page ID."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/arriving_listings", _LISTINGS
    )

    def process_micro_batch(pages: DataFrame, micro_batch_id: int) -> None:
        panels = repartition_across_cores(
            read_table(spark, data_dir, "panels"), "page_id"
        ).filter(build_id_prefilter(pages, "page_id"))
        table.add(
            extract_listings(
                repartition_across_cores(pages, "page_id"), panels, limit
            ).select(table.columns),
            micro_batch_id,
        )

    intake.run(
        intake.read(spark, data_dir, "search_pages").drop("url"),
        f"{table.folder}/progress",
        process_micro_batch,
    )
    return table.read()


def stream_card_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    intake: StreamOptions = StreamOptions(),
    limit: int = LISTING_LIMIT,
    wait_s: int = HOUR_S,
) -> DataFrame:
    """Track in ``card_panels`` whether each organic card's panel was captured within ``wait_s`` seconds of its page.

    A stream-stream outer join requires a watermark, which would drop late panels. Instead, both streams are projected
    to a few columns, unioned and aggregated by card key; a card's status is ``missing`` until its panel arrives.
    """
    pages = intake.read(spark, data_dir, "search_pages").selectExpr(
        "page_id", "captured_at AS page_at", "html"
    )
    organic_cards = (
        cards.extract_cards(pages, limit)
        .filter("organic")
        .select(*CARD_KEY, "name", "page_at")
    )
    panels = intake.read(spark, data_dir, "panels")
    parsed_panels = cards.parse_panels(panels).select(
        *CARD_KEY, "captured_at", "has_address"
    )
    within_deadline = col("captured_at").between(
        col("page_at"), add_seconds("page_at", wait_s)
    )
    status = when(
        within_deadline, expr("if(has_address, 'matched', 'no_address')")
    ).otherwise("missing")
    card_panels = (
        organic_cards.unionByName(parsed_panels, allowMissingColumns=True)
        .groupBy(*CARD_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("name", "page_at", "captured_at", "has_address")
            )
        )
        .filter("page_at IS NOT NULL")
        .select(
            *CARD_KEY,
            "name",
            status.alias("status"),
            when(within_deadline, col("captured_at")).alias("panel_at"),
        )
    )
    return intake.upsert(
        card_panels, f"{resolve_output_folder(spark, output)}/card_panels", CARD_KEY
    )
