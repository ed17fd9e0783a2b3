"""Product tables updated incrementally from incoming pages and snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola.operators.markup import (
    CARD_FIELD_SELECTORS,
    filter_complete_cards,
    explode_cards,
    with_cards,
)
from gondola.operators.responses import (
    PRODUCT_PAGE_KEY,
    REST,
    is_error,
    get_latest_responses,
    explode_items,
    usable_body,
    with_parsed_document,
)
from gondola.operators.validation import (
    PRODUCT_FIELDS,
    validate_records,
    field_names,
    is_valid,
    raw_json_if_invalid,
    tag_category,
    tag_retailer,
)
from gondola.plans.archive.replay import validate_snapshots
from gondola.sources.snapshots import snapshot_file_stream
from gondola.sources.tables import read_table, stream_table
from gondola.sources.versioned_table import VersionedTable
from gondola.streaming.runner import process_available_batches, drop_seen_keys
from gondola.workspace import resolve_output_folder, stage


def _validate_pages(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid products and invalid records from pages that have a matching run."""
    items = explode_items(
        with_parsed_document(pages.join(runs, "run_id"), col("body")),
        REST.product_path,
        REST.bare_list,
    )
    validated = validate_records(
        tag_category(tag_retailer(items, col("retailer")), col("started_at")),
        PRODUCT_FIELDS,
    )
    id_columns = ["response_id", "pos", "run_id"]
    validated = stage(
        validated.select(
            *id_columns, *field_names(PRODUCT_FIELDS), raw_json_if_invalid(), "errors"
        )
    )
    invalid = validated.filter(~is_valid()).select(*id_columns, "raw_json", "errors")
    return validated.filter(is_valid()).drop("raw_json", "errors"), invalid


def stream_rest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate REST product pages as they arrive; append each valid product once and quarantine the rest.

    Pages that arrive before their run is registered go to a pending table and are retried on every invocation.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/rest_products"
    products, quarantine, pending, seen = (
        VersionedTable(spark, f"{folder}/{name}")
        for name in ("products", "quarantine", "pending", "seen_responses")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runs = read_table(spark, data_dir, "crawl_runs")
        pages = drop_seen_keys(
            stage(get_latest_responses(batch, ["response_id"])), seen, "response_id"
        )
        # Commit pending pages first and read them back, so a replayed batch gets the same pending/ready split.
        pending.append(pages.join(runs, "run_id", "left_anti"), batch_id)
        ready = pages.join(
            pending.read().select("response_id"), "response_id", "left_anti"
        )
        for table, df in zip(
            (products, quarantine), _validate_pages(ready, runs), strict=True
        ):
            table.append(df, batch_id)
        seen.append(pages.select("response_id"), batch_id)

    def retry_pending() -> None:
        runs = read_table(spark, data_dir, "crawl_runs")
        ready = stage(pending.read().join(runs, "run_id", "left_semi"))
        if not ready.isEmpty():
            # Replace rather than append, so the retry is idempotent if interrupted between the three writes.
            replacements = (*_validate_pages(ready, runs), ready.limit(0))
            for table, df in zip(
                (products, quarantine, pending), replacements, strict=True
            ):
                table.replace(ready.select("response_id"), df)

    responses = (
        stream_table(spark, data_dir, REST.table)
        .filter((col("entity") == "products") & ~is_error())
        .select("response_id", "run_id", "category_key", "fetched_at", "body")
    )
    process_available_batches(responses, folder, process_batch)
    retry_pending()
    return products.read()


def stream_html_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of product cards, replacing a page's cards when it is refetched.

    Each page is stored as one row. Failed and empty pages are kept as tombstones, so that an older,
    late-arriving response cannot restore stale cards.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/html_cards"
    table = VersionedTable(spark, f"{folder}/pages")

    def keep_latest(pages: DataFrame) -> DataFrame:
        return get_latest_responses(pages, PRODUCT_PAGE_KEY)

    listings = (
        stream_table(spark, data_dir, "html_responses")
        .filter("entity = 'products' AND page_no > 0")
        .select(
            *PRODUCT_PAGE_KEY, "response_id", "fetched_at", usable_body().alias("body")
        )
    )
    process_available_batches(
        listings,
        folder,
        lambda pages, _: table.upsert(
            with_cards(keep_latest(pages)), PRODUCT_PAGE_KEY, keep_latest
        ),
    )
    cards = filter_complete_cards(explode_cards(table.read()))
    return cards.select(*PRODUCT_PAGE_KEY, "pos", "response_id", *CARD_FIELD_SELECTORS)


def stream_snapshot_files(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a directory tree, validate each new product snapshot once, and return every file's outcome.

    Products from fully valid files are appended to a table. Files should be moved into the tree atomically.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/snapshot_files"
    products, outcomes = (
        VersionedTable(spark, f"{folder}/{name}") for name in ("products", "files")
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        validated = validate_snapshots(files, "products")
        products.append(validated.valid, batch_id)
        outcomes.append(validated.outcomes, batch_id)

    processed_files = outcomes.read() if outcomes.exists else None
    process_available_batches(
        snapshot_file_stream(
            spark, snapshot_dir, f"{folder}/arrivals", processed_files
        ),
        folder,
        process_batch,
    )
    return outcomes.read()
