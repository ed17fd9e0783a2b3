"""Jobs that write, catalogue and reload snapshots and CSV exports."""

from gondola.plans.archive.backfill import archive_backfill
from gondola.plans.archive.exports import (
    csv_exports_reload,
    listings_csv_export,
    snapshot_write,
    unified_listings,
)
from gondola.plans.archive.replay import (
    rest_products_replay,
    snapshot_categories_replay,
    snapshot_inventory,
    snapshot_products_replay,
    snapshot_salvage,
)

__all__ = [
    "archive_backfill",
    "csv_exports_reload",
    "listings_csv_export",
    "rest_products_replay",
    "snapshot_categories_replay",
    "snapshot_inventory",
    "snapshot_products_replay",
    "snapshot_salvage",
    "snapshot_write",
    "unified_listings",
]
