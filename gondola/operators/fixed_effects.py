"""Fit the two-way fixed effects model ``value = seller effect + item effect`` by least squares, per period."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count

from gondola.workspace import materialize

_SELLER_KEY = ["period", "seller"]
_ITEM_KEY = ["period", "item"]


def estimate_seller_effects(observations: DataFrame) -> DataFrame:
    """Return (period, seller, items, effect), given one ``value`` per period, seller and item.

    Items with a single seller carry no information about seller effects and are excluded. Effects have
    mean 0 within each group of sellers connected by shared items. Eliminating the item effects leaves one
    equation per seller. The coefficients are aggregated over all items in a single pass, so the size of
    the system that a task solves for a period depends only on the number of sellers.
    """
    observations = materialize(observations)
    item_stats = observations.groupBy(*_ITEM_KEY).agg(
        count("*").alias("sellers"), avg("value").alias("mean")
    )
    demeaned = materialize(
        observations.join(item_stats.where("sellers > 1"), _ITEM_KEY).selectExpr(
            *_SELLER_KEY, "item", "value - mean AS excess"
        )
    )
    seller_totals = materialize(
        demeaned.groupBy(*_SELLER_KEY).agg(
            count("*").alias("items"), F.sum("excess").alias("excess")
        )
    )
    return _solve_fixed_effects(demeaned.drop("excess"), seller_totals)


def _solve_fixed_effects(
    observations: DataFrame, seller_totals: DataFrame
) -> DataFrame:
    weight_schema = observations.selectExpr(
        *_SELLER_KEY, "seller AS other", "CAST(NULL AS double) AS weight"
    ).schema

    def compute_partial_weights(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for period, items in batch.groupby("period"):
                seller_counts = items["sellers"].map(len).to_numpy()
                seller_codes, seller_ids = pd.factorize(
                    np.concatenate(items["sellers"].to_numpy())
                )
                incidence = np.zeros((len(items), len(seller_ids)))
                incidence[
                    np.repeat(np.arange(len(items)), seller_counts), seller_codes
                ] = 1
                weights = np.diag(incidence.sum(axis=0)) - incidence.T @ (
                    incidence / seller_counts[:, None]
                )
                row, column = np.nonzero(weights)
                yield pd.DataFrame(
                    {
                        "period": period,
                        "seller": seller_ids[row],
                        "other": seller_ids[column],
                        "weight": weights[row, column],
                    }
                )

    def solve_period(
        sellers_pdf: pd.DataFrame, weights_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        get_positions = pd.Index(sellers_pdf["seller"]).get_indexer
        matrix = np.zeros((len(sellers_pdf), len(sellers_pdf)))
        matrix[
            get_positions(weights_pdf["seller"]), get_positions(weights_pdf["other"])
        ] = weights_pdf["weight"]
        connected = matrix != 0
        for _ in range(len(sellers_pdf).bit_length()):
            connected = connected.astype(float) @ connected > 0
        # Add a zero-mean constraint per connected component to make the solution unique.
        effects = np.linalg.solve(
            matrix + connected / connected.sum(axis=0),
            sellers_pdf.pop("excess").to_numpy(),
        )
        return sellers_pdf.assign(effect=effects)

    weights = (
        observations.groupBy(*_ITEM_KEY)
        .agg(collect_list("seller").alias("sellers"))
        .drop("item")
        .mapInPandas(compute_partial_weights, weight_schema)
        .groupBy(*_SELLER_KEY, "other")
        .agg(F.sum("weight").alias("weight"))
    )
    by_period = seller_totals.groupBy("period").cogroup(weights.groupBy("period"))
    return by_period.applyInPandas(
        solve_period, seller_totals.withColumnRenamed("excess", "effect").schema
    )
