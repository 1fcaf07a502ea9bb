"""Transfers from districts with surplus stock to the nearest districts that are out of stock."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from stocklens.functions.numeric import is_finite
from stocklens.operators.joins import with_districts
from stocklens.operators.months import filter_recent_months
from stocklens.operators.records import deduplicate_records
from stocklens.session import register_pickle_by_value, get_cpu_parallelism

EARTH_RADIUS_KM = 6371.0
MAX_ROUTES_PER_BATCH = 1_000_000
TRANSFERS_SCHEMA = (
    "product_id string, from_district_id string, to_district_id string, "
    "units bigint, distance_km double"
)


def stock_redistribution(
    records: DataFrame, districts: DataFrame, months_of_cover: int = 2
) -> DataFrame:
    """Plan each product's transfers for the latest month, greedily matching the nearest districts.

    Stock beyond ``months_of_cover`` months of demand is surplus; an out-of-stock district needs
    that many months of demand. Each transfer changes the remaining balances, so a product is
    planned within a single task, from at most one entry per district in the district master.
    """
    geocoded_districts = districts.where(is_finite(col("lat")) & is_finite(col("lon")))
    balance = col("balance")
    site = struct("district_id", "lat", "lon", "balance")
    register_pickle_by_value(__name__)
    return (
        deduplicate_records(filter_recent_months(records, 1))
        .where(col("consumption") >= 0)
        .withColumn("balance", col("stock_end") - col("consumption") * months_of_cover)
        .where((balance > 0) | ((balance < 0) & (col("stock_end") == 0)))
        .transform(with_districts, geocoded_districts, "inner")
        .repartition(get_cpu_parallelism(records.sparkSession), "product_id")
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(site)).alias("sites"),
            ((F.min(balance) < 0) & (F.max(balance) > 0)).alias("can_trade"),
        )
        .where("can_trade")
        .mapInArrow(_plan_transfer_batches, TRANSFERS_SCHEMA)
    )


def _plan_transfer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_sites = pc.max(pc.list_value_length(batch["sites"])).as_py() or 1
        chunk_size = max(4 * MAX_ROUTES_PER_BATCH // max_sites**2, 1)
        for start in range(0, len(batch), chunk_size):
            yield _plan_transfers(batch.slice(start, chunk_size))


def _plan_transfers(products: pa.RecordBatch) -> pa.RecordBatch:
    """Plan transfers for a batch of products. Sites are sorted by id, so indices break ties."""
    sites = products["sites"].flatten()
    product_idx = pc.list_parent_indices(products["sites"]).to_numpy()
    lat, lon = (np.radians(sites.field(name).to_numpy()) for name in ("lat", "lon"))
    balance = sites.field("balance").to_numpy()

    sources, destinations = (
        pd.DataFrame({"owner": product_idx[mask], "site": np.flatnonzero(mask)})
        for mask in (balance > 0, balance < 0)
    )
    routes = sources.merge(destinations, on="owner", suffixes=("_from", "_to"))
    src = routes["site_from"].to_numpy()
    dst = routes["site_to"].to_numpy()
    distance = _great_circle_km(lat[src], lon[src], lat[dst], lon[dst])
    order = np.lexsort((dst, src, distance))
    units = _allocate_nearest_first(src[order], dst[order], np.abs(balance))
    used_routes = order[units > 0]
    return pa.record_batch(
        {
            "product_id": products["product_id"].take(product_idx[src[used_routes]]),
            "from_district_id": sites.field("district_id").take(src[used_routes]),
            "to_district_id": sites.field("district_id").take(dst[used_routes]),
            "units": units[units > 0],
            "distance_km": distance[used_routes],
        }
    )


def _allocate_nearest_first(
    src: np.ndarray, dst: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Allocate units to routes in order, capped by the remaining surplus and deficit.

    A route that comes first for both its source and its destination is independent of the others,
    so all such routes are allocated in one vectorised step.
    """
    units = np.zeros(len(src), np.int64)
    routes = np.arange(len(src))
    while len(routes):
        is_blocked = (
            pd.Index(src[routes]).duplicated() | pd.Index(dst[routes]).duplicated()
        )
        ready = routes[~is_blocked]
        units[ready] = np.minimum(remaining[src[ready]], remaining[dst[ready]])
        remaining[src[ready]] -= units[ready]
        remaining[dst[ready]] -= units[ready]
        routes = routes[(remaining[src[routes]] > 0) & (remaining[dst[routes]] > 0)]
    return units


def _great_circle_km(
    lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    """Return haversine distances in km, rounded to the metre, from coordinates in radians."""
    lat_term = np.sin((to_lat - lat) / 2) ** 2
    lon_term = np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    central_angle = 2 * np.arcsin(np.sqrt(np.clip(lat_term + lon_term, 0, 1)))
    return np.round(EARTH_RADIUS_KM * central_angle, 3)
