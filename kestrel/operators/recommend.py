"""Likeness of items by who likes them, recommendations from it, and a rating model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import with_global_position


def shared_likes(likes: DataFrame, users_per_tile: int = 2048, items_per_tile: int = 1024) -> DataFrame:
    """``(item_id, other_item, n_both)``: how many users like both, for every ordered pair with any.

    ``likes`` has different pairs ``(user_id, item_id)``. They are dealt into tiles of users and items by hash,
    and two tiles of the same users are multiplied like matrices. A user who likes very many items is spread
    over many pairs of tiles, and only counts leave a task, not a row for each of a user's pairs.
    """
    size = likes.agg(F.approx_count_distinct("user_id").alias("users"), F.approx_count_distinct("item_id").alias("items")).first()
    rows, columns = -(-size["users"] // users_per_tile) or 1, -(-size["items"] // items_per_tile) or 1
    tiles = likes.groupBy(
        F.pmod(F.xxhash64("user_id"), F.lit(rows)).cast("int").alias("row"), F.pmod(F.xxhash64("item_id"), F.lit(columns)).cast("int").alias("column"),
    ).agg(F.collect_list("user_id").alias("users"), F.collect_list("item_id").alias("items"))
    every = F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    met = tiles.withColumn("with", every).withColumn("low", F.least("column", "with")).withColumn("high", F.greatest("column", "with"))

    def count(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("column").combine_chunks()
        users = [np.asarray(pair["users"][i].values) for i in range(len(pair))]
        items = [np.unique(np.asarray(pair["items"][i].values), return_inverse=True) for i in range(len(pair))]
        known, place = np.unique(np.concatenate(users), return_inverse=True)
        own, found = np.split(place, np.cumsum([len(u) for u in users])[:-1]), []
        sides = []
        for who, (names, item) in zip(own, items):
            side = np.zeros((len(known), len(names)), np.float32)
            side[who, item] = 1
            sides.append(side)
        both = sides[0].T @ sides[-1]
        if len(pair) == 1:
            if pair["low"][0].as_py() != pair["high"][0].as_py():
                both[:] = 0  # the other tile has none of these users
            np.fill_diagonal(both, 0)
        a, b = np.nonzero(both)
        n = both[a, b].astype(np.int64)
        found = [(items[0][0][a], items[-1][0][b], n)] + ([(items[-1][0][b], items[0][0][a], n)] if len(pair) == 2 else [])
        return pa.table(dict(zip(("item_id", "other_item", "n"), map(np.concatenate, zip(*found)))))

    counts = met.drop("with").groupBy("row", "low", "high").applyInArrow(count, "item_id long, other_item long, n long")
    return counts.groupBy("item_id", "other_item").agg(F.sum("n").alias("n_both"))


def _most_similar(users: np.ndarray, items: np.ndarray, other_users: np.ndarray, other_items: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(item, other item, users who like both, similarity)``: for each of ``items`` the ``k`` most similar of
    ``other_items``. Both sides have all likes of their items."""
    names, item, fans = np.unique(items, return_inverse=True, return_counts=True)
    others, other, other_fans = np.unique(other_items, return_inverse=True, return_counts=True)
    order = np.argsort(other_users, kind="stable")
    by_user, other = other_users[order], other[order]
    order = np.argsort(item, kind="stable")
    first, last = (np.searchsorted(by_user, users[order], side=side) for side in ("left", "right"))
    met, bounds = np.append(0, np.cumsum(last - first)), np.append(0, np.cumsum(fans))
    width, found, low = -(-len(others) // 32) * 32, [], 0
    while low < len(names):  # some items at a time: 4 million common likes and 2 million pairs, one item at least
        high = int(np.searchsorted(met[bounds], met[bounds[low]] + 4_000_000, side="right")) - 1
        high = max(low + 1, min(high, low + 2_000_000 // width, len(names)))
        own = slice(bounds[low], bounds[high])
        size = last[own] - first[own]
        liked = np.repeat(first[own] - (met[own] - met[own.start]), size) + np.arange(size.sum())
        row = np.repeat(np.repeat(np.arange(high - low), fans[low:high]), size)
        both = np.bincount(row * width + other[liked], minlength=(high - low) * width)
        pair = np.flatnonzero(both)
        a, b = pair // width + low, pair % width
        pair, a, b = (v[names[a] != others[b]] for v in (pair, a, b))
        similarity = both[pair] / np.sqrt(fans[a].astype(float) * other_fans[b])
        # one number for the order: similarity to 12 decimals, then the smaller item
        key = np.zeros((high - low) * width, np.int64)
        key[pair] = (np.rint(similarity * 1e12).astype(np.int64) << 23) + (2**23 - 1 - b)
        most = key.reshape(high - low, -1, 32).max(axis=2)
        least = np.partition(most, -k, axis=1)[:, -k] if most.shape[1] > k else np.zeros(high - low, np.int64)
        good = np.flatnonzero(key[pair] >= least[a - low])  # the k best are among them
        good = good[np.lexsort((-key[pair[good]], a[good]))]
        good = good[np.arange(len(good)) - np.searchsorted(a[good], a[good]) < k]
        found.append((names[a[good]], others[b[good]], both[pair[good]], similarity[good]))
        low = high
    return tuple(map(np.concatenate, zip(*found)))


def similar_items(likes: DataFrame, k: int = 10, likes_per_tile: int = 1_000_000) -> DataFrame:
    """``(item_id, rank, other_item, n_both, similarity)``: the ``k`` items of highest cosine similarity for
    each; similarities equal to 12 decimals go to the smaller item.

    ``likes`` has different pairs ``(user_id, item_id)``. Items are dealt into tiles with all their likes, and every
    tile meets every other in a task of its own. Only ``k`` rows for each item leave a task, so the pairs of items
    are never stored, whatever their number.
    """
    cores = likes.sparkSession.sparkContext.defaultParallelism
    tiles = max(-(-likes.count() // likes_per_tile), math.isqrt(2 * cores) + 1)
    dealt = likes.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(tiles)).cast("int").alias("tile"), F.pmod(F.hash("user_id"), F.lit(64)).alias("part")).agg(
        F.collect_list("user_id").alias("users"), F.collect_list("item_id").alias("items"))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    one, other = (dealt.select(F.col("users").alias("users"), F.col("items").alias("items"), F.col("tile").alias(own), every.alias(met)) for own, met in ("ab", "ba"))

    def compare(rows: pa.Table, others: pa.Table) -> pa.Table:
        names = ("item_id", "other_item", "n_both", "similarity")
        if not len(rows) or not len(others):
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], names=names)
        sides = [np.concatenate([np.asarray(c.flatten()) for c in side[name].chunks]) for side in (rows, others) for name in ("users", "items")]
        return pa.table(dict(zip(names, _most_similar(*sides, k))))

    found = one.groupBy("a", "b").cogroup(other.groupBy("a", "b")).applyInArrow(compare, "item_id long, other_item long, n_both long, similarity double")
    best = Window.partitionBy("item_id").orderBy(F.desc(F.round("similarity", 12)), "other_item")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "other_item", "n_both", "similarity")


def recommend(likes: DataFrame, rated: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, score)``: for each user the ``k`` unrated items most like those they like.

    ``score`` adds up the similarities; ``rated`` has the pairs ``(user_id, item_id)`` that aren't offered.
    """
    offers = likes.join(similar.select("item_id", "other_item", "similarity"), "item_id").groupBy("user_id", F.col("other_item").alias("item_id")).agg(F.sum("similarity").alias("score"))
    fresh = offers.join(rated.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", 12)), "item_id")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def numbered_ids(rows: DataFrame, column: str, out: str) -> DataFrame:
    """The different values of ``column`` with a number from 0, for models that take small integers only."""
    return with_global_position(rows.select(column).distinct(), [column], out).withColumn(out, F.col(out).cast("int"))


def predict_ratings(base: DataFrame, test: DataFrame, damping: float = 10.0, rank: int = 8, lowest: float = 1, highest: float = 5) -> DataFrame:
    """``test`` with a ``prediction`` for every row, learned from ``base`` alone.

    A rating is taken as the mean, plus how far the item and then the user lie from it, plus a factor model
    of what remains. ``damping`` pulls users and items with few ratings to 0, which is also the fallback for
    those without any. Both frames have ``user``, ``item`` (integers), ``base`` also ``rating``. Without base rows
    the middle of the scale is predicted.
    """
    mean = base.agg(F.avg("rating")).first()[0]
    if mean is None:
        return test.withColumn("prediction", F.lit((lowest + highest) / 2))

    def shift(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum("left") / (F.count("*") + damping)).alias(name))

    left = base.select("user", "item", (F.col("rating") - mean).alias("left"))
    items = shift(left, "item", "of_item")
    left = left.join(items, "item").withColumn("left", F.col("left") - F.col("of_item"))
    users = shift(left, "user", "of_user")
    left = left.join(users, "user").select("user", "item", (F.col("left") - F.col("of_user")).cast("float").alias("left"))
    factors = ALS(rank=rank, maxIter=5, regParam=0.3, userCol="user", itemCol="item", ratingCol="left", seed=1, coldStartStrategy="nan").fit(left)
    scored = factors.transform(test.join(items, "item", "left").join(users, "user", "left"))
    total = F.lit(mean) + F.coalesce("of_item", F.lit(0.0)) + F.coalesce("of_user", F.lit(0.0)) + F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))
    return scored.withColumn("prediction", F.greatest(F.lit(float(lowest)), F.least(F.lit(float(highest)), total))).drop("of_item", "of_user")
