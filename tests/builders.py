"""Small raw tables built inside the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cartcast.schemas import ACTION_LOG, CATALOGUE, REVIEW_SNAPSHOTS, SHOPPERS, SUBMITTED_PICKS
from cartcast.sources.tables import RawTables

ORIGIN = dt.date(2016, 1, 1)


def day_time(day: int, clock: str = "12:00:00") -> str:
    """Timestamp text of a day number (day 1 is 2016-01-01)."""
    return f"{(ORIGIN + dt.timedelta(days=day - 1)).isoformat()} {clock}"


def event(user: int, product: int, day: int, utype: int, model: str = "", cate: str = "8", brand: str = "30",
          clock: str = "12:00:00"):
    return (f"{user}.0", product, day_time(day, clock), model, str(utype), cate, brand)


def shopper(user: int, age: str = "26-35", sex: str = "1", level: str = "3", reg: str | None = "2015-05-05"):
    return (user, age, sex, level, reg)


def raw_tables(spark: SparkSession, actions=(), shoppers=None, catalogue=None, reviews=(), picks=()) -> RawTables:
    """Raw tables; by default every user in ``actions`` has a plain profile and every product is a candidate."""
    actions = list(actions)
    if shoppers is None:
        users = sorted({int(a[0].split(".")[0]) for a in actions})
        shoppers = [shopper(u) for u in users]
    if catalogue is None:
        products = sorted({a[1] for a in actions})
        catalogue = [(p, "1", "2", "-1", "8", "30") for p in products]
    return RawTables(
        action_log=spark.createDataFrame(actions, ACTION_LOG),
        shoppers=spark.createDataFrame(list(shoppers), SHOPPERS),
        catalogue=spark.createDataFrame(list(catalogue), CATALOGUE),
        review_snapshots=spark.createDataFrame(list(reviews), REVIEW_SNAPSHOTS),
        submitted_picks=spark.createDataFrame(list(picks), SUBMITTED_PICKS),
    )
