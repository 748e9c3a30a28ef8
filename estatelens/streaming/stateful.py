"""Stream state of listings: what they have raised alerts for, kept in the stream's own state store.

A call of a processor and of its state costs far more than a listing's few rows, so listings share groups. Processors
get a group's arrivals of one micro-batch in no order and put them in order of arrival, so results do not depend on how
arrivals are cut into batches.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from estatelens.operators.records import LISTING_KEY

DAY_MICROS = 86_400_000_000
LISTING_GROUPS = 1024


def listing_group() -> Column:
    """The group of listings that a row belongs to, by a hash of the listing key."""
    return F.pmod(F.xxhash64(*LISTING_KEY), F.lit(LISTING_GROUPS))


def state_session(spark: SparkSession) -> SparkSession:
    """A session for streams with processors, which need the RocksDB state store; the caller's keeps its own."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return session


def in_arrival_order(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="mergesort", ignore_index=True)


class OneAlertADay(StatefulProcessor):
    """Passes listings' candidates on, but none within a day of an alert that it passed before for the same listing.

    State: the alerts of a group of listings that a later candidate can still meet. The stream's watermark is two
    days behind the newest candidate, and candidates come at most one day late, so alerts behind the watermark are
    forgotten when the group's next candidates arrive.
    """

    def __init__(self, columns: list[str]) -> None:
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerts = handle.getListState("alerts", "source string, external_id string, micros bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = in_arrival_order(rows, ["batch_id", "ingested_at", "record_id"])
        past = timerValues.getCurrentWatermarkInMs() * 1000
        alerts = defaultdict(list)
        for source, external_id, micros in self.alerts.get():
            if micros >= past:
                insort(alerts[source, external_id], micros)
        passed = []
        for *listing, micros in zip(*(new[c].tolist() for c in (*LISTING_KEY, "micros"))):
            times = alerts[tuple(listing)]
            at = bisect_left(times, micros)
            passed.append(all(abs(micros - t) > DAY_MICROS for t in times[max(at - 1, 0) : at + 1]))
            if passed[-1]:
                times.insert(at, micros)
        left = [(*listing, t) for listing, times in alerts.items() for t in times]
        if left:
            self.alerts.put(left)
        else:
            self.alerts.clear()
        yield new.loc[passed, self.columns]

    def close(self) -> None:
        pass
