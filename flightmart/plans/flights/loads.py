"""Split a backlog of records into sequential loads."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import run_date_start
from flightmart.plans.flights.ingest import with_run_date
from flightmart.sources.partitioned import collect_partition_values

# Maximum number of loads per backfill. An interrupted backfill repeats at most one of them.
BACKLOG_LOADS = 3


def filter_by_run_date_range(
    records: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Filter records to an inclusive run date range, in a form that allows predicate pushdown."""
    start_ts = run_date_start(F.lit(start_date))
    end_ts = run_date_start(F.date_add(F.lit(end_date), 1))
    return records.filter(
        (F.col("fetched_at") >= start_ts) & (F.col("fetched_at") < end_ts)
    )


def split_into_loads(records: DataFrame, count: int = BACKLOG_LOADS) -> list[DataFrame]:
    """Split all records into at most ``count`` disjoint loads of whole run dates, oldest first."""
    dates = list(
        map(
            dt.date.fromisoformat,
            collect_partition_values(with_run_date(records), "run_date"),
        )
    )
    return [
        filter_by_run_date_range(records, batch[0], batch[-1])
        for batch in split_dates(dates, count)
    ]


def split_dates[T](dates: Sequence[T], count: int) -> list[Sequence[T]]:
    """Split sorted dates into at most ``count`` contiguous batches of roughly equal size."""
    batch_size = max(1, math.ceil(len(dates) / count))
    return [
        dates[start : start + batch_size] for start in range(0, len(dates), batch_size)
    ]
