"""What the site's hit log says about clients, their sessions and cohorts, and each day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    floor,
    hour,
    lag,
    lit,
    minute,
    pmod,
    spark_partition_id,
    weekday,
    when,
    xxhash64,
)

from martwright.operators.profiling import estimate_distinct_count
from martwright.session import rows_per_task, compute_num_partitions

VISIT = "visit"
REGISTRATION = "registration"
SESSION_TIMEOUT = timedelta(minutes=30)

_HIT_KEY = ["client_id", "action_type", "hitdatetime"]
_SALT_BUCKETS = 16
_SAMPLES_PER_TASK = 512
# A client is busy with more than this share of the rows that one task should hold.
_HOT_CLIENT_FRACTION = 1 / 16
_MAX_HOT_CLIENTS = 10_000


def compute_client_milestones(hits: DataFrame) -> DataFrame:
    """Give each client's first visit date, registration date and registration flag.

    Minimums and maximums ignore order and repeats, so `hits` may be a stream with late rows.
    """
    return _aggregate_by_client(
        hits,
        _first_action_date(VISIT).alias("fst_visit_dt"),
        _first_action_date(REGISTRATION).alias("registration_dt"),
        _has_action(REGISTRATION).cast("int").alias("is_registration"),
    )


def compute_funnel_flags(hits: DataFrame) -> DataFrame:
    """Tell whether each client ever `visited` and `registered`, even at an unknown time."""
    return _aggregate_by_client(
        hits,
        _has_action(VISIT).alias("visited"),
        _has_action(REGISTRATION).alias("registered"),
    )


def estimate_daily_active_clients(hits: DataFrame) -> DataFrame:
    """Count each day's hits and estimate its distinct clients. Only sketches are shuffled."""
    return (
        _filter_valid_hits(hits)
        .groupBy(col("hitdatetime").cast("date").alias("hit_day"))
        .agg(
            count("*").alias("hit_count"),
            estimate_distinct_count("client_id").alias("active_clients"),
        )
    )


def sessionize(hits: DataFrame) -> DataFrame:
    """Number each client's sessions, which end after a pause of more than `LONGEST_PAUSE`.

    Repeats of a hit count once. Most clients' hits are shuffled once, to the task that cuts their
    sessions. Only those of busy clients, such as robots, are condensed in further shuffles first.

    The call samples `hits` to find those clients and to size every shuffle by rows. Adaptive
    execution goes by compressed bytes, and would give each task millions of these narrow rows to
    hold. The sample decides how the work is spread, never the result.
    """
    spark = hits.sparkSession
    total, busy = _estimate_hit_counts(hits)
    tasks = compute_num_partitions(spark, total)
    known = _filter_valid_hits(hits).select(*_HIT_KEY)
    if not busy:
        return _merge_spans_into_sessions(_build_hit_spans(known, tasks))
    is_busy = col("client_id").isin(list(busy))
    busy_tasks = compute_num_partitions(spark, sum(busy.values()))
    slots = _build_bucketed_spans(known.filter(is_busy), busy_tasks)
    # Enough partitions to keep most of these clients apart. Any more would stay empty.
    slots = slots.repartition(min(busy_tasks, 2 * len(busy)), "client_id")
    return _merge_spans_into_sessions(slots).union(
        _merge_spans_into_sessions(_build_hit_spans(known.filter(~is_busy), tasks))
    )


def compute_cohort_retention(hits: DataFrame, payment: DataFrame) -> DataFrame:
    """Report activity and revenue by week of first registration and by the weeks since then.

    Hits and payments first shrink to one row per client and week, so the period bounds the windows.
    """
    seen = _filter_valid_hits(hits).select(
        "client_id",
        _week_start("hitdatetime"),
        "action_type",
        lit(True).alias("is_hit"),
    )
    paid = payment.select(
        col("customer_id").alias("client_id"), _week_start("payment_date"), "amount"
    )
    weekly = (
        seen.unionByName(paid, allowMissingColumns=True)
        .groupBy("client_id", "week")
        .agg(
            _has_action(REGISTRATION).alias("registered"),
            bool_or("is_hit").alias("active"),
            (F.max("amount") > 0).alias("paying"),
            F.sum("amount").alias("amount"),
        )
    )
    first_week = F.min(when(col("registered"), col("week")))
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    measures = {
        "active_clients": count_if("active"),
        "paying_clients": count_if("paying"),
        "revenue": F.sum("amount"),
    }
    # Every member is active in the week of registering.
    size = (
        F.max("active_clients")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    return (
        weekly.withColumn(
            "cohort_week", first_week.over(Window.partitionBy("client_id"))
        )
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_no)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("cohort_week", "week_no", size, *measures)
    )


def _estimate_hit_counts(hits: DataFrame) -> tuple[int, dict[int, int]]:
    """Estimate the rows of all clients together, and of each of the busiest ones."""
    task_rows = rows_per_task(hits.sparkSession)
    share = min(1.0, _SAMPLES_PER_TASK / task_rows)
    sample = hits.select("client_id").sample(share, seed=0).dropna()
    sizes = sample.rollup("client_id").agg(ceil(count("*") / share).alias("rows"))
    largest = sizes.filter(col("rows") > task_rows * _HOT_CLIENT_FRACTION).orderBy(
        desc("rows")
    )
    busy = dict(largest.take(_MAX_HOT_CLIENTS + 1))
    total = busy.pop(None, 0)
    return total, busy


def _build_hit_spans(hits: DataFrame, tasks: int) -> DataFrame:
    """Make a span of each distinct hit. Repeats lie side by side in the sort that sessions need."""
    timeline = Window.partitionBy("client_id").orderBy("hitdatetime", "action_type")
    time = col("hitdatetime")
    action = col("action_type")
    same_time, same_action = (
        lag(c).over(timeline).eqNullSafe(c) for c in (time, action)
    )
    return (
        hits.repartition(tasks, "client_id")
        .withColumn("repeated", same_time & same_action)
        .filter(~col("repeated"))
        .select(
            "client_id",
            time.alias("first"),
            time.alias("last"),
            lit(1).alias("hits"),
            action.eqNullSafe(REGISTRATION).alias("registered"),
        )
    )


def _build_bucketed_spans(hits: DataFrame, tasks: int) -> DataFrame:
    """Condense the distinct hits by slots of `LONGEST_PAUSE`, within which no session can end.

    A few lanes spread a burst over several tasks. The calendar then bounds a client's spans.
    """
    time = col("hitdatetime")
    place = {
        "day": time.cast("date"),
        "slot": floor(
            (hour(time) * 3600 + minute(time) * 60) / SESSION_TIMEOUT.seconds
        ),
        "lane": pmod(xxhash64(time), lit(_SALT_BUCKETS)),
    }
    # Each input partition passes a hit on once, so the copies of a frequent one never all meet.
    thinned = (
        hits.withColumn("origin", spark_partition_id())
        .repartition(tasks, *_HIT_KEY, "origin")
        .distinct()
    )
    return (
        thinned.select(*_HIT_KEY)
        .withColumns(place)
        .repartition(tasks, "client_id", *place)
        .distinct()
        .groupBy("client_id", *place)
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            count("*").alias("hits"),
            _has_action(REGISTRATION).alias("registered"),
        )
    )


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    """Join each client's spans, from a `first` to a `last` hit, into numbered sessions."""
    timeline = Window.partitionBy("client_id").orderBy("first")
    last_seen = F.max("last").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    continues = (col("first") - last_seen <= SESSION_TIMEOUT).eqNullSafe(True)
    return (
        spans.withColumn("session_no", count_if(~continues).over(timeline))
        .groupBy("client_id", "session_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("hits").alias("hit_count"),
            bool_or("registered").alias("registered"),
        )
    )


def _filter_valid_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(col("client_id").isNotNull() & col("hitdatetime").isNotNull())


def _week_start(time: str) -> Column:
    day = col(time).cast("date")
    return date_sub(day, weekday(day)).alias("week")


def _aggregate_by_client(hits: DataFrame, *measures: Column) -> DataFrame:
    return hits.filter(col("client_id").isNotNull()).groupBy("client_id").agg(*measures)


def _first_action_date(action: str) -> Column:
    return F.min(when(col("action_type") == action, col("hitdatetime"))).cast("date")


def _has_action(action: str) -> Column:
    return bool_or(col("action_type").eqNullSafe(action))
