"""Rollups of the staged trips and the trip facts.

Every rollup is a grouped aggregation with partial aggregation before the
shuffle, so only one row per group and task moves between executors.  Group
keys are low-cardinality (service, month, zone, hour), so hot zones or bases
add rows to a task's partial buffer, not to one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import (
    decimal_mean, duration_minutes, month_start, payment_label, trunc_month,
)
from fareline.operators.joins import broadcast_bounded
from fareline.operators.topk import top_k_per_group
from fareline.schemas import MONEY, MONEY_COLUMNS
from fareline.session import work_root


def _trips():
    """Row count of a group, named ``trips``."""
    return F.count(F.lit(1)).cast("bigint").alias("trips")


def staged_trip_times(stg_green: DataFrame, stg_yellow: DataFrame,
                      stg_fhv: DataFrame) -> DataFrame:
    """Service type and pickup/dropoff times of every staged trip of the three services."""
    cols = ["pickup_datetime", "dropoff_datetime"]
    return (stg_green.select(F.lit("Green").alias("service_type"), *cols)
            .unionByName(stg_yellow.select(F.lit("Yellow").alias("service_type"), *cols))
            .unionByName(stg_fhv.select(F.lit("FHV").alias("service_type"), *cols)))


def staged_pickups(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Service and pickup time of every staged trip, straight from the raw tables.

    Staging keeps exactly one row per deduplication key, and every row of a
    key shares its pickup time, so counting staged trips by pickup time only
    needs the distinct keys: a partial hash aggregation over two columns
    instead of sorting and shuffling whole rows.  Green and yellow keys need a
    vendor; a null FHV base is a key value of its own.
    """
    def keys(raw: DataFrame, service: str, key: str, pickup: str) -> DataFrame:
        rows = raw if service == "FHV" else raw.where(F.col(key).isNotNull())
        return (rows.select(F.col(key).alias("__key"), F.col(pickup).alias("pickup_datetime"))
                .distinct()
                .select(F.lit(service).alias("service_type"), "pickup_datetime"))

    return (keys(green, "Green", "VendorID", "lpep_pickup_datetime")
            .unionByName(keys(yellow, "Yellow", "VendorID", "tpep_pickup_datetime"))
            .unionByName(keys(fhv, "FHV", "dispatching_base_num", "pickup_datetime")))


def daily_trip_counts(staged: DataFrame) -> DataFrame:
    """Staged trips per service and calendar pickup day."""
    return (staged.groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(_trips()))


def hourly_pickup_profile(staged: DataFrame) -> DataFrame:
    """Staged trips per service, pickup weekday (1 Monday to 7 Sunday) and hour."""
    return (staged.groupBy("service_type",
                           (F.weekday("pickup_datetime") + 1).cast("int").alias("pickup_weekday"),
                           F.hour("pickup_datetime").cast("int").alias("pickup_hour"))
            .agg(_trips()))


def zone_pair_trip_counts(facts: DataFrame) -> DataFrame:
    """Trips and revenue per ordered (pickup, dropoff) zone pair and service."""
    return (facts.groupBy("service_type", "pickup_locationid", "dropoff_locationid")
            .agg(_trips(), F.sum("total_amount").alias("total_amount")))


def borough_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough, month and service."""
    return (facts.groupBy("pickup_borough", trunc_month("pickup_datetime").alias("revenue_month"),
                          "service_type")
            .agg(_trips(), F.sum("total_amount").alias("total_amount"),
                 F.sum("fare_amount").alias("fare_amount"),
                 F.sum("tip_amount").alias("tip_amount")))


def payment_type_mix(facts: DataFrame) -> DataFrame:
    """Trips, revenue and tips per service, month and payment type (null is its own type)."""
    return (facts.groupBy("service_type", trunc_month("pickup_datetime").alias("revenue_month"),
                          "payment_type")
            .agg(_trips(), F.sum("total_amount").alias("total_amount"),
                 F.sum("tip_amount").alias("tip_amount"))
            .select("service_type", "revenue_month", "payment_type",
                    payment_label("payment_type").alias("payment_type_description"),
                    "trips", "total_amount", "tip_amount"))


def tip_rate_by_zone(facts: DataFrame) -> DataFrame:
    """Tips as a share of fares for card-paid trips, per pickup zone and service."""
    card = facts.where(F.col("payment_type") == F.lit(1))
    sums = (card.groupBy("service_type", "pickup_locationid", "pickup_zone")
            .agg(_trips(), F.sum("tip_amount").alias("tip_amount"),
                 F.sum("fare_amount").alias("fare_amount")))
    fare = F.col("fare_amount")
    rate = F.when(fare.isNotNull() & (fare != 0),
                  F.col("tip_amount").cast("double") / fare.cast("double"))
    return sums.select("service_type", "pickup_locationid", "pickup_zone", "trips",
                       "tip_amount", "fare_amount", rate.alias("tip_rate"))


def congestion_surcharge_coverage(facts: DataFrame) -> DataFrame:
    """Share of trips charged the congestion surcharge, per pickup zone and month.

    Zero, refunded and missing surcharges are not charged; missing ones are also
    counted on their own, so a month without records differs from one without
    charges.
    """
    surcharge = F.col("congestion_surcharge")
    counts = (facts.groupBy("pickup_locationid", trunc_month("pickup_datetime").alias("revenue_month"),
                            "pickup_zone")
              .agg(_trips(), F.count_if(surcharge > 0).alias("charged_trips"),
                   F.count_if(surcharge.isNull()).alias("unrecorded_trips")))
    return counts.withColumn("charged_share", F.col("charged_trips") / F.col("trips"))


# Service zones that count as airports.
AIRPORT_SERVICE_ZONES = ("Airports", "Airfield")


def airport_trip_revenue(facts: DataFrame, fhv_facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue to or from airport zones, per service and month.

    A trip between two airports counts once.  FHV records carry no fares, so their
    revenue is null.
    """
    airports = broadcast_bounded(zones.where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES))
                                 .select(F.col("locationid").alias("airport")))
    columns = ["pickup_locationid", "dropoff_locationid", "pickup_datetime"]
    trips = facts.select("service_type", *columns, "total_amount").unionByName(
        fhv_facts.select(F.lit("FHV").alias("service_type"), *columns,
                         F.lit(None).cast(facts.schema["total_amount"].dataType).alias("total_amount")))
    at_airport = F.col("airport").isin(F.col("pickup_locationid"), F.col("dropoff_locationid"))
    return (trips.join(airports, at_airport, "left_semi")
            .groupBy("service_type", trunc_month("pickup_datetime").alias("revenue_month"))
            .agg(_trips(), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount")))


def peak_concurrent_trips(staged: DataFrame) -> DataFrame:
    """Per service and day, the most trips under way at once, and when that was first so.

    A trip is under way from its pickup until just before its dropoff.  Trips without a dropoff
    after the pickup, or of more than 24 hours, are left out.  Pickups and dropoffs are summed
    per moment and then along each day.  A trip that runs past midnight starts the next day as
    one carried in, so each day is swept on its own.
    """
    pickup, dropoff, day = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.to_date("pickup_datetime")
    midnight = F.date_add(day, 1)

    def change(on: Column, at: Column, by: int) -> Column:
        return F.struct(on.alias("trip_day"), at.cast("timestamp_ntz").alias("at"), F.lit(by).alias("by"))

    same_day = F.array(change(day, pickup, 1), change(day, dropoff, -1))
    overnight = F.array(change(day, pickup, 1), change(midnight, midnight, 1), change(midnight, dropoff, -1))
    until_midnight = F.array(change(day, pickup, 1))
    ends = (F.when(dropoff < midnight.cast("timestamp_ntz"), same_day)
            .when(dropoff > midnight.cast("timestamp_ntz"), overnight).otherwise(until_midnight))
    changes = (staged.where((dropoff > pickup) & (dropoff <= pickup + F.expr("INTERVAL 24 HOURS")))
               .select("service_type", F.inline(ends))
               .groupBy("service_type", "trip_day", "at").agg(F.sum("by").alias("by")))
    so_far = F.sum("by").over(Window.partitionBy("service_type", "trip_day").orderBy("at"))
    # The smallest pair is the largest number at its earliest moment.
    peak = F.min(F.struct((-F.col("under_way")).alias("less"), "at"))
    return (changes.withColumn("under_way", so_far).groupBy("service_type", "trip_day")
            .agg(peak.alias("peak"))
            .select("service_type", "trip_day", (-F.col("peak.less")).cast("bigint").alias("peak_trips"),
                    F.col("peak.at").alias("peak_at")))


def zone_revenue_year_over_year(revenue: DataFrame) -> DataFrame:
    """Each zone's monthly trips and revenue beside those of the same month a year earlier.

    A month appears for a service that has trips in it, and then for every zone that has trips in
    that month or had some a year earlier; the side without trips is 0.  Ratios are null where
    the earlier value is 0 or either is missing.
    """
    work_root(revenue.sparkSession)
    key = ["revenue_zone", "revenue_month", "service_type"]
    now = revenue.select(*key, F.col("total_monthly_trips").alias("trips"),
                         F.col("revenue_monthly_total_amount").alias("total_amount")).checkpoint()
    months = now.select("revenue_month", "service_type").distinct()
    later = F.add_months(F.to_date("revenue_month"), 12).cast("timestamp_ntz")
    earlier = (now.withColumn("revenue_month", later).join(months, ["revenue_month", "service_type"], "left_semi")
               .withColumnsRenamed({"trips": "trips_year_ago", "total_amount": "total_amount_year_ago"}))
    both = now.join(earlier, key, "full_outer")
    here, before = F.col("trips").isNotNull(), F.col("trips_year_ago").isNotNull()
    zero = F.lit(0).cast(now.schema["total_amount"].dataType)
    filled = both.select(
        *key, F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce("trips_year_ago", F.lit(0)).alias("trips_year_ago"),
        F.when(here, F.col("total_amount")).otherwise(zero).alias("total_amount"),
        F.when(before, F.col("total_amount_year_ago")).otherwise(zero).alias("total_amount_year_ago"))

    def ratio(value: str) -> Column:
        old = F.col(f"{value}_year_ago").cast("double")
        return F.when(old != 0, F.col(value).cast("double") / old)

    return filled.select(*key, "trips", "trips_year_ago", ratio("trips").alias("trips_ratio"), "total_amount",
                         "total_amount_year_ago", ratio("total_amount").alias("revenue_ratio"))


# Charges that should add up to a trip's total.
ITEMISED_CHARGES = [column for column in MONEY_COLUMNS if column != "total_amount"]


def fare_total_gaps(facts: DataFrame) -> DataFrame:
    """Per service and month, how many trips have a total that is how far from its charges.

    A missing charge counts as 0; trips without a total are left out.
    """
    # With 28 digits, the sum of all charges still has room for nine decimals.
    def exact(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(28,9)")

    gap = exact("total_amount") - reduce(lambda total, more: total + more, map(exact, ITEMISED_CHARGES))
    return (facts.where("total_amount is not null")
            .groupBy("service_type", trunc_month("pickup_datetime").alias("revenue_month"),
                     gap.cast(MONEY).alias("gap")).agg(_trips()))


def top_zones_per_month(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zones of each month and service (ties to the smaller id).

    Trips are counted per zone first; the ranking window then sees at most
    one row per zone, month and service.
    """
    counts = (facts.groupBy("service_type", trunc_month("pickup_datetime").alias("revenue_month"),
                            "pickup_locationid", "pickup_zone")
              .agg(_trips()))
    ranked = top_k_per_group(counts, ["service_type", "revenue_month"],
                             [F.col("trips").desc(), F.col("pickup_locationid").asc()], k,
                             rank_column="zone_rank")
    return ranked.select("service_type", "revenue_month", F.col("zone_rank").cast("int"),
                         "pickup_locationid", "pickup_zone", "trips")


def avg_trip_duration_by_zone(facts: DataFrame) -> DataFrame:
    """Mean duration (minutes) and distance per pickup zone and service, negative trips left out."""
    valid = facts.where(F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    return (valid.groupBy("service_type", "pickup_locationid", "pickup_zone")
            .agg(_trips(),
                 F.avg(duration_minutes("pickup_datetime", "dropoff_datetime")).alias("avg_minutes"),
                 decimal_mean("trip_distance").alias("avg_distance")))


def fhv_base_monthly_trips(stg_fhv: DataFrame) -> DataFrame:
    """Staged FHV trips and shared rides per dispatching base and pickup month."""
    return (stg_fhv.groupBy("dispatching_base_num",
                            month_start("pickup_datetime").alias("pickup_month"))
            .agg(_trips(), F.count_if(F.col("sr_flag") == F.lit("1")).cast("bigint")
                 .alias("shared_trips")))


def fhv_monthly_zone_trips(fhv_facts: DataFrame) -> DataFrame:
    """FHV fact trips, shared rides and distinct bases per pickup zone name and month."""
    return (fhv_facts.groupBy("pickup_zone", trunc_month("pickup_datetime").alias("trip_month"))
            .agg(_trips(),
                 F.count_if(F.col("sr_flag") == F.lit("1")).cast("bigint").alias("shared_trips"),
                 F.count_distinct("dispatching_base_num").cast("bigint").alias("bases")))


def service_monthly_summary(facts: DataFrame) -> DataFrame:
    """Per service and month: trips, revenue, mean fare, distance and duration, card share.

    Means of money and distance are exact decimal sums over non-null counts;
    the mean duration covers every trip with both times (negatives included);
    the card share is the fraction of trips paid by credit card.
    """
    duration = duration_minutes("pickup_datetime", "dropoff_datetime")
    return (facts.groupBy("service_type", trunc_month("pickup_datetime").alias("revenue_month"))
            .agg(_trips(),
                 F.sum("total_amount").alias("total_amount"),
                 decimal_mean("fare_amount").alias("avg_fare"),
                 decimal_mean("trip_distance").alias("avg_distance"),
                 F.avg(duration).alias("avg_minutes"),
                 (F.count_if(F.col("payment_type") == F.lit(1)) / F.count(F.lit(1)))
                 .cast("double").alias("card_share")))


def service_type_distribution(facts: DataFrame) -> DataFrame:
    """Trips per service and each service's share of all fact trips.

    The share is computed over the few aggregated rows, not the trips.
    """
    counts = facts.groupBy("service_type").agg(_trips())
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("service_type", "trips",
                         (F.col("trips") / total).cast("double").alias("trip_share"))


def fare_per_mile_by_rate_code(facts: DataFrame) -> DataFrame:
    """Fare per mile per service, rate code and month, over trips that moved.

    Trips with a positive distance count; the rate is the summed fare over
    the summed distance (null when no fare is recorded), so long trips weigh
    by their miles.  A rate code whose fare per mile stands apart from its
    peers points at mis-coded trips.
    """
    moved = facts.where(F.col("trip_distance") > 0)
    sums = (moved.groupBy("service_type", "ratecodeid",
                          trunc_month("pickup_datetime").alias("revenue_month"))
            .agg(_trips(), F.sum("fare_amount").alias("fare_amount"),
                 F.sum("trip_distance").alias("trip_distance")))
    rate = F.col("fare_amount").cast("double") / F.col("trip_distance").cast("double")
    return sums.select("service_type", "ratecodeid", "revenue_month", "trips", "fare_amount",
                       "trip_distance", rate.alias("fare_per_mile"))


def fhv_base_share_by_zone(fhv_facts: DataFrame) -> DataFrame:
    """Each dispatching base's share of FHV pickups per pickup zone and month.

    Trips are counted per (zone, month, base) first; the share divides by the
    zone-month total over those counts only.  A null base is a base of its own.
    """
    counts = (fhv_facts.groupBy("pickup_locationid", "pickup_zone",
                                trunc_month("pickup_datetime").alias("trip_month"),
                                "dispatching_base_num")
              .agg(_trips()))
    total = F.sum("trips").over(Window.partitionBy("pickup_locationid", "trip_month"))
    return counts.select("pickup_locationid", "pickup_zone", "trip_month",
                         "dispatching_base_num", "trips",
                         (F.col("trips") / total).cast("double").alias("trip_share"))


# A trip is a duration outlier when it lasts at least this many times the median
# of its (service, pickup zone, dropoff zone) pair, for pairs with enough trips.
OUTLIER_FACTOR = 4.0
OUTLIER_MIN_PAIR_TRIPS = 20


def zone_pair_duration_outliers(facts: DataFrame, factor: float = OUTLIER_FACTOR,
                                min_pair_trips: int = OUTLIER_MIN_PAIR_TRIPS) -> DataFrame:
    """Trips lasting at least ``factor`` times the median duration of their zone pair.

    Only trips whose dropoff is not before their pickup count.  Pair medians
    are exact.  Spark keeps one counter per distinct duration of a pair, in
    whole seconds, so a busy pair never gathers its trips in one task.  The
    per-pair table (at most services x zones x zones rows) is computed once
    and broadcast after a size check to flag the trips.
    """
    work_root(facts.sparkSession)
    pair = ["service_type", "pickup_locationid", "dropoff_locationid"]
    timed = (facts.where(F.col("dropoff_datetime") >= F.col("pickup_datetime"))
             .withColumn("duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")))
    pairs = (timed.groupBy(*pair)
             .agg(F.count(F.lit(1)).cast("bigint").alias("pair_trips"),
                  F.percentile("duration_minutes", 0.5).alias("pair_median_minutes"))
             .where((F.col("pair_trips") >= min_pair_trips) & (F.col("pair_median_minutes") > 0))
             .checkpoint())
    flagged = timed.join(broadcast_bounded(pairs), pair, "inner")
    return (flagged.where(F.col("duration_minutes") >= F.lit(factor) * F.col("pair_median_minutes"))
            .select("service_type", "tripid", "pickup_locationid", "dropoff_locationid",
                    "pickup_datetime", "duration_minutes", "pair_median_minutes", "pair_trips"))


def revenue_reconciliation(facts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per service and month, whether the revenue table adds up to the fact table."""
    month = trunc_month("pickup_datetime").alias("revenue_month")
    fact_side = (facts.groupBy("service_type", month)
                 .agg(F.count(F.lit(1)).cast("bigint").alias("fact_trips"),
                      F.sum("total_amount").alias("fact_total")))
    revenue_side = (revenue.groupBy("service_type", "revenue_month")
                    .agg(F.sum("total_monthly_trips").cast("bigint").alias("revenue_trips"),
                         F.sum("revenue_monthly_total_amount").alias("revenue_total")))
    joined = fact_side.join(revenue_side, ["service_type", "revenue_month"], "full_outer")
    balanced = (F.col("fact_trips").eqNullSafe(F.col("revenue_trips"))
                & F.col("fact_total").eqNullSafe(F.col("revenue_total")))
    return joined.select("service_type", "revenue_month", "fact_trips", "fact_total",
                         "revenue_trips", "revenue_total", balanced.alias("balanced"))


def tripid_service_collisions(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    """Trip keys produced by both green and yellow staging, with each side's total."""
    green = stg_green.select("tripid", "vendorid", "pickup_datetime",
                             F.col("total_amount").alias("green_total_amount"))
    yellow = stg_yellow.select("tripid", F.col("total_amount").alias("yellow_total_amount"))
    return green.join(yellow, "tripid", "inner").select(
        "tripid", "vendorid", "pickup_datetime", "green_total_amount", "yellow_total_amount")


# ------------------------------------------------------------ jobs over a data folder

def _build(spark: SparkSession, data_dir: str, job: str):
    from fareline.plans.build import ModelBuild
    from fareline.session import run_folder

    return ModelBuild(spark, data_dir, run_folder(spark, job), store_models=False)


def staged_trips_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Times of the staged trips of all three services, staged from the raw tables."""
    b = _build(spark, data_dir, job)
    return staged_trip_times(b.stg_green(), b.stg_yellow(), b.stg_fhv())


def _staged_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    from fareline.sources.tables import read_table

    return staged_pickups(read_table(spark, data_dir, "green_tripdata"),
                          read_table(spark, data_dir, "yellow_tripdata"),
                          read_table(spark, data_dir, "fhv_tripdata"))


def run_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips per service and pickup day, counted from distinct staging keys."""
    return daily_trip_counts(_staged_pickups(spark, data_dir))


def run_hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips per service, weekday and hour, counted from distinct staging keys."""
    return hourly_pickup_profile(_staged_pickups(spark, data_dir))


def run_zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_trip_counts(_build(spark, data_dir, "zone_pair_trip_counts").fact_trips())


def run_borough_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_monthly_revenue(_build(spark, data_dir, "borough_monthly_revenue").fact_trips())


def run_payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_mix(_build(spark, data_dir, "payment_type_mix").fact_trips())


def run_tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_zone(_build(spark, data_dir, "tip_rate_by_zone").fact_trips())


def run_congestion_surcharge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_surcharge_coverage(
        _build(spark, data_dir, "congestion_surcharge_coverage").fact_trips())


def run_airport_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir, "airport_trip_revenue")
    return airport_trip_revenue(build.fact_trips(), build.fact_fhv_trips(), build.dim_zones())


def run_peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_trips(staged_trips_job(spark, data_dir, "peak_concurrent_trips"))


def run_zone_revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_revenue_year_over_year(
        _build(spark, data_dir, "zone_revenue_year_over_year").monthly_zone_revenue())


def run_fare_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_total_gaps(_build(spark, data_dir, "fare_total_gaps").fact_trips())


def run_top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zones_per_month(_build(spark, data_dir, "top_zones_per_month").fact_trips())


def run_avg_trip_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_trip_duration_by_zone(
        _build(spark, data_dir, "avg_trip_duration_by_zone").fact_trips())


def run_fhv_base_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_base_monthly_trips(_build(spark, data_dir, "fhv_base_monthly_trips").stg_fhv())


def run_fhv_monthly_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_monthly_zone_trips(
        _build(spark, data_dir, "fhv_monthly_zone_trips").fact_fhv_trips())


def run_service_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_monthly_summary(_build(spark, data_dir, "service_monthly_summary").fact_trips())


def run_service_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_type_distribution(
        _build(spark, data_dir, "service_type_distribution").fact_trips())


def run_fare_per_mile_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_mile_by_rate_code(
        _build(spark, data_dir, "fare_per_mile_by_rate_code").fact_trips())


def run_fhv_base_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return fhv_base_share_by_zone(
        _build(spark, data_dir, "fhv_base_share_by_zone").fact_fhv_trips())


def run_zone_pair_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration outliers over facts computed once: the medians and the flagging both read
    a checkpointed copy of the six columns they need."""
    facts = _build(spark, data_dir, "zone_pair_duration_outliers").fact_trips()
    needed = facts.select("service_type", "tripid", "pickup_locationid", "dropoff_locationid",
                          "pickup_datetime", "dropoff_datetime").checkpoint(eager=True)
    return zone_pair_duration_outliers(needed)


def run_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, "revenue_reconciliation")
    return revenue_reconciliation(b.fact_trips(), b.monthly_zone_revenue())


def run_tripid_service_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir, "tripid_service_collisions")
    return tripid_service_collisions(b.stg_green(), b.stg_yellow())
