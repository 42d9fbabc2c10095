"""Data quality audits of the raw sources, run before cleaning masks any issues."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import detect_date_format, is_known_date, parse_date
from tillworks.functions.money import ONE_CENT, line_value, zero_if_null, round_money
from tillworks.functions.text import loose_text
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls, normalise_formats
from tillworks.operators.joins import splittable_join, union_by_name, semi_join
from tillworks.operators.lanes import (
    KeyStrategy,
    apply_key_strategies,
    deduplicate_hot_keys,
)
from tillworks.sources.schemas import Feed
from tillworks.storage.scratch import materialize

DUPLICATE_ORDER_WINDOW_DAYS = 1
# Daily volume is anomalous if it deviates by both this factor and this many standard deviations.
_ANOMALY_FACTOR = 1.5
_ANOMALY_DEVIATIONS = 5
# Days below this fraction of the median daily volume count as outlier dates, not deliveries.
_OUTLIER_SHARE = 0.05


def date_forms(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count and date range for each date format in a feed."""
    day = parse_date(feed.date_column)
    return (
        raw.groupBy(feed.date_column)
        .count()
        .groupBy(detect_date_format(feed.date_column).alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min(day).alias("min_date"),
            F.max(day).alias("max_date"),
        )
    )


def duplicate_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row counting raw, null-key, distinct and normalised rows, and distinct keys."""

    def count_versions(strategy: KeyStrategy) -> DataFrame:
        normalised = normalise_formats(strategy.distinct(raw), feed)
        versions = strategy.grouped(normalised, feed.columns, spellings=F.count("*"))
        return strategy.grouped(
            versions, [feed.key], kept=F.sum("spellings"), versions=F.count("*")
        )

    null_key_flags = raw.select(F.col(feed.key).isNull().alias("lacks_key"))
    return union_by_name(
        [null_key_flags, apply_key_strategies(feed.key, [raw], count_versions)]
    ).agg(
        F.count("lacks_key").alias("raw_rows"),
        F.count_if("lacks_key").alias("null_key_rows"),
        zero_if_null(F.sum("kept")).alias("distinct_rows"),
        zero_if_null(F.sum("versions")).alias("normalised_rows"),
        F.count("versions").alias("distinct_keys"),
    )


def conflicting_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return keys with multiple versions after normalisation, and the columns that differ."""

    def has_conflict(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in feed.columns[1:])
    )

    def compare_versions(strategy: KeyStrategy) -> DataFrame:
        versions = strategy.with_totals(
            strategy.distinct(normalise_formats(raw, feed)), versions=F.count("*")
        )
        # Comparing columns is expensive, so filter out the many single-version keys first.
        return (
            versions.filter(F.col("versions") > 1)
            .groupBy(F.col(feed.key).alias("key_value"))
            .agg(
                F.count("*").alias("version_count"),
                differing_columns.alias("differing_columns"),
            )
        )

    return apply_key_strategies(feed.key, [raw], compare_versions)


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile each column's nulls, exact distinct count, length and range in a single scan."""
    numeric_columns = list(feed.number_types)

    def build_cell(name: str) -> Column:
        text, number = (
            (F.lit(None), F.col(name))
            if name in numeric_columns
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = raw.select(F.inline(F.array(*map(build_cell, feed.columns))))
    value_counts = unpivoted.groupBy("column_name", "text", "number").agg(
        F.count("*").alias("rows")
    )
    # Add a zero-count row per column so that an empty table still reports every column.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(feed.columns)).alias("column_name"), F.lit(0).alias("rows")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    negative_count = F.when(
        F.col("column_name").isin(numeric_columns), count_where(F.col("number") < 0)
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            negative_count.alias("negative_count"),
        )
    )


def find_unreconciled_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their line items by at least one cent."""
    order_totals = drop_nulls(entities.valid_orders(orders), "total_amount")

    def join_line_totals(strategy: KeyStrategy) -> DataFrame:
        line_totals = (
            strategy.distinct(drop_nulls(items, "item_id"))
            .groupBy("order_id")
            .agg(
                F.count("*").alias("lines"),
                F.count_if(line_value().isNull()).alias("unpriced"),
                F.sum(line_value()).alias("value"),
            )
        )
        return strategy.join(
            strategy.distinct(order_totals.select("order_id", "total_amount")),
            line_totals,
            "left",
        )

    comparison = apply_key_strategies(
        "order_id", [orders, items], join_line_totals
    ).select(
        "order_id",
        "total_amount",
        zero_if_null("lines").alias("item_count"),
        zero_if_null("unpriced").alias("unpriced_items"),
        round_money(zero_if_null("value")).alias("items_total"),
        round_money(F.col("total_amount") - zero_if_null("value")).alias("difference"),
    )
    return comparison.filter(F.abs("difference") >= ONE_CENT)


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Match each duplicate order to the lowest id with the same customer and total within a day.

    Only each day's lowest id is compared with adjacent days, which avoids a quadratic self-join
    for guest accounts with many identical orders.
    """
    match_keys = ["customer_id", "total_amount", "day"]
    candidates = drop_nulls(entities.valid_orders(orders), *match_keys)
    candidates = deduplicate_hot_keys(
        candidates.select("order_id", *match_keys), "order_id"
    )
    date_window = (
        Window.partitionBy("customer_id", "total_amount")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DUPLICATE_ORDER_WINDOW_DAYS, DUPLICATE_ORDER_WINDOW_DAYS)
    )
    originals = (
        candidates.groupBy(*match_keys)
        .agg(
            F.min("order_id").alias("smallest_id"),
            F.max("order_id").alias("greatest_id"),
        )
        .withColumn("original_order_id", F.min("smallest_id").over(date_window))
        .filter(F.col("original_order_id") < F.col("greatest_id"))
    )
    return (
        splittable_join(candidates, originals, match_keys)
        .filter(F.col("original_order_id") < F.col("order_id"))
        .withColumn("order_date", F.col("day").cast("string"))
        .select(
            "order_id", "customer_id", "order_date", "total_amount", "original_order_id"
        )
        .distinct()
    )


def find_repairable_references(
    raw: DataFrame, key: str, targets: DataFrame
) -> DataFrame:
    """Return orphaned ``key`` values that match exactly one target, ignoring case and spaces."""
    normalised_key = loose_text(key)
    target_keys = drop_nulls(targets, key).select(key).distinct()
    references = drop_nulls(raw, key).groupBy(key).agg(F.count("*").alias("row_count"))
    orphans = materialize(
        references.join(target_keys, key, "anti").withColumn("loose_id", normalised_key)
    )
    suggestions = (
        semi_join(
            target_keys.withColumn("loose_id", normalised_key), orphans, ["loose_id"]
        )
        .groupBy("loose_id")
        .agg(F.min(key).alias("suggested_id"), F.count("*").alias("fitting"))
        .filter(F.col("fitting") == 1)
    )
    return splittable_join(orphans, suggestions, ["loose_id"]).select(
        F.lit(key).alias("column_name"),
        F.col(key).alias("broken_id"),
        "suggested_id",
        "row_count",
    )


def label_variants(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return case or spacing variants of a more common label, which would be grouped separately."""
    labels = drop_nulls(
        raw.unpivot([], list(feed.label_columns), "column_name", "label"), "label"
    )
    counts = labels.groupBy("column_name", "label").agg(F.count("*").alias("row_count"))
    variant_window = Window.partitionBy("column_name", loose_text("label"))
    canonical = F.first("label").over(
        variant_window.orderBy(F.desc("row_count"), "label")
    )
    variants = counts.select(
        "column_name", "label", canonical.alias("usual_label"), "row_count"
    )
    return variants.filter(F.col("label") != F.col("usual_label"))


def unusual_days(raw: DataFrame, feed: Feed, as_of: date | None = None) -> DataFrame:
    """Return days with anomalously high or low raw row counts, including days with no rows.

    The baseline is the median of the last four deliveries on the same weekday, regardless of age,
    so outages of any length are fully reported. At least three are required, which avoids false
    alerts at the start of a feed. The audit ends at the last delivery by default. Pass ``as_of``
    to end on the day before that date instead, which also detects ongoing outages.
    """
    # All windows here run over one row per day, so their size is bounded by the date range.
    count = F.col("row_count")
    global_window = Window.partitionBy()
    daily_counts = (
        raw.groupBy(feed.date_column)
        .count()
        .groupBy(parse_date(feed.date_column).alias("day"))
        .agg(F.sum("count").alias("row_count"))
        .filter(is_known_date("day"))
        .withColumn(
            "delivered", count >= _OUTLIER_SHARE * F.median(count).over(global_window)
        )
    )
    delivery_day = F.when(F.col("delivered"), F.col("day"))
    end_date = F.date_sub(F.lit(as_of), 1) if as_of else F.max(delivery_day)
    date_range = daily_counts.agg(
        F.min(delivery_day).alias("first"), end_date.alias("last")
    )
    each_day = F.explode(F.sequence("first", "last")).alias("day")
    calendar = date_range.filter(F.col("first") <= F.col("last")).select(each_day)

    weekday_window = Window.partitionBy(F.weekday("day")).orderBy("day")
    prior_counts = F.collect_list(F.when(F.col("delivered"), count))
    prior_counts = prior_counts.over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_counts = F.sort_array(F.slice(F.reverse(prior_counts), 1, 4))
    median = F.when(
        F.size(sorted_counts) >= 3,
        (sorted_counts[1] + F.element_at(sorted_counts, -2)) / 2,
    )
    comparison = calendar.join(daily_counts, "day", "left").select(
        "day", zero_if_null(count).alias("row_count"), median.alias("usual_count")
    )
    baseline = F.col("usual_count")
    is_out_of_range = ~count.between(
        baseline / _ANOMALY_FACTOR, baseline * _ANOMALY_FACTOR
    )
    return comparison.filter(
        is_out_of_range
        & (F.abs(count - baseline) > _ANOMALY_DEVIATIONS * F.sqrt(baseline))
    )
