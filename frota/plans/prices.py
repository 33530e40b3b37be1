"""Deduplicated monthly vehicle prices and price trend analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.functions.dates import calendar_day, month_index, parse_month_label
from frota.functions.metrics import change_pct, percent
from frota.functions.names import clean_vehicle_name
from frota.functions.numbers import parse_brl
from frota.functions.text import is_blank
from frota.operators.joins import find_hot_keys
from frota.operators.ordered import exact_quantile, with_value_ranks
from frota.operators.projection import with_columns_evaluated_once, drop_blank_keys
from frota.operators.ranking import latest_per_key, top_n_with_tolerance
from frota.plans.price_months import PriceMonths
from frota.sources.tables import Source, read_table

VEHICLE_KEYS = ("chave_join", "ano_modelo", "combustivel")
VEHICLE_MONTH_KEYS = (*VEHICLE_KEYS, "data_referencia")

# The price table's sentinel model year for brand-new vehicles, and the range of valid years.
NEW_VEHICLE_YEAR = 32000
VALID_YEAR_RANGE = (1900, 2100)


def get_valid_prices(bronze: DataFrame) -> DataFrame:
    """Parse bronze rows with all vehicle fields, a month and a positive price; add the join key."""
    parsed = with_columns_evaluated_once(
        bronze.filter(F.col("ano").isNotNull() & F.col("combustivel").isNotNull()),
        data_referencia=parse_month_label(F.col("data_consulta")),
        name=clean_vehicle_name(F.col("marca"), F.col("modelo")),
    )
    complete_rows = drop_blank_keys(
        parsed.dropna(subset="data_referencia"), ["name.marca", "name.modelo"]
    )
    valid_prices = with_columns_evaluated_once(
        complete_rows, valor_fipe=parse_brl(F.col("valor"))
    ).filter("valor_fipe > 0")
    return valid_prices.select(
        "name.chave_join",
        F.col("ano").alias("ano_modelo"),
        "combustivel",
        "data_referencia",
        "valor_fipe",
        "name.marca",
        "name.modelo",
        "data_ingestao",
    )


def is_priced_vehicle() -> Column:
    """Check whether a dated bronze row passes ``get_valid_prices``, without cleaning its names."""
    has_names = ~is_blank(F.col("marca")) & ~is_blank(F.col("modelo"))
    has_year_and_fuel = F.col("ano").isNotNull() & F.col("combustivel").isNotNull()
    return has_year_and_fuel & has_names & (parse_brl(F.col("valor")) > 0)


def _should_preaggregate(bronze: DataFrame) -> Column:
    """Build a predicate for the ``get_valid_prices`` rows worth deduplicating in an extra shuffle.

    It matches all rows if most are duplicates by vehicle and month, and otherwise only hot keys.
    """
    vehicle_month_hash = F.xxhash64(
        "marca", "modelo", "ano", "combustivel", "data_consulta"
    )
    row_count, distinct_count = bronze.agg(
        F.count("*"), F.approx_count_distinct(vehicle_month_hash)
    ).first()
    if row_count > 2 * distinct_count:
        return F.lit(True)
    join_key = clean_vehicle_name(F.col("marca"), F.col("modelo"))["chave_join"]
    return (
        F.col("chave_join")
        .isin(find_hot_keys(bronze, ["marca", "modelo"], join_key))
        .eqNullSafe(True)
    )


def deduplicate_monthly_prices(bronze: DataFrame, by_model: bool = False) -> DataFrame:
    """Return the most recently ingested valid price for each vehicle and month.

    With ``by_model``, the result is partitioned by ``chave_join`` so that a join on that key can
    reuse the shuffle. Spark does no map-side deduplication before that shuffle, so heavily
    duplicated rows are deduplicated first, reducing a hot key to one row per year, fuel and month.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        tie_breakers = ["valor_fipe", "marca", "modelo"]
        return latest_per_key(df, VEHICLE_MONTH_KEYS, "data_ingestao", tie_breakers)

    valid_prices = get_valid_prices(bronze)
    if by_model:
        should_preaggregate = _should_preaggregate(bronze)
        preaggregated = valid_prices.filter(~should_preaggregate).unionByName(
            deduplicate(valid_prices.filter(should_preaggregate))
        )
        valid_prices = preaggregated.repartition("chave_join")
    return deduplicate(valid_prices)


def get_latest_priced_months(price_months: PriceMonths, count: int = 1) -> list[date]:
    """Return the latest ``count`` months that have a valid price, newest first.

    These are nearly always the latest months in bronze, so first check those for one valid row each.
    """
    candidate_months = price_months.latest(count)
    valid_rows = price_months.bronze.filter(is_priced_vehicle())
    priced_months = [
        month
        for month in candidate_months
        if not valid_rows.filter(price_months.is_of([month])).isEmpty()
    ]
    if len(priced_months) == count:
        return priced_months
    months = get_valid_prices(price_months.bronze).select("data_referencia").distinct()
    return [month for (month,) in months.orderBy(F.desc("data_referencia")).take(count)]


def get_current_prices(bronze: DataFrame) -> DataFrame:
    """Return the latest month's prices, dropping older rows before building keys or shuffling."""
    price_months = PriceMonths(bronze)
    return deduplicate_monthly_prices(
        price_months.rows_of(get_latest_priced_months(price_months))
    )


def with_price_changes(prices: DataFrame) -> DataFrame:
    """Compare each monthly price with the vehicle's previous price and its price a year earlier."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEYS).orderBy("month")
    price = F.col("valor_fipe")
    previous_price = F.lag("valor_fipe").over(vehicle_window)
    price_year_ago = F.max("valor_fipe").over(vehicle_window.rangeBetween(-12, -12))
    return prices.withColumn("month", month_index(F.col("data_referencia"))).select(
        *VEHICLE_MONTH_KEYS,
        "marca",
        "valor_fipe",
        previous_price.alias("previous_price"),
        (F.col("month") - F.lag("month").over(vehicle_window)).alias("months_since"),
        change_pct(price, previous_price).alias("change_pct"),
        price_year_ago.alias("price_year_ago"),
        change_pct(price, price_year_ago).alias("year_change_pct"),
    )


def monthly_prices(
    spark: SparkSession, source: Source, by_model: bool = False
) -> DataFrame:
    """Deduplicate the price snapshots to one price per vehicle and month."""
    return deduplicate_monthly_prices(read_table(spark, source, "raw_fipe"), by_model)


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly prices with their change since the previous observation and year over year."""
    return with_price_changes(monthly_prices(spark, source))


def price_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill missing months to build a continuous monthly price series per vehicle."""
    month = month_index(F.col("data_referencia"))
    gap_months = (
        F.lead(month).over(Window.partitionBy(*VEHICLE_KEYS).orderBy("data_referencia"))
        - month
        - 1
    )
    prices = monthly_prices(spark, source).withColumn(
        "missed", F.zeroifnull(gap_months)
    )
    filled = prices.withColumn(
        "months_stale", F.explode(F.sequence(F.lit(0), "missed"))
    )
    return filled.select(
        *VEHICLE_KEYS,
        F.add_months("data_referencia", F.col("months_stale")).alias("data_referencia"),
        "valor_fipe",
        "months_stale",
    )


def catalog_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicles added, removed or repriced between the two latest price months."""
    price_months = PriceMonths(read_table(spark, source, "raw_fipe"))
    months = get_latest_priced_months(price_months, 2)
    is_latest_month = F.col("data_referencia") == calendar_day(
        max(months, default=None)
    )
    price_pairs = deduplicate_monthly_prices(price_months.rows_of(months)).groupBy(
        *VEHICLE_KEYS
    )
    price_pairs = price_pairs.agg(
        F.max(F.when(~is_latest_month, F.col("valor_fipe"))).alias("old_price"),
        F.max(F.when(is_latest_month, F.col("valor_fipe"))).alias("new_price"),
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    change_kind = (
        F.when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return price_pairs.filter(~old_price.eqNullSafe(new_price)).select(
        *VEHICLE_KEYS, change_kind.alias("change_kind"), old_price, new_price
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: float = 4.0, min_months: int = 5
) -> DataFrame:
    """Return monthly prices more than ``factor`` times above or below the vehicle's median."""
    # A vehicle has one row per month, so its window partition is small enough for an exact median.
    vehicle_window = Window.partitionBy(*VEHICLE_KEYS)
    prices_with_median = monthly_prices(spark, source).select(
        *VEHICLE_MONTH_KEYS,
        "valor_fipe",
        F.median("valor_fipe").over(vehicle_window).alias("median_price"),
        F.count("*").over(vehicle_window).alias("months"),
    )
    ratio = F.col("valor_fipe") / F.col("median_price")
    direction = F.when(ratio > factor, "high").when(ratio < 1 / factor, "low")
    flagged = prices_with_median.withColumns(
        {"price_ratio": ratio, "direction": direction}
    )
    return flagged.filter((F.col("months") >= min_months) & direction.isNotNull()).drop(
        "months"
    )


def top_price_movers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the largest month-over-month price increases and decreases for each month."""
    change = F.col("change_pct")
    movers = price_history(spark, source).filter(
        (F.col("months_since") == 1) & (change != 0)
    )
    movers = movers.withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    group_keys = ["data_referencia", "direction"]
    output_columns = [*VEHICLE_KEYS, "valor_fipe", "change_pct"]
    top_movers = top_n_with_tolerance(
        movers.select(*group_keys, *output_columns),
        group_keys,
        F.abs(change),
        VEHICLE_KEYS,
        count,
    )
    return top_movers.select(*group_keys, "place", *output_columns)


def depreciation_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median year-over-year value retention by brand and vehicle age."""
    yoy_prices = price_history(spark, source).filter(
        F.col("price_year_ago").isNotNull()
        & F.col("ano_modelo").between(*VALID_YEAR_RANGE)
    )
    group_keys = ["marca", "age_years"]
    prices_with_age = yoy_prices.withColumn(
        "age_years", (F.year("data_referencia") - F.col("ano_modelo")).cast("int")
    )
    # Rows are still partitioned by vehicle here, so flagging one per vehicle needs no shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*VEHICLE_KEYS, *group_keys).orderBy("data_referencia")
    )
    retention = percent(F.col("valor_fipe"), F.col("price_year_ago"))
    observations = prices_with_age.select(
        *group_keys, retention.alias("retention"), (row_number == 1).alias("is_first")
    )
    return (
        with_value_ranks(observations, group_keys, "retention")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observations"),
            F.count_if("is_first").alias("vehicles"),
            exact_quantile("retention", 0.5).alias("median_retention_pct"),
        )
    )


def brand_price_index(
    spark: SparkSession, source: Source, max_jump: float = 2.0
) -> DataFrame:
    """Compute a chained monthly price index per brand from vehicles priced in consecutive months.

    Price changes beyond a factor of ``max_jump`` are excluded as data entry errors.
    """
    price_ratio = F.col("valor_fipe") / F.col("previous_price")
    is_matched = (F.col("months_since") == 1) & price_ratio.between(
        1 / max_jump, max_jump
    )
    monthly_links = price_history(spark, source).groupBy("marca", "data_referencia")
    monthly_links = monthly_links.agg(
        F.count_if(is_matched).alias("matched_vehicles"),
        F.zeroifnull(F.avg(F.when(is_matched, F.ln(price_ratio)))).alias("log_link"),
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("marca").orderBy("data_referencia")
    )
    index_columns = {
        "monthly_link": F.exp("log_link"),
        "price_index": 100 * F.exp(log_index),
    }
    return monthly_links.withColumns(index_columns).drop("log_link")
