"""Price extraction: build price snapshots from the raw responses of the price API.

A crawl traverses a hierarchy of requests: price table editions, brands per edition, models per
brand, years per model, and finally the price for each year. Any request may have been retried.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import seconds_between
from frota.functions.json_text import (
    extract_array_elements,
    is_non_empty_object,
    is_json,
    parse_object,
)
from frota.functions.metrics import percent
from frota.functions.numbers import split_year_fuel
from frota.functions.text import is_blank
from frota.operators.joins import lookup
from frota.operators.merge import get_partition_values
from frota.operators.ordered import OrderedGroups
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.ranking import latest_per_key
from frota.plans.bronze import PRICES
from frota.schemas import PRICE_SNAPSHOT
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, staged_table
from frota.sources.snapshots import write_snapshot
from frota.sources.tables import Source, read_table

# API endpoints, from the top of the hierarchy down.
EDITIONS_ENDPOINT = "ConsultarTabelaDeReferencia"
BRANDS_ENDPOINT = "ConsultarMarcas"
MODELS_ENDPOINT = "ConsultarModelos"
YEARS_ENDPOINT = "ConsultarAnoModelo"
PRICE_ENDPOINT = "ConsultarValorComTodosParametros"

# Schemas of the fields parsed from the response bodies.
EDITION_SCHEMA = "Codigo int"
ENTRY_SCHEMA = "Label string, Value string"
MODELS_SCHEMA = "Modelos array<string>"
PRICE_SCHEMA = (
    "AnoModelo bigint, Combustivel string, Valor string, MesReferencia string"
)

VEHICLE_TYPE_CAR = 1
SNAPSHOT_PREFIX = "fipe_veiculos"
REJECTED_RESPONSES = "quarantine.api_responses"
STOPPED_CRAWLS = "quarantine.crawls"

_CODE_COLUMNS = ("edition", "brand_code", "model_code", "model_year", "fuel_code")
_CODE_COUNT_BY_ENDPOINT = {
    BRANDS_ENDPOINT: 1,
    MODELS_ENDPOINT: 2,
    YEARS_ENDPOINT: 3,
    PRICE_ENDPOINT: 5,
}
_REQUEST_KEYS = ("crawl_id", "endpoint", "vehicle_type", *_CODE_COLUMNS)
_PRICE_REQUEST_KEYS = ["crawl_id", "vehicle_type", *_CODE_COLUMNS]
_POSITION_COLUMNS = (
    "crawl_id",
    "edition",
    "vehicle_type",
    "brand_pos",
    "model_pos",
    "year_pos",
)


@dataclass(frozen=True)
class ExtractionScope:
    """The vehicle types (None for all) and edition offsets (0 is current) to extract."""

    vehicle_types: Sequence[int] | None = (VEHICLE_TYPE_CAR,)
    edition_offsets: Sequence[int] = (0,)


CURRENT_CARS = ExtractionScope()


def response_outcome() -> Column:
    """Return ``accepted`` for a valid response, or else its rejection reason."""
    return (
        F.when(~F.col("status").eqNullSafe(200), "http_error")
        .when(is_blank(F.col("body")), "blank_body")
        .when(~is_json(F.col("body")), "invalid_json")
        .otherwise("accepted")
    )


def read_classified_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw responses and add the ``outcome`` column that downstream steps expect."""
    return with_columns_evaluated_once(
        read_table(spark, source, "api_responses"), outcome=response_outcome()
    )


def _get_edition_lists(responses: DataFrame) -> DataFrame:
    return _get_latest_accepted_responses(
        responses.filter(F.col("endpoint") == EDITIONS_ENDPOINT), ["crawl_id"]
    )


def _edition_at(offset: int) -> Column:
    """Return the edition code at ``offset`` in a crawl's edition list, where 0 is the newest."""
    return parse_object(
        F.get(extract_array_elements(F.col("body")), offset), EDITION_SCHEMA
    )["Codigo"]


def select_editions(responses: DataFrame, scope: ExtractionScope) -> DataFrame:
    """Return one row per crawl and in-scope ``edition`` available in that crawl."""
    editions = F.array_distinct(
        F.array_compact(F.array(*map(_edition_at, scope.edition_offsets)))
    )
    return _get_edition_lists(responses).select(
        "crawl_id", F.explode(editions).alias("edition")
    )


def _parse_entries(endpoint: str) -> Column:
    """Parse the body into JSON strings, one per entry; null if not in the endpoint's list format."""
    body = F.col("body")
    if endpoint == MODELS_ENDPOINT:
        return parse_object(body, MODELS_SCHEMA)["Modelos"]
    return extract_array_elements(body)


def expand_crawl_levels(
    responses: DataFrame, scope: ExtractionScope = CURRENT_CARS
) -> list[DataFrame]:
    """Return the crawled editions, brands, models and years, each with its parents' columns.

    Each level is exploded independently and then joined to its smaller parent level. Exploding
    top-down from the edition would process an entire crawl in a single task.
    """

    def explode_entries(endpoint: str, *output_names: str) -> DataFrame:
        """Return the request keys and entry position, ``Value`` and ``Label`` as ``output_names``."""
        keys = _request_keys(endpoint)
        latest_responses = _get_latest_accepted_responses(
            _filter_endpoint_responses(responses, endpoint, scope), keys
        )
        exploded = latest_responses.select(
            *keys, F.posexplode(_parse_entries(endpoint)).alias("place", "text")
        )
        parsed = with_columns_evaluated_once(
            exploded, entry=parse_object(F.col("text"), ENTRY_SCHEMA)
        )
        columns = (F.col("place") + 1, "entry.Value", "entry.Label")
        return parsed.select(*keys, *columns).toDF(*keys, *output_names)

    entries_by_endpoint = {
        BRANDS_ENDPOINT: explode_entries(
            BRANDS_ENDPOINT, "brand_pos", "brand_code", "marca"
        ),
        MODELS_ENDPOINT: explode_entries(
            MODELS_ENDPOINT, "model_pos", "model_code", "modelo"
        ),
        YEARS_ENDPOINT: explode_entries(
            YEARS_ENDPOINT, "year_pos", "year_code", "year_label"
        ),
    }
    levels = [select_editions(responses, scope)]
    for endpoint, entries in entries_by_endpoint.items():
        join_keys = [
            key for key in _request_keys(endpoint) if key in levels[-1].columns
        ]
        levels.append(
            lookup(entries, levels[-1], _order_keys_for_sort(join_keys), "inner")
        )
    return levels


def flatten_catalog(
    responses: DataFrame, scope: ExtractionScope = CURRENT_CARS
) -> DataFrame:
    """Return one row per brand, model and year listed in a crawl, with its list positions."""
    years = expand_crawl_levels(responses, scope)[-1]
    parsed = with_columns_evaluated_once(
        years, year_fuel=split_year_fuel(F.col("year_code"))
    )
    model_columns = ("brand_code", "marca", "model_code", "modelo")
    return parsed.dropna(subset="year_fuel").select(
        *_POSITION_COLUMNS, *model_columns, "year_fuel.*"
    )


def join_catalog_prices(
    responses: DataFrame, catalog: DataFrame, scope: ExtractionScope = CURRENT_CARS
) -> DataFrame:
    """Inner join the catalog to its accepted price responses and add the snapshot columns."""
    price_responses = _get_latest_accepted_responses(
        _filter_endpoint_responses(responses, PRICE_ENDPOINT, scope),
        _PRICE_REQUEST_KEYS,
    )
    price_responses = price_responses.filter(is_non_empty_object(F.col("body")))
    prices = with_columns_evaluated_once(
        price_responses, price=parse_object(F.col("body"), PRICE_SCHEMA)
    )
    return lookup(
        catalog, prices, _order_keys_for_sort(_PRICE_REQUEST_KEYS), "inner"
    ).select(
        *catalog.columns,
        F.col("price.AnoModelo").alias("ano"),
        F.col("price.Combustivel").alias("combustivel"),
        F.col("price.Valor").alias("valor"),
        F.col("price.MesReferencia").alias("data_consulta"),
    )


def _request_keys(endpoint: str) -> list[str]:
    """Return the key columns that identify a request to the endpoint."""
    return [
        "crawl_id",
        "vehicle_type",
        *_CODE_COLUMNS[: _CODE_COUNT_BY_ENDPOINT[endpoint]],
    ]


def _order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Put the high-cardinality ``model_code`` key first to speed up window and join sorts.

    Spark compares full rows only when the leading key ties, as ``crawl_id`` would for a whole crawl.
    """
    return sorted(keys, key=lambda key: key != "model_code")


def _filter_endpoint_responses(
    responses: DataFrame, endpoint: str, scope: ExtractionScope = CURRENT_CARS
) -> DataFrame:
    """Filter by endpoint and vehicle type, dropping requests that set codes it does not use."""
    filtered = responses.filter(F.col("endpoint") == endpoint)
    if scope.vehicle_types is not None:
        filtered = filtered.filter(F.col("vehicle_type").isin(*scope.vehicle_types))
    for unused_column in _CODE_COLUMNS[_CODE_COUNT_BY_ENDPOINT[endpoint] :]:
        filtered = filtered.filter(F.col(unused_column).isNull())
    return filtered


def _get_latest_accepted_responses(
    responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys and ``body`` of the latest accepted response for each request."""
    accepted = responses.filter(F.col("outcome") == "accepted")
    return latest_per_key(accepted, _order_keys_for_sort(keys), "response_id").select(
        *keys, "body"
    )


def extract_prices(lake: Lake, source: Source, scope: ExtractionScope) -> DataFrame:
    """Return priced catalog entries, quarantining rejected responses and crawls with no edition.

    Responses are read and classified once, then staged in a table partitioned by endpoint so that
    each level scans only its own partition.
    """
    known_endpoint = F.when(
        F.col("endpoint").isin(EDITIONS_ENDPOINT, *_CODE_COUNT_BY_ENDPOINT),
        F.col("endpoint"),
    )
    endpoint_columns = {
        "endpoint": known_endpoint.otherwise("other"),
        "asked": F.col("endpoint"),
    }
    classified = read_classified_responses(lake.spark, source)
    responses = staged_table(
        classified.withColumns(endpoint_columns), partition_by="endpoint"
    )
    rejected = responses.filter("outcome != 'accepted'").withColumn(
        "endpoint", F.col("asked")
    )
    rejected = rejected.select(classified.columns).withColumnRenamed(
        "outcome", "reason"
    )
    stopped_crawls = responses.groupBy("crawl_id").agg(F.count("*").alias("responses"))
    stopped_crawls = stopped_crawls.join(
        select_editions(responses, scope), "crawl_id", "left_anti"
    )
    stopped_crawls = stopped_crawls.withColumn("reason", F.lit("no_edition"))

    # The two quarantine writes are small jobs, so run them concurrently with the extraction.
    with ThreadPoolExecutor() as pool:
        quarantine_writes = pool.map(
            lake.replace,
            (REJECTED_RESPONSES, STOPPED_CRAWLS),
            (rejected, stopped_crawls),
        )
        priced_catalog = join_catalog_prices(
            responses, flatten_catalog(responses, scope), scope
        )
        prices = checkpoint(
            priced_catalog.select(*_POSITION_COLUMNS, *PRICE_SNAPSHOT.names)
        )
        list(quarantine_writes)
    return prices


def extract_cars(lake: Lake, source: Source, edition_offset: int = 0) -> DataFrame:
    """Extract car prices for one edition per crawl, as ``crawl_id`` and the snapshot columns."""
    prices = extract_prices(
        lake, source, ExtractionScope(edition_offsets=[edition_offset])
    )
    return prices.select("crawl_id", *PRICE_SNAPSHOT.names)


def response_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify responses, number each request's attempts and flag its latest accepted response."""
    responses = read_table(spark, source, "api_responses")
    classified = responses.select(
        "response_id", *_REQUEST_KEYS, response_outcome().alias("outcome")
    )
    is_accepted = F.col("outcome") == "accepted"
    numbered = (
        OrderedGroups.of(classified, _REQUEST_KEYS, ["response_id"])
        .position("earlier")
        .sum_before("accepted_earlier", is_accepted.cast("int"))
        .count("accepted_in_all", F.when(is_accepted, 1))
        .rows()
    )
    return numbered.select(
        "response_id",
        "crawl_id",
        "endpoint",
        "outcome",
        (F.col("earlier") + 1).cast("int").alias("attempt"),
        (
            is_accepted & (F.col("accepted_earlier") + 1 == F.col("accepted_in_all"))
        ).alias("is_answer"),
    )


def edition_pick(spark: SparkSession, source: Source) -> DataFrame:
    """Return each crawl's two latest editions, with total and current-edition car response counts."""
    responses = read_table(spark, source, "api_responses")
    requested_edition = F.when(
        F.col("vehicle_type") == VEHICLE_TYPE_CAR, F.col("edition")
    ).alias("asked")
    counts = responses.groupBy("crawl_id", requested_edition).count()
    current_edition_count = F.when(
        F.col("asked") == F.col("edition"), F.col("count")
    ).otherwise(0)
    edition_columns = {"edition": _edition_at(0), "previous_edition": _edition_at(1)}
    editions = _get_edition_lists(read_classified_responses(spark, source)).withColumns(
        edition_columns
    )
    return (
        counts.join(editions, "crawl_id", "left")
        .groupBy("crawl_id", "edition", "previous_edition")
        .agg(
            F.sum("count").alias("response_count"),
            F.sum(current_edition_count).alias("edition_responses"),
        )
    )


def catalog_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten every crawl's nested brand, model and year lists into a single car catalog."""
    return flatten_catalog(read_classified_responses(spark, source)).drop(
        "vehicle_type"
    )


def price_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    snapshot_folder: str | None = None,
    run_time: datetime | None = None,
    edition_offset: int = 0,
) -> DataFrame:
    """Write a timestamped price snapshot from the responses of all crawls and return its rows.

    Rejected responses and crawls without an edition are quarantined with a reason. The snapshot
    is written to ``snapshot_folder``, by default the price landing folder under the lake root.
    """
    with logged_run(spark, output, "price_extract") as lake:
        prices = extract_cars(lake, source, edition_offset)
        folder = snapshot_folder or PRICES.folder(lake.root)
        snapshot_time = run_time or datetime.now(UTC)
        write_snapshot(prices.drop("crawl_id"), folder, SNAPSHOT_PREFIX, snapshot_time)
        return prices


def price_extract_by_type(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    snapshot_folder: str | None = None,
    run_time: datetime | None = None,
    vehicle_types: Sequence[int] | None = None,
    edition_offsets: Sequence[int] = (0, 1),
) -> DataFrame:
    """Extract prices for the given vehicle types (all by default) and editions.

    Offset 0 is each crawl's current edition and 1 the previous. One snapshot per type is written
    to ``type_<number>`` in ``snapshot_folder``, by default ``extracts`` under the lake root.
    """
    with logged_run(spark, output, "price_extract_by_type") as lake:
        prices = extract_prices(
            lake, source, ExtractionScope(vehicle_types, edition_offsets)
        )
        folder = snapshot_folder or f"{lake.root}/extracts"
        snapshot_time = run_time or datetime.now(UTC)
        for vehicle_type in get_partition_values(prices, "vehicle_type"):
            snapshot = prices.filter(F.col("vehicle_type") == vehicle_type).select(
                PRICE_SNAPSHOT.names
            )
            write_snapshot(
                snapshot,
                f"{folder}/type_{vehicle_type}",
                SNAPSHOT_PREFIX,
                snapshot_time,
            )
        return prices


def capped_price_extract(
    spark: SparkSession,
    source: Source,
    brands: int = 90,
    models: int = 20,
    years: int = 1,
) -> DataFrame:
    """Extract prices for only the first N brands per crawl, models per brand and years per model."""
    responses = read_classified_responses(spark, source)
    catalog = flatten_catalog(responses)
    for position_column, limit in {
        "brand_pos": brands,
        "model_pos": models,
        "year_pos": years,
    }.items():
        catalog = catalog.filter(F.col(position_column) <= limit)
    priced_catalog = join_catalog_prices(responses, catalog)
    return priced_catalog.select(
        "crawl_id", "brand_pos", "model_pos", *PRICE_SNAPSHOT.names
    )


def missing_price_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog entries with no price, so that a restarted crawl can retry them."""
    responses = read_classified_responses(spark, source)
    price_responses = _filter_endpoint_responses(responses, PRICE_ENDPOINT).withColumn(
        "accepted", F.col("outcome") == "accepted"
    )
    has_price = is_non_empty_object(F.col("body")) & (
        parse_object(F.col("body"), PRICE_SCHEMA)["Valor"].isNotNull()
    )
    request_stats = price_responses.groupBy(*_PRICE_REQUEST_KEYS).agg(
        F.count("*").alias("attempts"),
        F.max(F.when(F.col("accepted"), F.col("response_id"))).alias("answer"),
        F.max(F.when(F.col("accepted") & has_price, F.col("response_id"))).alias(
            "usable"
        ),
    )
    catalog_keys = flatten_catalog(responses).select(*_PRICE_REQUEST_KEYS).distinct()
    expected_requests = catalog_keys.join(request_stats, _PRICE_REQUEST_KEYS, "left")
    return _find_unanswered_requests(
        expected_requests, ["crawl_id", *_CODE_COLUMNS], "no_price"
    )


def _find_unanswered_requests(
    expected_requests: DataFrame, keys: Sequence[str], unusable_reason: str
) -> DataFrame:
    """Return the requests whose latest accepted response is missing or unusable, with a reason."""
    reason = (
        F.when(F.col("attempts").isNull(), "never_asked")
        .when(F.col("answer").isNull(), "failed")
        .when(~F.col("answer").eqNullSafe(F.col("usable")), unusable_reason)
    )
    attempts = F.zeroifnull("attempts").alias("attempts")
    return expected_requests.select(*keys, attempts, reason.alias("reason")).dropna(
        subset="reason"
    )


def missing_list_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing brand, model and year lists, so that a restarted crawl can retry them.

    Vehicles under a missing list never reach the catalog, so they don't show up as missing prices.
    The ``reason`` is never_asked, failed, or no_list if the latest accepted response is not a list.
    """
    responses = read_classified_responses(spark, source)
    endpoint_requests = []
    accepted_id = F.when(F.col("outcome") == "accepted", F.col("response_id"))
    for endpoint, parents in zip(
        (BRANDS_ENDPOINT, MODELS_ENDPOINT, YEARS_ENDPOINT),
        expand_crawl_levels(responses),
        strict=False,
    ):
        keys = [key for key in _request_keys(endpoint) if key != "vehicle_type"]
        request_stats = _filter_endpoint_responses(responses, endpoint).groupBy(*keys)
        request_stats = request_stats.agg(
            F.count("*").alias("attempts"),
            F.max(accepted_id).alias("answer"),
            F.max(F.when(_parse_entries(endpoint).isNotNull(), accepted_id)).alias(
                "usable"
            ),
        )
        expected_requests = (
            parents.select(*keys).dropna().distinct().join(request_stats, keys, "left")
        )
        endpoint_requests.append(
            expected_requests.withColumn("endpoint", F.lit(endpoint))
        )
    all_requests = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), endpoint_requests
    )
    return _find_unanswered_requests(all_requests, ["endpoint", *keys], "no_list")


def crawl_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize requests, successes, retries, rejection rate and duration per crawl and endpoint."""
    requests = read_table(spark, source, "api_responses").groupBy(*_REQUEST_KEYS)
    requests = requests.agg(
        F.count("*").alias("attempts"),
        F.count_if(response_outcome() != "accepted").alias("rejected"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    return requests.groupBy("crawl_id", "endpoint").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("rejected") < F.col("attempts")).alias("answered_requests"),
        F.count_if(F.col("attempts") > 1).alias("repeated_requests"),
        F.sum("attempts").alias("responses"),
        percent(F.sum("rejected"), F.sum("attempts")).alias("rejected_pct"),
        seconds_between(F.min("first"), F.max("last")).alias("duration_s"),
    )
