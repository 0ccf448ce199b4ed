"""Fetch the publishers' HTTP endpoints from the executors."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywatch.operators.ordered import add_global_row_number
from countywatch.runtime import new_part_name
from countywatch.sources.tables import read_or_empty

RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, dataset string, url string, "
    "status_code int, body string"
)
HTTP_OK = 200

Transport = Callable[[str], tuple[int | None, str | None]]


def make_http_transport(timeout: float = 60.0) -> Transport:
    """Build a function that fetches a URL's status and body, both ``None`` on connection errors."""

    def fetch(url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status or HTTP_OK, response.read().decode(
                    "utf-8", errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    return fetch


def read_response_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all responses logged so far."""
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    return read_or_empty(spark, log_dir, schema, recursiveFileLookup=True)


def fetch_into_log(
    endpoints: DataFrame,
    log_dir: str,
    transport: Transport | None = None,
    max_retries: int = 1,
) -> DataFrame:
    """Fetch each distinct ``(dataset, url)``, append the responses to the log and return the log.

    A request that does not return status 200 is retried up to ``max_retries`` times. Every attempt
    is logged as a row, so a failing endpoint never stops the others.
    """
    spark = endpoints.sparkSession
    fetch = transport or make_http_transport()
    last_id = (
        read_response_log(spark, log_dir).agg(F.max("response_id")).first()[0] or 0
    )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for endpoint in batch.itertuples():
                first_id = last_id + (endpoint.number - 1) * (max_retries + 1) + 1
                for response_id in range(first_id, first_id + max_retries + 1):
                    status, body = fetch(endpoint.url)
                    fetched_at = pd.Timestamp.now("UTC").tz_localize(None)
                    yield pd.DataFrame(
                        [
                            (
                                response_id,
                                fetched_at,
                                endpoint.dataset,
                                endpoint.url,
                                status,
                                body,
                            )
                        ]
                    )
                    if status == HTTP_OK:
                        break

    distinct_df = endpoints.select("dataset", "url").distinct()
    numbered_df = add_global_row_number(distinct_df, ["dataset", "url"], "number")
    repartitioned_df = numbered_df.repartition(
        spark.sparkContext.defaultParallelism, "number"
    )
    repartitioned_df.mapInPandas(fetch_partition, RESPONSE_SCHEMA).write.parquet(
        f"{log_dir}/{new_part_name()}"
    )
    return read_response_log(spark, log_dir)
