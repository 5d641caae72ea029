"""Call paginated vendor APIs from the executors."""

import base64
import http.client
import itertools
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from configparser import ConfigParser
from dataclasses import dataclass, fields
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.strict_json import count_page_records
from feedmill.operators.frames import materialize
from feedmill.session import pickle_module_by_value
from feedmill.sources.api_pages import FETCH, PAGE_LIMIT, PAGE_SIZES
from feedmill.sources.tables import SCHEMAS

pickle_module_by_value(__name__)

MAX_ATTEMPTS = 2
NO_RESPONSE = (0, None)

_RESPONSES_PER_BATCH = 64

# Takes a URL, headers and a timeout, and returns the HTTP status and body.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]


@dataclass(frozen=True)
class VendorApi:
    """Connection, authentication and rate limit settings for a vendor API.

    The secret is read from the executors' environment, so it is never serialized with a task.
    """

    base_url: str
    auth: str = "none"
    secret_env: str = ""
    timeout_seconds: float = 120
    page_wait_seconds: float = 0.5
    retry_wait_seconds: float = 10

    def auth_headers(self) -> dict[str, str]:
        if self.auth == "none":
            return {}
        secret = os.environ[self.secret_env]
        schemes = {
            "api_key": {"X-Api-Key": secret},
            "bearer": {"Authorization": f"Bearer {secret}"},
            "basic": {
                "Authorization": f"Basic {base64.b64encode(secret.encode()).decode()}"
            },
        }
        return schemes[self.auth]


def read_vendor_apis(path: str) -> dict[str, VendorApi]:
    """Read an INI file with one section per vendor, whose keys are `VendorApi` fields."""
    config = ConfigParser(interpolation=None)
    if not config.read(path):
        raise FileNotFoundError(f"There is no vendor file {path}")
    field_types = {field.name: field.type for field in fields(VendorApi)}
    return {
        vendor: VendorApi(
            **{key: field_types[key](value) for key, value in config[vendor].items()}
        )
        for vendor in config.sections()
    }


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    """Send a GET request. Headers contain credentials, so they are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return NO_RESPONSE


def paginate(fetch: dict, api: VendorApi, transport: Transport) -> Iterator[dict]:
    """Yield each response for a fetch until a partial page, exhausted retries or `PAGE_LIMIT`."""
    page_size = PAGE_SIZES[fetch["vendor"]]
    endpoint_url = f"{api.base_url}/{urllib.parse.quote(fetch['endpoint'])}"
    headers = {
        "Accept": "application/json",
        "X-Run-Id": str(fetch["run_id"]),
        **api.auth_headers(),
    }
    for page_no in range(1, PAGE_LIMIT + 1):
        url = f"{endpoint_url}?page={page_no}&per_page={page_size}&date={fetch['fetch_date']}"
        for attempt in range(1, MAX_ATTEMPTS + 1):
            time.sleep(
                api.page_wait_seconds if attempt == 1 else api.retry_wait_seconds
            )
            status, body = transport(url, headers, api.timeout_seconds)
            yield {
                **fetch,
                "page_no": page_no,
                "attempt": attempt,
                "http_status": status,
                "fetched_at": datetime.now(timezone.utc),
                "body": body,
            }
            if status == 200:
                break
        if status != 200 or count_page_records(body) < page_size:
            return


def fetch_pages(
    fetches: DataFrame,
    apis: Mapping[str, VendorApi],
    connections: int = 1,
    transport: Transport = http_get,
) -> DataFrame:
    """Run `(run_id, vendor, endpoint, fetch_date)` fetches and return rows of `api_pages`.

    Each vendor's fetches are spread across `connections` partitions that request pages
    sequentially, which respects the rate limit regardless of cluster size. Responses are
    materialized eagerly so that downstream steps never call the vendor again.
    """
    if unknown_vendors := set(apis) - set(PAGE_SIZES):
        raise ValueError(f"No page size is known for {sorted(unknown_vendors)}")
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["api_pages"]))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            response
            for batch in batches
            for fetch in batch.to_pylist()
            for response in paginate(fetch, apis[fetch["vendor"]], transport)
        )
        for chunk in itertools.batched(responses, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    vendor_index = array_position(lit(list(apis)), col("vendor")) - 1
    partition_id = vendor_index * connections + pmod(xxhash64(*FETCH), lit(connections))
    return materialize(
        fetches.select(*FETCH, "fetch_date")
        .repartitionById(connections * len(apis), partition_id.cast("int"))
        .sortWithinPartitions("run_id")
        .mapInArrow(fetch_partition, SCHEMAS["api_pages"])
    )
