"""Indicator API pages: fetching, landing and flattening.

A payload is the API's JSON answer for one page of one indicator:
``[{"page", "pages", ...}, [observation, ...]]``, or an error object.  Fetching fans
out over a table of indicator ids; a *transport* turns a DataFrame of requests
``(indicator_id, page)`` into answers ``(indicator_id, page, http_status, payload)``.
Answers are checkpointed once ("landed") before anything parses them, so a retried
task never fetches a page twice and every later step reads the same bytes.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countrylake.session import ensure_checkpoint_dir, ship_to_executors

ANSWER_SCHEMA = "indicator_id string, page int, http_status int, payload string"
OBSERVATIONS = (
    "array<struct<indicator:struct<id:string,value:string>,"
    "country:struct<id:string,value:string>,countryiso3code:string,date:string,value:double>>"
)

Transport = Callable[[DataFrame], DataFrame]
Request = Callable[[str, int], tuple[int, str | None]]


def observations(payload: Column) -> Column:
    """Element 1 of a payload as an array of observations; NULL unless it is an array."""
    element = F.get_json_object(payload, "$[1]")
    return F.when(element.startswith("["), F.from_json(element, OBSERVATIONS))


def page_count(payload: Column) -> Column:
    """The ``pages`` field of element 0, or NULL."""
    return F.get_json_object(payload, "$[0].pages").try_cast("int")


def indicator_json_flatten(payloads: DataFrame, keep: tuple[str, ...] = ("fetch_id", "indicator_id")) -> DataFrame:
    """One row per observation of every payload, numbered from 0 within its payload.

    ``metric`` is ``indicator.value``, ``country`` is ``country.value`` as written,
    ``date`` the observation's date text and ``value`` a double (JSON null gives
    NULL).  Payloads whose element 1 is missing, null or not an array give no rows.
    """
    exploded = payloads.select(*keep, F.posexplode(observations(F.col("payload"))).alias("obs_no", "obs"))
    return exploded.select(
        *keep,
        F.col("obs_no").cast("int").alias("obs_no"),
        F.col("obs.indicator.value").alias("metric"),
        F.col("obs.country.value").alias("country"),
        F.col("obs.date").alias("date"),
        F.col("obs.value").alias("value"),
    )


def latest_fetch(payloads: DataFrame) -> DataFrame:
    """Each ``(indicator_id, page)``'s latest fetch: greatest ``fetched_at``, then ``fetch_id``.

    An aggregation of ``max(struct(...))``, combined map-side, keeps the payload of
    the winning fetch only.
    """
    rest = [c for c in payloads.columns if c not in ("indicator_id", "page")]
    packed = F.struct(F.col("fetched_at").alias("_t"), F.col("fetch_id").alias("_f"), *[F.col(c) for c in rest])
    top = payloads.groupBy("indicator_id", "page").agg(F.max(packed).alias("_top"))
    return top.select(
        *[F.col(c) if c in ("indicator_id", "page") else F.col("_top").getField(c).alias(c) for c in payloads.columns]
    )


def named_observations(
    payload: Column, countries: Sequence[str] | None = None, metrics: Sequence[str] | None = None
) -> Column:
    """A payload's observations as ``(metric, country, date, value)``, of the given countries and metrics only."""
    found = observations(payload)
    if countries is not None:
        found = F.filter(found, lambda o: o["country"]["value"].isin(*countries))
    if metrics is not None:
        found = F.filter(found, lambda o: o["indicator"]["value"].isin(*metrics))
    return F.transform(
        found,
        lambda o: F.struct(
            o["indicator"]["value"].alias("metric"), o["country"]["value"].alias("country"),
            o["date"].alias("date"), o["value"].alias("value"),
        ),
    )


def latest_observations(
    payloads: DataFrame, countries: Sequence[str] | None = None, metrics: Sequence[str] | None = None
) -> DataFrame:
    """``(indicator_id, page, metric, country, date, value)`` of each page's latest fetch.

    Payloads are parsed, and countries and metrics chosen, where they are read, so only wanted observations move.  A
    newer fetch without observations still replaces an older one.
    """
    parsed = named_observations(F.col("payload"), countries, metrics)
    fetches = payloads.select("indicator_id", "page", F.struct("fetched_at", "fetch_id", parsed.alias("found")).alias("fetch"))
    latest = fetches.groupBy("indicator_id", "page").agg(F.max("fetch").alias("fetch"))
    return latest.select("indicator_id", "page", F.inline("fetch.found"))


def empty_answers(answers: DataFrame) -> DataFrame:
    """Answers that hold no observations, with their status and a reason."""
    obs = observations(F.col("payload"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("error status"))
        .when(F.get_json_object("payload", "$[0].message").isNotNull(), F.lit("error message"))
        .when(obs.isNull(), F.lit("no observations"))
        .when(F.size(obs) == 0, F.lit("empty observations"))
    )
    return answers.withColumn("reason", reason).where(F.col("reason").isNotNull())


def replay_transport(landed: DataFrame) -> Transport:
    """A transport that answers from previously landed fetches.

    A request for ``(indicator_id, page)`` gets the latest landed fetch of that page
    (an equi-join, so it scales with the archive); a page never landed answers 404
    with no payload.  The archive is reduced to its latest fetches once, here.
    """
    archive = _land(latest_fetch(landed).select("indicator_id", "page", "http_status", "payload"))

    def transport(requests: DataFrame) -> DataFrame:
        answered = requests.join(archive, ["indicator_id", "page"], "left")
        return answered.select(
            "indicator_id",
            F.col("page").cast("int"),
            F.coalesce(F.col("http_status"), F.lit(404)).cast("int").alias("http_status"),
            "payload",
        )

    return transport


def slot_transport(request: Request, quota: int = 4) -> Transport:
    """A transport that calls ``request(indicator_id, page)`` for a status and a payload.

    Requests are spread over ``quota`` partitions and each task makes its share one after another, so at most
    ``quota`` requests are in flight at once.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for indicator_id, page in zip(batch["indicator_id"], batch["page"], strict=True):
                answer = (indicator_id, page, *request(indicator_id, int(page)))
                yield pd.DataFrame([answer], columns=["indicator_id", "page", "http_status", "payload"])

    def transport(requests: DataFrame) -> DataFrame:
        ship_to_executors(requests.sparkSession)
        return requests.select("indicator_id", "page").repartition(quota).mapInPandas(fetch, ANSWER_SCHEMA)

    return transport


def http_transport(url_template: str, quota: int = 4, timeout: float = 60.0, attempts: int = 3) -> Transport:
    """A transport that GETs ``url_template.format(indicator_id=..., page=...)``, at most ``quota`` at once.

    A request that times out or finds no server is repeated, and after ``attempts`` recorded with status 504 and the
    cause.
    """

    def request(indicator_id: str, page: int) -> tuple[int, str]:
        cause = ""
        for _ in range(attempts):
            try:
                with urllib.request.urlopen(url_template.format(indicator_id=indicator_id, page=page), timeout=timeout) as resp:
                    return getattr(resp, "status", None) or 200, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
            except OSError as err:
                cause = str(err)
        return 504, cause

    return slot_transport(request, quota)


def _land(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def indicator_fetch(ids: DataFrame, transport: Transport, id_column: str = "indicator_id") -> DataFrame:
    """Fetch every page of each distinct indicator id and return the landed answers.

    Page 1 of every id is requested first; where its element 0 says ``pages = P``
    with P > 1, pages 2..P follow in a second round.  No page beyond P is asked
    for.  Every answer is returned, errors and empty pages included, with its status;
    ``empty_answers`` lists those without observations.
    """
    first = ids.select(F.col(id_column).alias("indicator_id")).distinct().withColumn("page", F.lit(1))
    answers1 = _land(transport(first))
    more = answers1.where(page_count(F.col("payload")) > 1).select(
        "indicator_id", F.explode(F.sequence(F.lit(2), page_count(F.col("payload")))).alias("page")
    )
    answers2 = _land(transport(more.select("indicator_id", F.col("page").cast("int"))))
    return answers1.unionByName(answers2)
