"""Fetching many requests from a service that fails now and then.

Answers go to a log, slice by slice.  Every slice subtracts from its requests what
the log already answers, so a run that was stopped goes on where the log ends, and
one failed request never holds up the others.  Temporary failures are asked again
after all first attempts, which also gives the service time to recover.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fetch import Transport, fetch_urls

# Answers (url, status, body) to requests (url, attempt); a request that got none has a NULL status.
Service = Callable[[DataFrame], DataFrame]

LOG_SCHEMA = "url STRING, attempt INT, status INT, body STRING"

# Requests of one slice: about an hour's budget, and the most that a stop can cost.
SLICE = 5_000


def temporary() -> Column:
    """Whether a failure may pass: no answer in time, a spent budget (403, 429), or trouble in the service."""
    status = F.col("status")
    return status.isNull() | status.isin(403, 429) | status.between(500, 599)


def live_service(get: Transport, tasks: int = 4, requests_per_hour: float = 5000) -> Service:
    """The real service, asked by ``tasks`` tasks that share an hourly budget."""
    return lambda requests: fetch_urls(requests, get, tasks, requests_per_hour)


def fetch_with_retries(urls: DataFrame, service: Service, log: str, attempts: int = 2, most: int = SLICE) -> DataFrame:
    """The final answer for each distinct ``url``: attempts, status and body.

    ``log`` is the folder of the log; with the same one, a later run asks only for
    what is missing.  A url is asked at most ``attempts`` times, over all runs.
    """
    spark = urls.sparkSession
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{log}/start")
    wanted = urls.select("url").where("url IS NOT NULL").distinct()
    slices = -(-wanted.count() // most)

    def answers() -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log)

    for attempt in range(1, attempts + 1):
        for number in range(slices):
            asked = wanted.where(F.pmod(F.xxhash64("url"), F.lit(slices)) == number)
            settled = answers().where((F.col("attempt") >= attempt) | ~temporary())
            due = asked.join(settled.select("url"), "url", "left_anti").withColumn("attempt", F.lit(attempt))
            if attempt > 1 and due.isEmpty():
                continue
            given = service(due).select("url", F.lit(attempt).alias("attempt"), "status", "body")
            given.write.parquet(f"{log}/part-{uuid.uuid4().hex}")
    last = F.max_by(F.struct("status", "body"), "attempt").alias("last")
    final = answers().join(wanted, "url", "left_semi").groupBy("url").agg(F.max("attempt").alias("attempts"), last)
    return final.select("url", "attempts", "last.status", "last.body")
