"""Tags from fetched pages, kept up to date from new responses only.

A repository's tags may be loaded only when all its tag pages are there, and these
are fetched over many runs.  So the latest fetch of every page is stored, parsed,
by repository.  Each new response updates that state; then the page sets of the
repositories it belongs to are looked at again.  Pages fetched earlier are read
from the state's buckets of these repositories, never from the saved responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import extract, incremental
from ..plans.backfill import tags_from_pages
from ..session import materialize
from ..sources.keyed import BUCKETS, KeyedTable
from ..sources.responses import endpoint, ok_array
from ..sources.tables import TableStore

# The latest fetch of one page.  ``items`` counts a JSON array's items, and
# ``entries`` holds them if the fetch succeeded.
TAG_PAGES = T.StructType([
    T.StructField("repository_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body_hash", T.LongType()),
    T.StructField("items", T.IntegerType()),
    T.StructField("entries", T.ArrayType(schemas.TAG_ITEM)),
])


def tag_pages(spark: SparkSession, path: str, buckets: int = BUCKETS) -> KeyedTable:
    """The stored state in folder ``path``, made if it isn't there."""
    table = KeyedTable(spark, path, TAG_PAGES, "repository_id", buckets)
    table.create()
    return table


def latest_tag_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each page, of rows like those of the state."""
    order = F.struct("fetched_at", "page", "status", "body_hash")
    rest = [name for name in TAG_PAGES.names if name not in ("repository_id", "page")]
    latest = pages.groupBy("repository_id", "page").agg(F.max_by(F.struct(*rest), order).alias("row"))
    return latest.select("repository_id", "page", "row.*").select(*TAG_PAGES.names)


def parsed_tag_pages(responses: DataFrame) -> DataFrame:
    """Tag pages among the responses, as rows of the state; those without a repository's id are left out."""
    return endpoint(responses, "tags").where("repository_id IS NOT NULL").select(
        "repository_id", "page", "fetched_at", "status", F.xxhash64("body").alias("body_hash"),
        F.json_array_length("body").alias("items"),
        F.when(ok_array(), F.from_json("body", T.ArrayType(schemas.TAG_ITEM))).alias("entries"),
    )


def items_of_complete_sets(pages: DataFrame) -> DataFrame:
    """Items of the repositories of which all pages are there, from rows of the state."""
    numbered = pages.select(
        F.col("repository_id").cast("string").alias("base_url"), "page", F.lit("tags").alias("endpoint"),
        F.lit(None).cast("bigint").alias("owner_id"), "repository_id", "status", "fetched_at", "items",
    )
    done = extract.page_set_status(numbered).where("complete")
    wanted = done.select("repository_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("page"))
    return pages.join(wanted, ["repository_id", "page"], "left_semi").select(
        "repository_id", "page", "fetched_at", F.posexplode("entries").alias("pos", "item")
    )


def update_tags(batch: DataFrame, pages: KeyedTable, store: TableStore) -> None:
    """Bring the state up to date with a batch of responses, and append the tags that are new.

    Handling a batch again changes nothing, so one that was cut short is simply repeated.
    Repositories that no stored organization owns have their pages kept, but no tags
    appended; once owned, they get them with their next response.
    """
    fetched = materialize(latest_tag_pages(parsed_tag_pages(batch)))
    changed = materialize(fetched.select("repository_id").distinct())
    merged = materialize(latest_tag_pages(pages.read_keys(changed).unionByName(fetched)))
    pages.replace_keys(changed, merged)
    owned = incremental.owned_repositories(store["repositories"], store["accounts"]).select(F.col("id").alias("repository_id"))
    items = items_of_complete_sets(merged.join(owned, "repository_id", "left_semi"))
    store.append("repo_tags", tags_from_pages(items, store["repo_tags"]))


def run_tag_updates(responses: DataFrame, pages: KeyedTable, store: TableStore, checkpoint: str) -> None:
    """Handle all responses that the stream ``responses`` has and that no run before has handled, then stop."""
    query = (
        responses.writeStream.foreachBatch(lambda batch, _: update_tags(batch, pages, store))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
