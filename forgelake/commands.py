"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the tables it needs from ``data_dir`` (one Parquet
file or folder per table, named ``<table>.parquet``), runs one job and
returns its result as a DataFrame without collecting it.  Load jobs run as
dry runs against a ``FrameStore``: they return what they would append.
``python -m forgelake <job> <data_dir>`` runs one of them from the shell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .operators import checks, extract, history, incremental, reports
from .plans import backfill, clean, daily, refresh
from .session import configure, materialize
from .sources import fetch, staging
from .sources.tables import FrameStore, Tables, table_path, work_folder
from .streaming import activity, pages, partials, staged
from .streaming import refresh as refresh_stream


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


# Reports.

def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity observations per repository and UTC day, all history."""
    t = _tables(spark, data_dir)
    return reports.daily_activity(t.repo_activity)


ACTIVITY_RANGE = ("2024-06-10", "2024-06-17")


def activity_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity for the UTC days 2024-06-10 up to, not including, 2024-06-17,
    persisted partitioned by day (only those days are replaced) and read back."""
    t = _tables(spark, data_dir)
    path = work_folder(spark, "daily-activity")
    reports.persist_by_day(reports.activity_between(t.repo_activity, *ACTIVITY_RANGE), path, *ACTIVITY_RANGE)
    return reports.read_by_day(spark, path, *ACTIVITY_RANGE)


def language_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of code and number of repositories per language."""
    t = _tables(spark, data_dir)
    return reports.language_usage(t.repo_languages, t.repositories)


def license_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories per license."""
    t = _tables(spark, data_dir)
    return reports.license_usage(t.licenses, t.repositories)


def organization_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization report as published (counts over the three-way join)."""
    t = _tables(spark, data_dir)
    return reports.organization_join_counts(t.accounts, t.org_members, t.repositories)


def organization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True member, repository and commit counts per organization."""
    t = _tables(spark, data_dir)
    return reports.organization_summary(t.accounts, t.org_members, t.repositories, t.commits)


def repository_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository report as published (counts over the four-way join)."""
    t = _tables(spark, data_dir)
    return reports.repository_join_counts(t.repositories, t.commits, t.repo_languages, t.repo_tags)


def repository_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """True commit, contributor, language and tag counts per repository."""
    t = _tables(spark, data_dir)
    return reports.repository_summary(t.repositories, t.commits, t.repo_languages, t.repo_tags)


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and distinct repositories per authoring account."""
    t = _tables(spark, data_dir)
    return reports.author_summary(t.accounts, t.commits, t.repositories)


def organization_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations and their members, with logins and names."""
    t = _tables(spark, data_dir)
    return reports.organization_people(t.accounts, t.org_members)


def monthly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commits and authors per repository and month."""
    return reports.monthly_commits(_tables(spark, data_dir).commits)


def organization_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of code per organization and language, with its share."""
    t = _tables(spark, data_dir)
    return reports.organization_languages(t.accounts, t.repositories, t.repo_languages)


# Project history.

def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits, authors and tags of each release since the previous one."""
    t = _tables(spark, data_dir)
    return history.release_history(t.commits, t.repo_tags)


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories grouped by shared commits, with each family's true commit count."""
    return history.fork_families(_tables(spark, data_dir).commits)


def key_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few authors wrote half of each repository's commits."""
    return history.key_authors(_tables(spark, data_dir).commits)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors still active in each year, by organization and the year they joined."""
    t = _tables(spark, data_dir)
    return history.contributor_retention(t.commits, t.repositories)


def commit_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits dated before their repository's creation or after they were fetched."""
    t = _tables(spark, data_dir)
    return history.commit_clock_skew(t.commits, t.repositories, t.api_responses)


# Checks.

def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designed keys held by more than one row."""
    return checks.duplicate_keys(_tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values with no parent row."""
    return checks.orphan_references(_tables(spark, data_dir))


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in required columns and over-wide strings."""
    return checks.invalid_values(_tables(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three checks, summarised per check and table."""
    return checks.data_quality_summary(_tables(spark, data_dir))


def shared_commit_shas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits stored under several repositories."""
    return checks.shared_commit_shas(_tables(spark, data_dir).commits)


# Extraction of saved API responses and listing pages.

def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account rows from account lookups (failed lookups are ``failed_lookups``)."""
    accounts, _ = extract.extract_accounts(_tables(spark, data_dir).api_responses)
    return accounts


def extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization and member pairs from member pages."""
    return extract.extract_members(_tables(spark, data_dir).api_responses)


def extract_license_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys offered by the license index."""
    return extract.extract_license_keys(_tables(spark, data_dir).api_responses)


def extract_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed license rows from license objects."""
    return extract.extract_licenses(_tables(spark, data_dir).api_responses)


def extract_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repository rows from organization repository pages."""
    return extract.extract_repositories(_tables(spark, data_dir).api_responses)


def extract_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows linked to an author from commit pages."""
    return extract.extract_commits(_tables(spark, data_dir).api_responses)


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag rows with their repository from tag pages."""
    return extract.extract_tags(_tables(spark, data_dir).api_responses)


def extract_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language byte counts per repository from language objects."""
    return extract.extract_languages(_tables(spark, data_dir).api_responses)


def extract_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution counts as the service reports them."""
    return extract.extract_contributors(_tables(spark, data_dir).api_responses)


def extract_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository names and update times scraped from listing pages."""
    return extract.extract_listing(_tables(spark, data_dir).listing_pages)


def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-object lookups whose latest fetch failed."""
    return extract.failed_lookups(_tables(spark, data_dir).api_responses)


def complete_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each paged parent's pages all succeeded and end properly."""
    return extract.page_sets(_tables(spark, data_dir).api_responses)


# Targets and novelty.

def seed_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct organization keys of the seed list."""
    return incremental.seed_organizations(_tables(spark, data_dir).seed_orgs)


def pending_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds whose organization profile is not stored yet."""
    t = _tables(spark, data_dir)
    return incremental.pending_seeds(t.seed_orgs, t.accounts)


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored account for each seed that is an account's display name."""
    t = _tables(spark, data_dir)
    return incremental.lookup_accounts(t.seed_orgs, t.accounts)


def organization_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization accounts among the stored accounts."""
    return incremental.organization_accounts(_tables(spark, data_dir).accounts)


def repos_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned repositories with their organization's login."""
    t = _tables(spark, data_dir)
    return incremental.repos_with_owner(t.repositories, t.accounts)


def orgs_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations that already have stored members."""
    t = _tables(spark, data_dir)
    return incremental.orgs_with_members(t.accounts, t.org_members)


def orgs_without_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations without stored repositories."""
    t = _tables(spark, data_dir)
    return incremental.orgs_without_repositories(t.accounts, t.repositories)


def repositories_without_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories without language rows."""
    t = _tables(spark, data_dir)
    return incremental.repositories_without_languages(t.repositories, t.repo_languages)


def repos_without_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned repositories without stored commits."""
    t = _tables(spark, data_dir)
    return incremental.repos_without_commits(t.repositories, t.commits, t.accounts)


STALE_AFTER_DAYS = 7


def stale_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned repositories without an observed update in the 7 days before the latest observation."""
    t = _tables(spark, data_dir)
    latest = t.repo_activity.agg(F.max("datetime_updated")).first()[0]
    return incremental.stale_repositories(t.repositories, t.accounts, t.repo_activity, latest, STALE_AFTER_DAYS)


def unknown_license_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """License keys used by repositories but missing from the license table."""
    t = _tables(spark, data_dir)
    return incremental.unknown_license_keys(t.repositories, t.licenses)


def one_account_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic account row per id."""
    return incremental.one_account_per_id(_tables(spark, data_dir).accounts)


def new_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched memberships not stored yet, as a multiset difference."""
    t = _tables(spark, data_dir)
    return incremental.new_memberships(t.api_responses, t.org_members)


def new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched commits not stored yet."""
    t = _tables(spark, data_dir)
    return incremental.new_commits(t.api_responses, t.commits)


def merged_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repositories table after an insert-if-absent load of fetched pages."""
    t = _tables(spark, data_dir)
    return incremental.merged_repositories(t.repositories, t.api_responses)


def new_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories seen on listing pages but not stored for that organization."""
    t = _tables(spark, data_dir)
    return incremental.new_repositories(extract.extract_listing(t.listing_pages), t.repositories)


def unknown_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit authors without a stored account, and whether their lookup succeeded."""
    t = _tables(spark, data_dir)
    return incremental.unknown_authors(t.api_responses, t.accounts)


def unresolved_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched commits whose author can be neither found nor looked up."""
    t = _tables(spark, data_dir)
    return incremental.unresolved_commits(t.api_responses, t.accounts)


def malformed_staged_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged commit rows that cannot be loaded, with the reason."""
    return incremental.malformed_staged_commits(_tables(spark, data_dir).staged_commits)


def contributor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against derived contribution counts, where they differ."""
    t = _tables(spark, data_dir)
    return incremental.contributor_reconciliation(t.api_responses, t.commits)


def approx_language_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language report with sketched distinct repository counts."""
    t = _tables(spark, data_dir)
    return incremental.approx_language_usage(t.repo_languages, t.repositories)


def approx_repository_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit rows and sketched distinct authors per repository."""
    return incremental.approx_repository_contributors(_tables(spark, data_dir).commits)


def rebuild_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository contributors table recomputed from stored commits."""
    return backfill.run_rebuild_contributors(FrameStore(_tables(spark, data_dir)))


# Loads, as dry runs: every step of a load happens in a store that keeps the
# appended rows apart from the tables.  Each job returns the rows it appended.

def ingest_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of tracked organizations not stored yet."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_organizations(store, t.seed_orgs, t.api_responses)
    return store.appended_rows("accounts")


def ingest_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of the license index not stored yet."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_licenses(store, t.api_responses)
    return store.appended_rows("licenses")


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships of tracked organizations that have no stored members, after the members' accounts."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_members(store, t.seed_orgs, t.api_responses)
    return store.appended_rows("org_members")


def ingest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories of organizations that have none stored, after their licenses."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_repositories(store, t.api_responses)
    return store.appended_rows("repositories")


def ingest_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of owned repositories that have none stored."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_languages(store, t.api_responses)
    return store.appended_rows("repo_languages")


def ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full commit history of owned repositories without commits, after their authors."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_commits(store, t.api_responses)
    return store.appended_rows("commits")


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tags of all owned repositories."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    backfill.run_tags(store, t.api_responses)
    return store.appended_rows("repo_tags")


def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole initial load in order, as a dry run: rows appended per table."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    return backfill.run_historical_load(store, t.seed_orgs, t.api_responses)


# Hourly refresh.

def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of recently active repositories, written as CSV and read back."""
    t = _tables(spark, data_dir)
    feed = refresh.plan_feed(t.listing_pages, t.accounts, t.repositories, t.api_responses)
    rows = refresh.change_feed_rows(feed, t.accounts)
    path = work_folder(spark, "change-feed")
    staging.write_change_feed(rows, path)
    return staging.read_change_feed(spark, path)


def _feed(t: Tables) -> DataFrame:
    """The change feed, computed once: it is small (recently active
    repositories only) and every refresh step reads it."""
    feed = refresh.plan_feed(t.listing_pages, t.accounts, t.repositories, t.api_responses)
    return materialize(refresh.change_feed_rows(feed, t.accounts))


def detect_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """New activity observations, appended after looked-up repositories and the change feed."""
    t = _tables(spark, data_dir)
    return refresh.run_detect(FrameStore(t), t.listing_pages, t.api_responses, work_folder(spark, "change-feed")).new_activity


def refresh_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """New commits from the first commit page of each changed repository, appended after their authors."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    refresh.run_refresh_commits(store, _feed(t), t.api_responses)
    return store.appended_rows("commits")


def refresh_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tags of changed repositories."""
    t = _tables(spark, data_dir)
    return FrameStore(t).append("repo_tags", refresh.plan_refresh_tags(_feed(t), t.repo_tags, t.api_responses))


def refresh_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language table after replacing the rows of changed repositories."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    refresh.run_refresh_languages(store, _feed(t), t.api_responses)
    return store["repo_languages"]


def refresh_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """New values of stored repositories, where fetched data is newer."""
    t = _tables(spark, data_dir)
    return refresh.run_refresh_repositories(FrameStore(t), t.api_responses)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly refresh end to end, as a dry run: row counts before and after."""
    t = _tables(spark, data_dir)
    store = FrameStore(t)
    last = t.listing_pages.agg(F.date_format(F.max("fetched_at"), "yyyy-MM-dd'T'HH")).first()[0] or "none"
    return refresh.run_hourly_refresh(store, t.listing_pages, t.api_responses, work_folder(spark, "change-feed"), run_id=last)


# Staging.

def stage_commits_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits written to the staging area as headerless CSV and read back."""
    t = _tables(spark, data_dir)
    folder = staging.stage_rows(t.commits, work_folder(spark, "staging"))
    return staging.read_staged(spark, folder)


def drain_staged_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged commits drained into the stored ones as a stream: the rows added (latest staging wins)."""
    t = _tables(spark, data_dir)
    store, work = FrameStore(t), work_folder(spark, "drain")
    staged.run_drain(_staged_commits(spark, data_dir), store, f"{work}/commits", f"{work}/quarantine")
    return store.appended_rows("commits")


def _staged_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.parquet_stream(spark, table_path(data_dir, "staged_commits"), schemas.STAGED_COMMITS)


def drain_staged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched accounts staged as CSV, drained before the staged commits: the accounts added."""
    t = _tables(spark, data_dir)
    store, work = FrameStore(t), work_folder(spark, "drain")
    staging.stage_accounts(extract.account_fetches(t.api_responses), f"{work}/staging")
    accounts = staged.stream_staged_accounts(spark, f"{work}/staging")
    staged.run_hourly_drain(accounts, _staged_commits(spark, data_dir), store, work)
    return store.appended_rows("accounts")


# Streams: each runs until the input available now is processed.

def activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity observations streamed and recorded once each."""
    _tables(spark, data_dir)
    work = work_folder(spark, "activity-stream")
    return activity.run_distinct_observations(
        spark, table_path(data_dir, "repo_activity"), f"{work}/sink", f"{work}/checkpoint"
    )


def daily_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity counts from one-day tumbling windows over the activity stream."""
    _tables(spark, data_dir)
    work = work_folder(spark, "daily-activity-stream")
    return activity.run_daily_counts(
        spark, table_path(data_dir, "repo_activity"), f"{work}/sink", f"{work}/checkpoint"
    )


def refresh_on_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits appended by refreshes driven by the change feed read as a stream."""
    t = _tables(spark, data_dir)
    work = work_folder(spark, "refresh-stream")
    staging.write_change_feed(_feed(t), f"{work}/feed")
    store = FrameStore(t)
    refresh_stream.run_refresh_stream(spark, f"{work}/feed", store, t.api_responses, f"{work}/checkpoint")
    return store.appended_rows("commits")


def tag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tags, from responses read as a stream into a stored state of every repository's tag pages."""
    t = _tables(spark, data_dir)
    store, work = FrameStore(t), work_folder(spark, "tag-pages")
    responses = activity.parquet_stream(spark, table_path(data_dir, "api_responses"), schemas.API_RESPONSES)
    pages.run_tag_updates(responses, pages.tag_pages(spark, f"{work}/state"), store, f"{work}/checkpoint")
    return store.appended_rows("repo_tags")


def running_author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author report from stored counts, to which each run adds those of new commits."""
    t, work = _tables(spark, data_dir), work_folder(spark, "commit-counts")
    commits = activity.parquet_stream(spark, table_path(data_dir, "commits"), schemas.COMMITS)
    partials.store_counts(commits, partials.pair_counts, f"{work}/counts", f"{work}/checkpoint")
    return partials.author_summary(spark, f"{work}/counts", t.accounts, t.repositories)


def running_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity from stored counts, to which each run adds those of new observations."""
    _tables(spark, data_dir)
    work = work_folder(spark, "activity-counts")
    observations = activity.read_activity_stream(spark, table_path(data_dir, "repo_activity"))
    partials.store_counts(observations, reports.daily_activity, f"{work}/counts", f"{work}/checkpoint")
    return partials.daily_activity(spark, f"{work}/counts")


# Daily reports and fetching.

def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six daily reports, publish them as views, and count their rows."""
    return daily.run_daily_reports(_tables(spark, data_dir), work_folder(spark, "daily-reports"))


def publish_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish copies of the tables whose keys and references hold, and count what was left out."""
    return clean.publish_clean_tables(_tables(spark, data_dir), work_folder(spark, "clean-tables"))


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page the paging loop fetches for each organization and owned repository, answered from saved responses."""
    t = _tables(spark, data_dir)
    return fetch.replay_pages(fetch.page_requests(t.accounts, t.repositories), t.api_responses)


def fetch_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetch per distinct account, repository, languages and license key, answered from saved responses."""
    t = _tables(spark, data_dir)
    requests = fetch.object_requests(t.accounts, t.repositories, t.licenses)
    return fetch.replay_objects(requests, t.api_responses)
