"""Jobs that build file browser views, for one user or all users, and maintain the folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import browsing, folders
from keyward.plans.inputs import DEFAULT_CALLER, JobInputs
from keyward.sources.outputs import JobOutputs


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ordered list of locations available to each user."""
    inputs = JobInputs(spark, data_dir)
    return browsing.resolve_locations(inputs.identities, inputs.locations)


def sign_in_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful sign-in to an identity by email, and resolve that user's locations."""
    inputs = JobInputs(spark, data_dir)
    return browsing.sign_in_locations(
        inputs.table("auth_events"), inputs.identities, inputs.locations
    )


def browse_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's home page: the object count, total size and last modified time per location."""
    inputs = JobInputs(spark, data_dir)
    return browsing.browse_home(
        inputs.objects, inputs.identities, inputs.policy, inputs.locations
    )


def list_location(
    spark: SparkSession,
    data_dir: str,
    caller: str | None = DEFAULT_CALLER,
    prefix: str | None = None,
) -> DataFrame:
    """List the direct children of `prefix` visible to a caller, defaulting to all of the caller's locations."""
    inputs = JobInputs(spark, data_dir)
    prefixes = inputs.locations.prefixes(caller) if prefix is None else prefix
    return browsing.list_location(inputs.objects, inputs.policy, caller, prefixes)


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every folder listing request in the log from the initial inventory snapshot."""
    inputs = JobInputs(spark, data_dir)
    return browsing.answer_listing_requests(
        inputs.requests, inputs.objects, inputs.identities, inputs.policy
    )


def search_objects(
    spark: SparkSession,
    data_dir: str,
    caller: str | None = DEFAULT_CALLER,
    term: str = "report",
) -> DataFrame:
    """Search file names across a caller's locations, returning the newest matches first."""
    inputs = JobInputs(spark, data_dir)
    return browsing.search_objects(
        inputs.objects, inputs.policy, inputs.locations, caller, term
    )


def folder_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the folder tree with recursive sizes and child counts for fast lookups.

    Publishes `folder_index`. Each file is sorted by folder so that single-folder lookups benefit from data skipping.
    """
    index = folders.folder_index(
        JobInputs(spark, data_dir).objects
    ).sortWithinPartitions("folder")
    return JobOutputs(spark, output_dir).publish("folder_index", index)


def listing_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate every folder listing so that very large folders can be opened at any page."""
    return folders.listing_pages(JobInputs(spark, data_dir).objects, page_size)


def empty_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folder markers with no files under them, and flag whether any user can delete them."""
    inputs = JobInputs(spark, data_dir)
    return folders.empty_folders(inputs.objects, inputs.identities, inputs.policy)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose names would collide on a filesystem that ignores case and Unicode normalization."""
    return folders.name_collisions(JobInputs(spark, data_dir).objects)
