"""Replace file-based datasets for readers that don't use a catalog.

Each write goes to a new numbered subfolder, and the highest one with a ``_SUCCESS`` marker is the
current release. Readers never see a partial release, and a failed write leaves the previous one
current. For readers that need a fixed path, :func:`swapping_in` swaps subfolders instead.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hourcast.storage.folders import Folder, generate_unique_name

_RELEASE_PREFIX = "release-"


def get_next_release_path(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next release."""
    releases = Folder(spark, folder).names(_RELEASE_PREFIX)
    next_number = int(releases[-1].removeprefix(_RELEASE_PREFIX)) + 1 if releases else 1
    return f"{folder}/{_RELEASE_PREFIX}{next_number:08}"


def get_current_release_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete release."""
    for name in reversed(Folder(spark, folder).names(_RELEASE_PREFIX)):
        if Folder(spark, f"{folder}/{name}").names("_SUCCESS"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"{folder} holds no complete release.")


@contextmanager
def swapping_in(spark: SparkSession, folder: str, prefix: str) -> Iterator[str]:
    """Yield a hidden staging path whose ``prefix`` subfolders replace those in ``folder`` on exit.

    A failed write leaves the existing data unchanged. Subfolders are swapped one at a time by
    renaming, and the old ones are kept in a hidden ``_previous-...`` folder. If the swap is
    interrupted, rerunning the job restores a consistent state.
    """
    staging_path, backup_path = (
        f"{folder}/{generate_unique_name(kind)}" for kind in ("_staging-", "_previous-")
    )
    yield staging_path
    existing_names, staged_names = (
        Folder(spark, path).names(prefix) for path in (folder, staging_path)
    )
    if existing_names:
        Folder(spark, backup_path).create()
    for name in sorted({*existing_names, *staged_names}):
        if name in existing_names:
            Folder(spark, f"{folder}/{name}").move_to(f"{backup_path}/{name}")
        if name in staged_names:
            Folder(spark, f"{staging_path}/{name}").move_to(f"{folder}/{name}")
    Folder(spark, staging_path).remove_if_empty()
