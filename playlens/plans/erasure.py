"""Erasing listeners from the stored play and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlens.operators.upsert import SnapshotTable, delete_rows
from playlens.plans.features import build_feature_matrix
from playlens.session import temporary_checkpoints


def store_features(
    plays: SnapshotTable, features: SnapshotTable, track_docs: DataFrame, episode_docs: DataFrame, offsets: DataFrame
) -> None:
    """Bring the feature table in line with the stored plays; does nothing when it is."""
    label = f"plays {plays.version()}"
    if label not in features.labels()[-1:]:
        # Working copies of plays and names must not outlive the job.
        with temporary_checkpoints(plays.spark):
            features.commit(build_feature_matrix(plays.read(), track_docs, episode_docs, offsets), label)


def erase_listeners(
    plays: SnapshotTable,
    features: SnapshotTable,
    requests: DataFrame,
    track_docs: DataFrame,
    episode_docs: DataFrame,
    offsets: DataFrame,
) -> list[str]:
    """Remove all plays of the listeners in ``requests`` (``username``) from both tables, for good.

    Names must match exactly; plays without a listener stay. Only buckets that hold such plays
    are rewritten, in one commit. Features of other listeners can depend on erased plays (codes
    by first appearance), so the feature table is computed again from what remains. Replaced
    files are deleted as soon as their table no longer needs them. Repeating the call changes nothing, and after a stop it goes on
    with what is left to do.

    Files that an earlier process wrote are not deleted here but returned: the erasure is
    complete when someone has deleted them too.
    """
    delete_rows(plays, requests.select("username").distinct(), "username", ["obs_id"], "erasure")
    left = plays.delete_replaced()
    store_features(plays, features, track_docs, episode_docs, offsets)
    return left + features.delete_replaced()
