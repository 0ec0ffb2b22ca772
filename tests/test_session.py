"""The shared checkpoint folder is taken from the session, set when unset in local mode."""

from tagloom.session import checkpoint_root
from tagloom.sources.tables import work_folder


def test_checkpoint_root_is_used_for_work_folders(spark):
    root = checkpoint_root(spark)
    assert root
    assert work_folder(spark, "x").startswith(root.rstrip("/") + "/x-")
    assert work_folder(spark, "x") != work_folder(spark, "x")
