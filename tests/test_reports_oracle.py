"""Reports and checks against independent SQL, on generated tables and on
the small tables full of NULLs, repeats and dangling keys."""

import pytest

from conftest import data_root
from oracle import assert_same, duck

from forgelake import commands
from forgelake.operators import checks, history, incremental


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_drain_keys_match_reference_sql(spark, folder):
    # Copies of one key staged at the same instant may differ, and either
    # may be kept, so only the loaded keys are compared.
    data_dir = data_root() / folder
    df = commands.drain_staged_commits(spark, str(data_dir)).select("repository_id", "sha")
    keys = f"SELECT repository_id, sha FROM ({incremental.DRAIN_STAGED_COMMITS_SQL})"
    assert_same(df, duck(data_dir), keys)
