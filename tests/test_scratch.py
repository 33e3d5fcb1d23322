from pathlib import Path
from urllib.parse import urlparse

from clickmill.session import materialized, materialize_with_cleanup, scratch_scope


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediate_tables_are_deleted_after_build_and_result_on_scope_exit(spark):
    source_df = materialized(spark.range(5))
    intermediate_dirs = []

    def build():
        doubled_df = materialized(source_df.selectExpr("2 * id AS id"))
        intermediate_dirs.append(get_table_dir(doubled_df))
        return doubled_df.where("id > 4")

    with scratch_scope():
        result = materialize_with_cleanup(build)
        result_dir = get_table_dir(result)
        assert not intermediate_dirs[0].exists()
        assert sorted(row.id for row in result.collect()) == [6, 8]
    assert not result_dir.exists() and source_df.count() == 5
