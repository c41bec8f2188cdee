"""Tests for scratch storage and small-file I/O."""

from scoremill.session import run_concurrently
from scoremill.sources import files, scratch


def test_staged_tables_remain_in_shared_scratch_dir_until_cleanup(spark):
    def create_staged_file():
        return scratch.stage_as_parquet(
            spark.range(0, 3, 1, 1), "numbers"
        ).inputFiles()[0]

    with scratch.removing_staged():
        outer_path = create_staged_file()
        with scratch.removing_staged():
            (inner_path,) = run_concurrently(spark, [create_staged_file])
        assert spark.conf.get("spark.checkpoint.dir", "scoremill-") in inner_path
        assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)
    assert not files.exists(spark, outer_path)
    assert files.exists(spark, scratch.get_scratch_dir(spark))


def test_write_json_overwrites_existing_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/figures.json"
    for content in ({"long": list(range(5000))}, {"short": None}):
        files.write_json(spark, path, content)
        assert files.read_json(spark, path) == content
    assert files.list_visible_names(spark, f"{tmp_path}/new folder") == ["figures.json"]
