import os

from tallystar.config import ensure_database, materialize, run_folder, scratch_root


def test_scratch_root_follows_the_session_checkpoint_dir(spark):
    root = scratch_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root)


def test_ensure_database_creates_once_in_the_warehouse(spark):
    name = ensure_database(spark, "t_config_db")
    location = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first().info_value
    assert location.removeprefix("file:").startswith(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    assert scratch_root(spark).removeprefix("file:") not in location
    assert ensure_database(spark, "t_config_db") == name


def test_materialize_writes_parquet_once(spark):
    df = materialize(spark.range(10).withColumnRenamed("id", "n"), "config_check")
    files = df.inputFiles()
    assert files and all(".parquet" in f for f in files)
    assert sorted(r.n for r in df.collect()) == list(range(10))
    assert all(os.path.basename(os.path.dirname(f.removeprefix("file:"))) for f in files)
