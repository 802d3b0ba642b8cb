from tidewater.session import checkpoint_root, large_scale_conf, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_path(spark, "job", fresh=True), work_path(spark, "job", fresh=True)
    assert a != b and "tidewater/job/" in a


def test_large_scale_conf_sizes_shuffles_to_the_cluster():
    conf = large_scale_conf(executors=1000, cores_per_executor=4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 8000
    assert int(conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 256 << 20
