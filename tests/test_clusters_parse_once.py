from storeline import jobs


def test_clustering_reads_stored_points_not_the_feeds(spark, data_dir):
    assert jobs.location_density_clusters(spark, data_dir).inputFiles() == []
