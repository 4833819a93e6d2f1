"""Runs that publish one after another leave no tables in memory."""

import pytest

from storeline import jobs


@pytest.mark.parametrize("job", [jobs.read_back_public_tier, jobs.publish_checked_feeds])
def test_published_records_leave_the_cache(spark, data_dir, job):
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = kept()
    job(spark, data_dir).collect()
    assert kept() <= before
