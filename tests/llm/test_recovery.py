"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfloom.llm import queries


def run_with_shuffle_loss(spark, action):
    """Run ``action`` while unregistering all shuffle output; return its result and the loss count.

    Each job gets at most one injected failure, because Spark aborts a stage that fails repeatedly.
    """
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    affected_job_ids, loss_count = set(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            if not affected_job_ids.intersection(sc.statusTracker().getActiveJobsIds()):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                sc._jsc.sc().listenerBus().waitUntilEmpty()
                affected_job_ids = set(sc.statusTracker().getActiveJobsIds())
                loss_count += bool(affected_job_ids)
            time.sleep(0.1)
    return future.result(), loss_count


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passage_removal,
        queries.embedding_neighbours,
        queries.document_shards,
        queries.simhash_components,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, medium_dir, query):
    def run_query():
        return sorted(query(spark, medium_dir).collect())

    recovered, loss_count = run_with_shuffle_loss(spark, run_query)
    assert loss_count and recovered == run_query()
