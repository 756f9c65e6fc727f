"""Every batch job accepts empty tables and returns no rows (or only what empty input implies)."""

import os

import pytest

from tagpulse.sources.tables import SCHEMAS
from tests.test_odd import JOBS

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in list(SCHEMAS.items()) + [("events", EVENTS)]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_on_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0
