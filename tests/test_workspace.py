from __future__ import annotations

from shelfloom.sources.files import StoragePath
from shelfloom.workspace import materialize, materialize_parts, release


def test_materialize_parts_writes_each_part_before_requesting_next(spark):
    def generate_parts():
        for start in (0, 3, 6):
            source_df = materialize(spark.range(start, start + 3))
            yield source_df
            release(source_df)

    materialized_df = materialize_parts(generate_parts())
    assert sorted(row.id for row in materialized_df.collect()) == list(range(9))

    files = materialized_df.inputFiles()
    release(materialized_df)
    assert not any(StoragePath(spark, path).exists() for path in files)
