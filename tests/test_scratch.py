import pyarrow.parquet as pq

from fetemart.sources.scratch import materialize


def test_materialized_results_use_zstd_compression(spark):
    (parquet_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"
