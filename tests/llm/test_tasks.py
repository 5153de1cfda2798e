"""Checkpointing restores the session config, and task retries are idempotent."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.readwriter import DataFrameWriter

from hearthwatt.llm import warc
from hearthwatt.llm.tasks import SHUFFLE_CLEANUP_CONF, checkpoint_to_scratch
from hearthwatt.sources.scratch import Scratch
from tests.compare import assert_rows
from tests.small_tables import create_df


def test_concurrent_checkpoints_restore_config_and_remove_scratch_dirs(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)

    def run_checkpoint(n_rows: int) -> tuple[int, bool]:
        with Scratch(spark, "test") as scratch:
            count = checkpoint_to_scratch(
                scratch, spark.range(n_rows).repartition(3)
            ).count()
        return count, scratch.folder.exists()

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(run_checkpoint, (1, 10**5, 10))) == [
            (1, False),
            (10**5, False),
            (10, False),
        ]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf


def test_retried_archive_writes_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    rows = [(n, None, f"page {n}") for n in range(20)]
    chunks_df = warc.pages_to_chunks(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    original_write = DataFrameWriter.parquet

    def write_twice(writer, path):
        original_write(writer, path)
        original_write(writer, path, mode="overwrite")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_twice)
    warc.write_archives(chunks_df, str(tmp_path), file_bytes=2000)
    paths_df = create_df(
        spark, "path string", [(str(path),) for path in tmp_path.glob("*.gz")]
    )
    assert_rows(
        warc.read_archives(paths_df).select("data"),
        [(html.encode(),) for *_, html in rows],
    )
