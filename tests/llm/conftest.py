import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(sample_folder, tmp_path_factory):
    """Return a directory of empty corpus tables with the same schemas as the sample data."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "embeddings", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{table_name}.parquet").empty_table(),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)
