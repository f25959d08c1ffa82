"""Fixtures for checking queries against reference implementations on the smallest recorded corpus."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(corpus_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
