"""Fixtures that provide input data directories for the catalog queries."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbclock.schemas import INPUT_TABLES
from tests.support.builders import make_arrow_table, write_parquet
from tests.support.odd_rows import make_edge_case_rows


@pytest.fixture(scope="session")
def odd_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the recorded tables with edge-case rows appended and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_rows().items():
        edge_case_table = make_arrow_table(rows, INPUT_TABLES[name])
        recorded_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([recorded_table, edge_case_table]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)
