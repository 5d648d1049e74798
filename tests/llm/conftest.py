"""The session shared by the tests of text preparation."""

import pytest

from riskstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables into a fresh folder and returns its path."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
