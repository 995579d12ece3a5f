import pytest

from tests import support


@pytest.fixture(scope="session")
def spark():
    session = support.local_session()
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return support.data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return support.data_dir("odd")
