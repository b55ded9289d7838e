import pytest
from helpers import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()
