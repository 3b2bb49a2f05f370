import os
import tempfile

import pytest

from close_checks import data_root, sf_dir
from rental_close.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="rental-close-tests-")
    session = build_session("local[4]", "rental_close_tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
