import os
from pathlib import Path

import pytest

from tests.support import PYTHON_ALLOWED


@pytest.fixture(scope="session")
def spark(spark):
    session = spark.newSession()
    session.conf.set(PYTHON_ALLOWED, "true")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files.")
    return Path(os.environ["TOKENIZER_DIR"])
