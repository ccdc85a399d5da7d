import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from docmirror.session import build_session
    s = build_session("local[4]", 4, extra={"spark.ui.showConsoleProgress": "false"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.oracle import data_dir
    return data_dir("sf0.01")
