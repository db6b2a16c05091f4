from __future__ import annotations

import pyarrow as pa
import pytest


@pytest.fixture
def result(request, running_queries, query) -> pa.Table:
    """Return the result of running the test's ``query`` on its ``folder`` or ``any_folder``."""
    return running_queries[request.node.nodeid].result()
