from __future__ import annotations

import pytest


@pytest.fixture(scope="session", autouse=True)
def head_start_for_queries(request: pytest.FixtureRequest) -> None:
    """Start the rating queries early if their tests run next, to make use of idle cores."""
    test_dirs = [test.path.parent.name for test in request.session.items]
    if [name for name in test_dirs if name != "llm"][:1] == ["queries"]:
        request.getfixturevalue("running_queries")
