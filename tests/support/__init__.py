"""Test data, assertion helpers, and slow but simple reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
