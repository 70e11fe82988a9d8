"""Helpers for the tests: building rows, comparing results, and plain-Python decoders."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
