"""Test suite for tallymill."""

import pytest

pytest.register_assert_rewrite("tests.support")
