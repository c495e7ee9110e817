"""Tests for the trailhouse library."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
