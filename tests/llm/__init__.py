"""Tests for the corpus operators. All texts, pages and archives built by these tests are synthetic."""
