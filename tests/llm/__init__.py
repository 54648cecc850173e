"""Tests for the corpus operators. All texts, insults and vectors in these tests are synthetic."""
