"""Tests for the corpus operators. All texts, labels and vectors are synthetic."""
