"""Tests for the corpus operators. All texts, pages, insults and licence lines are synthetic."""
