"""Readers and writers for landing directories, stored layers, reports and scratch tables."""
